"""Business rules of the warehouse, kept in one immutable place."""

from __future__ import annotations

from dataclasses import dataclass, field

# Stock codes the sales marts leave out as non-merchandise charges.
EXCLUDED_CHARGE_CODES = ("POST", "DOT", "M", "B", "AMAZONFEE")

# Widths of the text columns in the raw layer, in characters.
RAW_WIDTHS = {
    "invoice_no": 50,
    "stock_code": 50,
    "description": 255,
    "customer_id": 50,
    "country": 50,
}

# Widths of the text columns of the deduplicated line table; country is wider there.
MAIN_WIDTHS = {
    "invoice_no": 50,
    "stock_code": 50,
    "description": 255,
    "customer_id": 50,
    "country": 100,
}


@dataclass(frozen=True)
class Rules:
    """Switches and constants that decide what the marts count.

    The defaults keep the warehouse's established reporting rules, quirks included, so
    figures stay comparable with earlier reports; each switch offers the corrected rule.
    """

    excluded_charge_codes: tuple[str, ...] = EXCLUDED_CHARGE_CODES
    wholesale_threshold: int = 3000
    # Day-of-week numbers (Sunday = 1) that count as weekend: Friday and Saturday by default.
    weekend_days: tuple[int, ...] = (6, 7)
    daily_by_year: bool = False
    fractional_basket: bool = False
    null_safe_product_join: bool = False
    strict_revenue: bool = False
    max_bad_lines_per_file: int = 10
    # How export files may write dates, of yyyy, MM or M, dd or d, HH or H, mm and ss.
    date_layouts: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss",)
    raw_widths: dict = field(default_factory=lambda: dict(RAW_WIDTHS))
    main_widths: dict = field(default_factory=lambda: dict(MAIN_WIDTHS))


DEFAULT_RULES = Rules()
