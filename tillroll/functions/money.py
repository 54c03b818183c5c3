"""Exact money arithmetic: amounts never pass through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as decimal(21,2); null when either side is null."""
    return F.col(quantity) * F.col(unit_price)


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """The line's revenue as money, decimal(18,2)."""
    return line_revenue(quantity, unit_price).cast(MONEY)


def per_unit(amount: Column, count: Column, scale: int = 2) -> Column:
    """amount / count rounded half away from zero; null when count is zero or null.

    The amount is cast to money first so Spark keeps 22 decimals in the quotient;
    decimal casts round half away from zero.
    """
    from pyspark.sql.types import DecimalType

    return F.try_divide(amount.cast(MONEY), count).cast(DecimalType(18, scale))


def percent_of(part: Column, whole: Column, scale: int = 4) -> Column:
    """100 * part / whole rounded half away from zero to ``scale`` decimals, exactly.

    Spark keeps as few as six decimals in a wide decimal quotient, which would round
    twice; this divides whole numbers of cents with integral division instead. Null
    when ``whole`` is zero.
    """
    from pyspark.sql.types import DecimalType

    cents = (part * 100).cast("decimal(38,0)")
    total = (whole * 100).cast("decimal(38,0)")
    num = F.abs(cents) * F.lit(2 * 10 ** (scale + 2)).cast("decimal(38,0)") + F.abs(total)
    den = F.abs(total) * F.lit(2).cast("decimal(38,0)")
    units = F.call_function("div", num, F.when(total != 0, den)) * F.signum(cents) * F.signum(total)
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(DecimalType(scale + 5, scale))
