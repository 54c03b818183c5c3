"""Which lines count where.

Three different "valid line" rules feed different tables and must stay separate:

* :func:`is_valid_sale` feeds the line-grain sales fact,
* :func:`is_merchandise` feeds the sales, product and seasonality marts,
* :func:`is_customer_line` feeds the customer mart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions.money import line_revenue
from tillroll.functions.text import key


def _first_char(col: str) -> Column:
    return F.lower(F.substring(F.col(col), 1, 1))


def is_cancellation(col: str = "invoice_no") -> Column:
    """Invoice number starts with C or c; null for a null invoice."""
    return _first_char(col) == F.lit("c")


def is_adjustment(col: str = "invoice_no") -> Column:
    """Invoice number starts with A or a (bad-debt adjustment)."""
    return _first_char(col) == F.lit("a")


def is_valid_sale() -> Column:
    """Positive quantity, positive price and not a cancellation; nulls fail."""
    return (
        (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("invoice_no").isNotNull()
        & ~is_cancellation()
    )


def is_merchandise(rules: Rules = DEFAULT_RULES) -> Column:
    """No cancellation or adjustment invoice and none of the excluded charge codes."""
    codes = [c.lower() for c in rules.excluded_charge_codes]
    return (
        F.col("invoice_no").isNotNull()
        & ~_first_char("invoice_no").isin("c", "a")
        & F.col("stock_code").isNotNull()
        & ~key("stock_code").isin(*codes)
    )


def is_customer_line() -> Column:
    """Known customer, positive quantity and positive revenue; the prefix is not tested."""
    return (
        F.col("customer_id").isNotNull()
        & (F.col("quantity") > 0)
        & (line_revenue() > 0)
    )


def invoice_class(col: str = "invoice_no") -> Column:
    """sale, return, finance or undefined, from the first character of the invoice."""
    c = F.col(col)
    return (
        F.when(is_cancellation(col), "return")
        .when(is_adjustment(col), "finance")
        .when(c.rlike("^[^A-Za-z]"), "sale")
        .otherwise("undefined")
    )
