"""How purchases relate: what a cancellation reverses, and what is bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import is_cancellation, is_valid_sale
from tillroll.functions.text import key, smallest_spelling
from tillroll.operators.keys import broadcast_if_small

#: Binary digits of a quantity.
DIGITS = 31
_SALE = ["customer_id", "stock_code"]


def _ranges(units: Column, digit: int, shift: int) -> Column:
    """``units`` itself, and a range of quantities for each of its binary digits that is ``digit``.

    A range (level, node) holds the quantities that begin with ``node`` when their last
    ``level`` digits are cut off. A sale lies in the ranges of its ones. What is above a
    cancelled number lies in the ranges of its zeros, each turned into a one.
    """
    cut = lambda level: F.call_function("shiftright", units, level)
    levels = F.filter(F.sequence(F.lit(0), F.lit(DIGITS - 1)), lambda level: cut(level) % 2 == digit)
    above = F.transform(levels, lambda level: F.struct(level.alias("level"), (cut(level) + shift).alias("node")))
    return F.concat(F.array(F.struct(F.lit(-1).alias("level"), units.alias("node"))), above)


def cancellation_matches(main: DataFrame) -> DataFrame:
    """Every cancelled line with the purchase that it most likely reverses.

    That is the customer's latest valid sale of the product, no later than the
    cancellation and of at least as many units; then the smallest invoice number, then
    the largest quantity. A line without customer, code or date has none.

    Sales and cancellations are never paired with each other: both are dealt out to
    ranges of quantities, and one pass in date order over a range finds the latest sale.
    """
    texts = [key(c).alias(c) for c in ("invoice_no", *_SALE)]
    cancelled = main.where(is_cancellation() & (F.col("quantity") < 0)).select(*texts, "invoice_date", "quantity")
    cancelled = cancelled.withColumn("units", -F.col("quantity").cast("long"))
    complete = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    wanted = cancelled.where(complete).select(*_SALE, "invoice_date", "units").distinct()
    sales = main.where(is_valid_sale() & complete).select(*texts, "invoice_date", F.col("quantity").cast("long").alias("units"))
    sales = sales.join(wanted.select(_SALE).distinct(), _SALE, "left_semi")

    asked = wanted.withColumn("range", F.explode(_ranges(F.col("units"), 0, 1)))
    sold = sales.withColumn("range", F.explode(_ranges(F.col("units"), 1, 0)))
    sold = sold.withColumn("sale", F.struct("invoice_date", "invoice_no", "units"))
    by_date = Window.partitionBy(*_SALE, "range").orderBy(
        "invoice_date", F.col("sale").isNull(), F.desc("invoice_no"), "units"
    )
    latest = sold.unionByName(asked, allowMissingColumns=True).select(
        *_SALE, "invoice_date", "units", F.col("sale").isNull().alias("asked"), F.last("sale", ignorenulls=True).over(by_date).alias("sale")
    )
    before = F.expr("timestamp_ntz'1970-01-01 00:00:00' - sale.invoice_date")
    best = F.min(F.struct(before.alias("before"), "sale.invoice_no", (-F.col("sale.units")).alias("less"), "sale.invoice_date"))
    found = latest.where("asked and sale is not null").groupBy(*_SALE, "invoice_date", "units").agg(best.alias("best"))

    # lines that match nothing stay out of the join, where their nulls would be one large group
    known = cancelled.where(complete).join(found, [*_SALE, "invoice_date", "units"], "left")
    lines = known.unionByName(cancelled.where(~complete), allowMissingColumns=True)
    return lines.select(
        "invoice_no",
        *reversed(_SALE),
        "invoice_date",
        "quantity",
        F.col("best.invoice_no").alias("sale_invoice_no"),
        F.col("best.invoice_date").alias("sale_date"),
        (-F.col("best.less")).cast("int").alias("sale_quantity"),
        F.date_diff("invoice_date", "best.invoice_date").alias("days_to_cancel"),
    )


def bought_together(lines: DataFrame, min_share: str = "0.01") -> DataFrame:
    """Ordered pairs of products that at least ``min_share`` of all orders have together.

    Only products that are themselves in so many orders can form such a pair. There are
    at most (products of a mean order / min_share) of them, which bounds every order's pairs.
    """
    bought = lines.select(key("invoice_no").alias("order"), key("stock_code").alias("product")).distinct()
    orders = F.broadcast(bought.agg(F.count_distinct("order").alias("orders")))
    enough = lambda count: F.col(count) >= F.lit(Decimal(min_share)) * F.col("orders")
    frequent = bought.groupBy("product").agg(F.count(F.lit(1)).alias("bought")).crossJoin(orders).where(enough("bought"))
    frequent = broadcast_if_small(frequent)
    baskets = bought.join(frequent, "product").groupBy("order").agg(F.sort_array(F.collect_list("product")).alias("basket"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")).crossJoin(orders).where(enough("orders_together"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = pairs.select("orders_together", both.alias("pair")).select("orders_together", "pair.*")

    names = smallest_spelling(lines.withColumn("product", key("stock_code")), "product", "stock_code")
    named = frequent.join(names, "product")
    a = named.select(F.col("product").alias("a"), "stock_code", F.col("bought").alias("bought_a"), "orders")
    b = named.select(F.col("product").alias("b"), F.col("stock_code").alias("other_code"), F.col("bought").alias("bought_b"))
    together = F.col("orders_together").cast("double")
    return pairs.join(a, "a").join(b, "b").select(
        "stock_code",
        "other_code",
        "orders_together",
        (together / F.col("bought_a")).alias("confidence"),
        (together * F.col("orders") / (F.col("bought_a").cast("double") * F.col("bought_b"))).alias("lift"),
    )
