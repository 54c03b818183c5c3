"""Sales net of what customers sent back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions.rules import is_cancellation, is_merchandise, is_valid_sale
from tillroll.functions.text import key
from tillroll.schemas import MONEY


def net_sales_monthly(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each month's merchandise sales, with returned units taken off the month they were bought in.

    A cancellation takes its units back from the customer's latest earlier purchases of the
    product, at one moment the dearest first. So purchases lie on a stack: what is left of one
    is what the stack never sank below after it, which running sums and minima tell without
    matching lines. Units beyond the stack are unmatched, as are those without customer, code
    or date.
    """
    charges = [c.lower() for c in rules.excluded_charge_codes]
    sold = F.coalesce(is_merchandise(rules) & is_valid_sale(), F.lit(False))
    back = F.coalesce(is_cancellation() & (F.col("quantity") < 0), F.lit(False)) & F.coalesce(~key("stock_code").isin(*charges), F.lit(True))
    product = ["customer_id", "stock_code"]
    lines = main.where(sold | back).select(
        *[key(c).alias(c) for c in product], "invoice_date", back.alias("back"), F.when(~back, F.col("unit_price")).alias("price"), "quantity"
    )
    moments = lambda lines: lines.groupBy(*product, "invoice_date", "back", "price").agg(F.sum("quantity").alias("units"))
    complete = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()

    # no two rows of a product are equal in this order
    so_far = Window.partitionBy(*product).orderBy("invoice_date", "back", "price")
    onwards = Window.partitionBy(*product).orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    # a product's lines move once, for their moments and for the stack
    stack = moments(lines.where(complete).repartition(*product)).withColumns({"sum": F.sum("units").over(running), "n": F.row_number().over(so_far)})
    stack = stack.withColumn("owed", -F.least(F.lit(0), F.min("sum").over(running)))
    stack = stack.withColumns({"height": F.col("sum") + F.col("owed"), "unmatched": F.col("owed") - F.lag("owed", 1, 0).over(so_far)})
    kept = F.greatest(F.lit(0), F.min("height").over(onwards) - F.col("height") + F.col("units"))
    matched = stack.withColumn("returned", F.when(~F.col("back"), F.col("units") - kept))
    alone = moments(lines.where(~complete)).withColumns({"returned": F.lit(0), "unmatched": F.when(F.col("back"), -F.col("units")).otherwise(0)})

    columns = "invoice_date", "back", "price", "units", "returned", "unmatched"
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    bought = F.when(~F.col("back"), F.col("units"))
    months = matched.select(*columns).unionByName(alone.select(*columns)).groupBy(F.date_format("invoice_date", "yyyy-MM").alias("year_month")).agg(
        total(bought).cast("bigint").alias("sold_quantity"),
        total(bought * F.col("price")).cast(MONEY).alias("gross_revenue"),
        total(F.when(~F.col("back"), F.col("returned"))).cast("bigint").alias("returned_quantity"),
        total(F.when(~F.col("back"), F.col("returned")) * F.col("price")).cast(MONEY).alias("returned_revenue"),
        total("unmatched").cast("bigint").alias("unmatched_quantity"),
    )
    net = (F.col("gross_revenue") - F.col("returned_revenue")).cast(MONEY).alias("net_revenue")
    return months.select("year_month", "sold_quantity", "gross_revenue", "returned_quantity", "returned_revenue", net, "unmatched_quantity")
