"""Sales figures over the last days of every date, from one stored summary per date.

Distinct customers of several dates can't be added up, so a summary keeps sketches, which
can be merged. A window of n days is the end of one stretch of n days and the beginning of
the next, so each sketch is merged twice for a window length, however long it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.functions.text import key
from tillroll.schemas import MONEY

#: What is counted by sketches, and the column whose distinct values count.
DISTINCT = {"total_orders": "invoice_no", "total_unique_customers": "customer_id", "total_unique_products": "description"}
#: 2 ** 14 buckets give a standard error of 0.8 %.
PRECISION = 14


def daily_summaries(merch: DataFrame) -> DataFrame:
    """One row per date with lines: revenue, lines, and a sketch for each distinct count."""
    return merch.where("invoice_date is not null").groupBy(F.to_date("invoice_date").alias("full_date")).agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        *[F.hll_sketch_agg(key(c), PRECISION).alias(name) for name, c in DISTINCT.items()],
    )


def rolling_metrics(summaries: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Revenue, lines, orders, customers and products of the days that end with each date.

    Every date from the first to the last summary has one row per window length; the first
    windows are shorter. Distinct counts are estimates.
    """
    span = summaries.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).where("first is not null")
    days = span.select("first", F.explode(F.sequence("first", "last")).alias("full_date"))
    # a date without lines needs sketches too, with as many buckets as the others have
    empty = summaries.agg(F.hll_sketch_agg(F.lit(None).cast("string"), PRECISION).alias("empty"))
    days = days.join(summaries, "full_date", "left").crossJoin(F.broadcast(empty)).select(
        "full_date", F.datediff("full_date", "first").alias("place"), "revenue", "lines", *[F.coalesce(c, "empty").alias(c) for c in DISTINCT]
    )
    merge = {"revenue": F.sum, "lines": F.sum} | {name: F.hll_union_agg for name in DISTINCT}
    found = []
    for n in windows:
        stretch = Window.partitionBy(F.floor(F.col("place") / n))
        so_far = stretch.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        rest = stretch.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
        head = days.select("full_date", "place", *[f(c).over(so_far).alias(c) for c, f in merge.items()])
        # the rest of the stretch before, from n - 1 days ago; a window that fills its stretch has none
        tail = days.select((F.col("place") + n - 1).alias("place"), *[f(c).over(rest).alias(f"_{c}") for c, f in merge.items()])
        both = head.join(tail.where(F.col("place") % n != n - 1), "place", "left")
        sums = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)) for c in ("revenue", "lines")}
        sketch = lambda c: F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(F.hll_union(c, f"_{c}"))
        found.append(both.select(
            "full_date",
            F.lit(n).alias("window_days"),
            sums["revenue"].cast(MONEY).alias("total_revenue"),
            sums["lines"].cast("bigint").alias("invoice_row_count"),
            *[F.hll_sketch_estimate(sketch(c)).alias(c) for c in DISTINCT],
        ))
    return reduce(DataFrame.unionByName, found)
