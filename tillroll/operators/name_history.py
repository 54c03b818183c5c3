"""Product names over time: which name a product had when, and sales under that name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.functions.text import key
from tillroll.schemas import MONEY


def names_by_month(merch: DataFrame) -> DataFrame:
    """What each product was called in each month with lines, and what it sold.

    ``merch`` are merchandise lines; those without a date are left out. A month's name is
    the one on most of its lines. A month without names keeps the name before it, and the
    first name also holds for earlier months. Columns: ``stock_code``, ``month``, ``product_name``,
    ``valid_from`` (when the name's period began), ``line_count``, ``total_quantity``, ``revenue``.
    """
    lines = merch.where("invoice_date is not null").select(
        key("stock_code").alias("stock_code"), F.trunc("invoice_date", "month").alias("month"), key("description").alias("name"),
        "quantity", line_revenue().alias("revenue"),
    )
    named = lines.groupBy("stock_code", "month", "name").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    months = named.groupBy("stock_code", "month").agg(
        # most lines first, then the smallest name
        F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), "name")))["name"].alias("name"),
        F.sum("lines").alias("line_count"), F.sum("quantity").cast("bigint").alias("total_quantity"), F.sum("revenue").alias("revenue"),
    )
    # a product has one row for each month here
    product = Window.partitionBy("stock_code").orderBy("month")
    before = F.last("name", ignorenulls=True).over(product.rowsBetween(Window.unboundedPreceding, -1))
    months = months.withColumn("begins", F.when(F.col("name").isNotNull() & ~F.col("name").eqNullSafe(before), F.struct("month", "name")))
    so_far = F.last("begins", ignorenulls=True).over(product.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("begins", ignorenulls=True).over(product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    months = months.withColumn("period", F.coalesce(so_far, first))
    return months.select(
        "stock_code", "month", F.col("period.name").alias("product_name"), F.col("period.month").alias("valid_from"), "line_count", "total_quantity", "revenue"
    )


def name_history(months: DataFrame) -> DataFrame:
    """One row per product and period of a name, from :func:`names_by_month`.

    A period ends on the day before the next one; the last is open. A product never named
    has one row without name and dates.
    """
    periods = months.groupBy("stock_code", "valid_from", "product_name").agg(
        F.sum("line_count").alias("line_count"), F.sum("total_quantity").alias("total_quantity"), F.sum("revenue").cast(MONEY).alias("total_revenue")
    )
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    measures = "line_count", "total_quantity", "total_revenue"
    return periods.select("stock_code", "product_name", "valid_from", F.date_sub(following, 1).alias("valid_to"), *measures)


def lines_with_names(merch: DataFrame, months: DataFrame) -> DataFrame:
    """Dated merchandise lines with ``valid_name``, the product's name on their date."""
    names = months.select(F.col("stock_code").alias("_p"), F.col("month").alias("_m"), F.col("product_name").alias("valid_name"))
    dated = merch.where("invoice_date is not null")
    return dated.join(names, (key("stock_code") == F.col("_p")) & (F.trunc("invoice_date", "month") == F.col("_m"))).drop("_p", "_m")
