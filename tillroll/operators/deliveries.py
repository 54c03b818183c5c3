"""When export files arrived, and what their lines changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions.money import line_revenue
from tillroll.functions.rules import is_merchandise
from tillroll.functions.text import key
from tillroll.operators.dedup import group_keys
from tillroll.operators.keys import broadcast_if_small
from tillroll.schemas import MONEY, RAW_COLUMNS, TEXT_COLUMNS


def _with_delivery(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Adds ``delivered_at``, when each row's file had first arrived; null if that isn't known."""
    first = deliveries.where("delivered_at is not null").groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    return rows.join(broadcast_if_small(first), "file_name", "left")


def invoice_lateness(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from each invoice's date to the delivery of the first file that holds it.

    ``parsed`` has the parsed export lines. Bad lines and lines without an invoice number
    are left out. Files whose delivery isn't known come last.
    """
    good = parsed.where("reason is null and invoice_no is not null")
    held = good.groupBy(key("invoice_no").alias("_k"), "file_name").agg(
        F.min("invoice_no").alias("invoice_no"), F.min("invoice_date").alias("invoice_date")
    )
    first = F.min(F.struct(F.col("delivered_at").isNull(), "delivered_at", "file_name"))
    invoices = _with_delivery(held, deliveries).groupBy("_k").agg(
        F.min("invoice_no").alias("invoice_no"), F.to_date(F.min("invoice_date")).alias("invoice_date"), first.alias("first")
    )
    return invoices.select(
        "invoice_no",
        "invoice_date",
        F.col("first.file_name").alias("first_file"),
        F.col("first.delivered_at").alias("delivered_at"),
        F.date_diff(F.to_date("first.delivered_at"), "invoice_date").alias("days_late"),
    )


def revenue_restatement(loaded: DataFrame, deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merchandise revenue of each invoice month by the month in which its lines arrived.

    ``loaded`` has the lines of the loaded export files with their ``file_name``. A line
    that was delivered several times counts once, when it first arrived.
    ``revenue_to_date`` adds up what had arrived by then; unknown arrivals come last.
    """
    # the rule gives all repeats of a line the same answer
    merch = _with_delivery(loaded.where(is_merchandise(rules)), deliveries)
    lines = merch.groupBy(*group_keys()).agg(F.min("delivered_at").alias("arrived"))
    month = lambda c: F.date_format(c, "yyyy-MM")
    months = lines.groupBy(month("_k_invoice_date").alias("invoice_month"), month("arrived").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(line_revenue("_k_quantity", "_k_unit_price")), F.lit(0)).alias("revenue"),
    )
    so_far = Window.partitionBy("invoice_month").orderBy(F.asc_nulls_last("arrival_month"))
    return months.select(
        "invoice_month",
        "arrival_month",
        "line_count",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.sum("revenue").over(so_far).cast(MONEY).alias("revenue_to_date"),
    )


def export_drift(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """How each export file's columns differ from the earlier files of its folder.

    ``parsed`` has the parsed export lines, of which the good ones count; ``files`` has a
    ``file_name`` for every file, also those without lines. ``null_share`` is the share of
    lines without a value, ``new_share`` that of the values which no earlier file has.
    """
    value = lambda c: (key(c) if c in TEXT_COLUMNS else F.col(c).cast("string")).alias("value")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c)) for c in RAW_COLUMNS]))
    good = parsed.where("reason is null").select("file_name", cells.alias("cell")).select("file_name", "cell.*")
    held = good.groupBy("file_name", "column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    # one row for each file that has the value
    same = Window.partitionBy(F.regexp_extract("file_name", "(?s)^(.*/)?", 1), "column_name", "value")
    held = held.withColumn("is_new", F.min("file_name").over(same) == F.col("file_name"))
    empty = files.select("file_name").distinct().select(
        "file_name", F.explode(F.array(*map(F.lit, RAW_COLUMNS))).alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("lines"), F.lit(False).alias("is_new"),
    )
    lines, filled = F.sum("lines"), F.sum(F.when(F.col("value").isNotNull(), F.col("lines")).otherwise(0))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return held.unionByName(empty).groupBy("file_name", "column_name").agg(
        lines.alias("line_count"),
        share(lines - filled, lines).alias("null_share"),
        share(F.sum(F.when(F.col("value").isNotNull() & F.col("is_new"), F.col("lines")).otherwise(0)), filled).alias("new_share"),
    )
