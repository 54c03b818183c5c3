"""Removing repeated invoice lines.

Two lines are the same when all eight columns are equal, text compared by key and a
null equal to a null. Plain ``dropDuplicates`` would keep case variants apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.functions.text import key
from tillroll.operators.keys import broadcast_if_small
from tillroll.schemas import MAIN_COLUMNS, RAW_COLUMNS, TEXT_COLUMNS
from tillroll.session import ensure_checkpoint_dir


#: Most lines that one task sorts at a time; some 100 MB in memory.
TASK_LINES = 250_000
#: Fewer lines than these aren't worth another task.
LEAST_LINES = 20_000
#: Into so many partitions, lines are written as they are read. Into more, Spark first sorts a
#: split's lines in memory, and spills them if the split is large.
DIRECT_PARTITIONS = 200
#: Most lines that a task may get to keep to that number; some 600 MB in memory.
MOST_LINES = 2_000_000


def group_keys() -> list[Column]:
    """What repeated lines have in common, each column under its name after ``_k_``."""
    return [
        (key(c) if c in TEXT_COLUMNS else F.col(c)).alias(f"_k_{c}")
        for c in RAW_COLUMNS
    ]


def equal_lines_together(lines: DataFrame) -> DataFrame:
    """``lines`` with equal ones in the same partition, where they can be grouped without a shuffle.

    The lines move as they are. Grouping them first would sort every split of the input,
    beyond its memory if it is large, and move each text twice: as written and as key.
    Partitions go by what the lines of an invoice share, so these stay side by side and
    compress well: as small as they are when moved, they take some ten times the memory
    where they are sorted. So the number of partitions goes by lines, not by bytes moved,
    and no task has to spill.
    """
    count = lines.count()
    busy = min(lines.sparkSession.sparkContext.defaultParallelism, count // LEAST_LINES)
    tasks = max(2, busy, min(DIRECT_PARTITIONS, -(-count // TASK_LINES)), -(-count // MOST_LINES))
    return lines.repartition(tasks, key("invoice_no"), "invoice_date", key("customer_id"), key("country"))


def _groups(lines: DataFrame, *more: Column) -> DataFrame:
    """One line per group of equal ``lines``: the smallest by its text columns; ``more`` aggregates follow."""
    texts = F.struct(*[F.col(c) for c in TEXT_COLUMNS])
    kept = equal_lines_together(lines).groupBy(*group_keys()).agg(F.min(texts).alias("_m"), *more)
    return kept.withColumns({c: F.col(f"_m.{c}" if c in TEXT_COLUMNS else f"_k_{c}") for c in RAW_COLUMNS})


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One line per group of equal raw lines, plus its exact amount (fact_main).

    The survivor is the group's smallest member by its text columns, so the result is
    the same however the input is partitioned or ordered. One shuffle on the eight keys.
    """
    return _groups(raw.select(*RAW_COLUMNS)).withColumn("total_amount", line_amount()).select(*MAIN_COLUMNS)


def new_lines(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch lines with no equal stored line, plus their exact amount.

    The batch is grouped together with the stored lines that may equal one of its own. Those
    are found by a hash of the line, so of all other stored lines only that number moves.
    """
    line = F.xxhash64(*group_keys()).alias("_h")
    ensure_checkpoint_dir(batch.sparkSession)
    shared = batch.select(line).distinct().join(stored.select(line), "_h", "left_semi").checkpoint()
    stored = stored.select(*RAW_COLUMNS, line).join(broadcast_if_small(shared), "_h", "left_semi")
    both = batch.select(*RAW_COLUMNS, F.lit(True).alias("_new")).unionByName(stored.select(*RAW_COLUMNS, F.lit(False).alias("_new")))
    added = _groups(both, F.min("_new").alias("_new")).where("_new")
    return added.withColumn("total_amount", line_amount()).select(*MAIN_COLUMNS)


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Groups of two or more equal lines with their size.

    Codes and descriptions are shown lower-cased and trimmed; the other text columns
    show the group's smallest spelling.
    """
    g = equal_lines_together(lines.select(*RAW_COLUMNS)).groupBy(*group_keys()).agg(
        F.count(F.lit(1)).alias("duplicated_rows"),
        F.min("invoice_no").alias("invoice_no"),
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.first("quantity").alias("quantity"),
        F.first("invoice_date").alias("invoice_date"),
        F.first("unit_price").alias("unit_price"),
    ).where(F.col("duplicated_rows") >= 2)
    return g.select(
        "invoice_no",
        "invoice_date",
        F.trim(F.col("_k_stock_code")).alias("stock_code"),
        F.trim(F.col("_k_description")).alias("description"),
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        "duplicated_rows",
    )
