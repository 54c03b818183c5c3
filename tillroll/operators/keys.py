"""Dense surrogate keys, 1..N, without funnelling rows through one partition.

A global ``row_number()`` sorts everything in a single task. Instead the rows are
(optionally) range-partitioned and sorted on the order columns, checkpointed to the
shared checkpoint folder so that every later read sees the same partitions in the same
order, and numbered by their position within a partition plus the sizes of all lower
partitions. The offsets table has one row per partition, so broadcasting it is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stable(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _offsets(sizes: DataFrame) -> DataFrame:
    before = Window.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_kp", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_ko"))


def with_dense_key(
    df: DataFrame,
    order: list[str | Column] | None,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: values 1..N, in ascending ``order`` (nulls first) when given.

    The input is computed once and checkpointed. With an order, the checkpointed rows
    are range-partitioned and sorted (the range sampling then reads the checkpoint, not
    the input's plan) and checkpointed again, so both passes below see the same
    partitions. Rows tied on ``order`` get consecutive keys in an arbitrary order.
    Without an order no shuffle is added at all.
    """
    staged = _stable(df)
    if order:
        cols = [F.col(c) if isinstance(c, str) else c for c in order]
        staged = _stable(staged.repartitionByRange(partitions or _partitions(df), *cols).sortWithinPartitions(*cols))
    ids = staged.withColumn("_kid", F.monotonically_increasing_id())
    ids = ids.withColumn("_kp", F.shiftright("_kid", 33)).withColumn(
        "_kr", F.col("_kid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    )
    sizes = ids.groupBy("_kp").agg(F.count(F.lit(1)).alias("_kn"))
    return (
        ids.join(F.broadcast(_offsets(sizes)), "_kp")
        .withColumn(name, (F.col("_ko") + F.col("_kr")).cast("bigint"))
        .drop("_kid", "_kp", "_kr", "_ko")
    )


def with_stored_position(stored: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: 1..N by file path and place in the file, for a plain scan of stored files.

    The number doesn't depend on how a scan splits the files. The broadcast table has one
    row per file.
    """
    placed = stored.select("*", F.col("_metadata.file_path").alias("_kf"), F.col("_metadata.row_index").alias("_kr"))
    sizes = placed.groupBy("_kf").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kf").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kf", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_ko"))
    return (
        placed.join(F.broadcast(offsets), "_kf")
        .withColumn(name, (F.col("_ko") + F.col("_kr") + 1).cast("bigint"))
        .drop("_kf", "_kr", "_ko")
    )


def with_count_below(df: DataFrame, col: str | Column, name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the number of rows whose ``col`` is strictly smaller (nulls excluded).

    Rows are counted per distinct value first, so a value that most rows share is one row
    of the running total. The counted values are range-partitioned and checkpointed, so
    the totals and the sizes of lower partitions come from the same partitions.
    """
    n = partitions or _partitions(df)
    c = F.col(col) if isinstance(col, str) else col
    rows = df.where(c.isNotNull()).withColumn("_kv", c)
    counts = _stable(rows.groupBy("_kv").agg(F.count(F.lit(1)).alias("_kc")).repartitionByRange(n, "_kv"))
    counts = counts.withColumn("_kp", F.spark_partition_id())
    sizes = counts.groupBy("_kp").agg(F.sum("_kc").alias("_kn"))
    before = Window.partitionBy("_kp").orderBy("_kv").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("_kr", F.coalesce(F.sum("_kc").over(before), F.lit(0))).join(F.broadcast(_offsets(sizes)), "_kp")
    below = below.select("_kv", (F.col("_ko") + F.col("_kr")).cast("bigint").alias(name))
    return rows.join(below, "_kv").drop("_kv")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Marks a lookup table for broadcast when it has at most ``max_rows`` rows.

    The count runs on the (stored, small) lookup table itself. Beyond the limit the
    table is returned unmarked and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
