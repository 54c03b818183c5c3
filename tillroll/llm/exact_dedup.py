"""Exact deduplication by sorting documents on their content.

Splitters sampled from the normalised texts deal them out in ranges, each range is
sorted, and equal texts then stand next to each other and are compared in full. A text
with more than its share of all rows is cut into portions that are sorted apart and
joined again by their winners, so no task gets a large group whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

#: A text with more than this share of all rows is cut into portions of about this size.
PORTION = 1 / 1000
#: Characters that splitters have of a text. Of texts that begin alike, a hash decides, so
#: the driver never gathers whole texts to choose splitters from.
HEAD = 32


def normalised(text: Column) -> Column:
    """The text without white space; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def exact_groups(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are the same after white space is deleted. The document
    with the most characters stays, then the one with the smallest id. A null text counts
    as empty, and empty texts are equal. A null id is larger than all others; of several
    rows with the winning id, every one is kept, unless ``row`` names a column with a
    different number in each row: then the smallest number decides, exactly one row is
    kept, and the result has that column too. Other columns are ignored.
    """
    number = F.col(row) if row else F.lit(0)
    rows = docs.select(F.col("doc_id").cast("long"), number.cast("long").alias("row"), normalised(F.col("text")).alias("content"), F.char_length("text").alias("chars"))
    # at most 1 / PORTION texts can have more rows than that share
    sizes = rows.groupBy(F.xxhash64("content").alias("hash")).count()
    total = docs.count()
    large = staged(sizes.where(F.col("count") > F.lit(total * PORTION)), "frequent-texts")
    portions = F.ceil(F.col("count") / F.lit(max(1.0, total * PORTION)))
    dealt = (
        rows.withColumn("hash", F.xxhash64("content"))
        .join(F.broadcast(large), "hash", "left")
        .withColumn("portion", F.coalesce(F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), portions), F.lit(0)))
        .withColumn("head", F.substring("content", 1, HEAD))
        .select("doc_id", "row", "head", "hash", "portion", "content", F.coalesce("chars", F.lit(0)).alias("chars"), F.col("count").isNotNull().alias("cut"))
        .repartitionByRange("head", "hash", "portion")
    )
    best = Window.partitionBy("head", "hash", "portion", "content").orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"), "row")
    equal = best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = dealt.select(
        "doc_id",
        "row",
        "cut",
        F.first("doc_id").over(best).alias("keep_id"),
        F.first("row").over(best).alias("keep_row"),
        F.first("chars").over(best).alias("keep_chars"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        (F.row_number().over(best) == 1).alias("first"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    compared = staged(compared, "content-sort")
    winner = F.struct(-F.col("keep_chars"), F.col("keep_id").isNull(), "keep_id", "keep_row")
    joined = compared.where("cut and first").groupBy("text_sha256").agg(
        F.min(winner).alias("joined"), F.sum("group_size").alias("joined_size")
    )
    keep_id, keep_row = (F.when(F.col("joined_size").isNull(), F.col(x)).otherwise(F.col(f"joined.{x}")) for x in ("keep_id", "keep_row"))
    return compared.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("joined_size", "group_size").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("row") == keep_row)).alias("kept"),
        "text_sha256",
        *([F.col("row").alias(row)] if row else []),
    )
