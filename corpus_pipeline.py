"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Results are written between
stages, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, language, packing, queries, simhash, surrogates
from tillroll.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents with text in a language that the labelled documents are written in.

    Texts that look like none of these languages go, as do null texts and those without
    letters. If no document has a label, every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify(F.col("text"), model, docs))
    known = (F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.familiar") >= language.FAMILIAR)
    return found.where(known).select(docs.columns)


def _one_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The one row of each group that is kept.

    Ids may be null or stand in several rows, so rows are told apart by a stored number.
    """
    numbered = staged(docs.withColumn("_row", F.monotonically_increasing_id()), f"{name}-numbered")
    dropped = staged(grouped(numbered).where("not kept").select("_row"), name)
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return _one_of_each(docs, lambda rows: exact_dedup.exact_groups(rows, row="_row"), "equal-texts")


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id."""
    return _one_of_each(docs, lambda rows: simhash.near_duplicates(rows, shingle=3, radius=2, row="_row"), "similar-texts")


def private_data_replaced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data and secrets in every document."""
    new = surrogates.pseudonymise(docs, queries.SURROGATE_KEY)
    return new.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences of 2048 tokens."""
    return packing.pack(docs, size=2048, end_id=1)


STAGES = [
    ("language", known_language),
    ("equal texts", one_of_equal),
    ("similar texts", one_of_similar),
    ("private data", private_data_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the folder's documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
