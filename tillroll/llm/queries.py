"""Corpus jobs over an input folder, one function of (spark, folder) each.

Each job runs one operator over its whole table and reports every row's outcome, texts
as checksums, so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, chat, exact_dedup, filter_audit, language, main_text, ngram_join, packing
from tillroll.llm import simhash, surrogates, turn_trie, url_rules, vector_search

#: Rules for page addresses: a host and the beginning of a path, and what they say.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Key of the surrogates where a deployment sets none of its own.
SURROGATE_KEY = "tillroll"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that hasn't seen the quarter held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model, docs).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), size=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss text back from the formatted windows."""
    windows = chat.chat_windows(conversations)
    turns = F.transform(chat.new_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = lambda s: chat.unescape(F.col("text").substr((s["start"] + 1).cast("int"), s["length"].cast("int")))
    read = windows.select(
        "conv_id",
        F.struct("window", turns.alias("turns"), F.transform("loss_spans", masked).alias("loss")).alias("w"),
        F.char_length("text").alias("chars"),
    )
    read = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    turns, loss = F.flatten("w.turns"), F.array_join(F.flatten("w.loss"), "")
    return read.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes its ids again."""
    docs = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    docs = surrogates.pseudonymise(_table(spark, folder, "documents"), SURROGATE_KEY)
    return docs.select("doc_id", "text", "surrogates")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge(_table(spark, folder, "pages"), rules, otherwise="allow")


def trie_digests(turns: DataFrame, turnless: DataFrame) -> DataFrame:
    """The tree of shared beginnings, with a digest of the conversations that end at each node."""
    nodes, ends = turn_trie.turn_trie(turns, turnless)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    columns = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    return nodes.join(turn_trie.end_digests(ends), "node", "left").select(*columns, digest)


def filters_compared(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source's documents, in every order."""
    docs = _table(spark, folder, "documents").withColumn("part", F.col("source"))
    return filter_audit.filter_audit(docs, _table(spark, folder, "labels"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles or more."""
    return ngram_join.ngram_groups(_table(spark, folder, "documents"), size=3, percent=90)
