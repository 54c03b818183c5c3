"""How quality filters interact: what each removes, in every order they could run in.

A document leaves at its earliest failing filter. With a mask matrix (0 where a document
fails a filter, infinite where it passes) and a matrix of each filter's position in each
order, that step is a matrix product with minimum for sum and plus for product. Documents
with the same mask leave together, so Spark only counts documents by part and mask, and
the product runs on those counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import bound_batches, staged

#: A: too short, B: too repetitive, C: too many capitals, D: markup or code, E: a copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = re.compile(rb"[#$%&*|]")


def failed_by(text: str | None) -> int:
    """The filters A to D that a text fails, as bits; null is empty.

    A word is a run of anything but ASCII white space.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    few = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text)
    return few | repetitive << 1 | loud << 2 | (_MARKS.search(data) is not None) << 3


def text_failures(text: Column) -> Column:
    """``failed_by`` of a whole text as a column."""
    bound_batches()

    @F.arrow_udf("int")
    def failed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([failed_by(text.as_py()) for text in texts], pa.int32())

    return failed(text)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: ``part``, ``failed``, ``docs``, ``good``, ``toxic``.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. ``failed`` has one bit for each of FILTERS. A document is a copy if a
    smaller ``doc_id`` has the same text anywhere in the table; a null id counts as larger
    than all others, and rows with the same id aren't copies of each other. Null texts and
    parts are empty. Where a document has several labels, any that says 1 counts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_id"),
        text_failures(F.col("text")).alias("failed"),
    )
    rows = staged(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("docs")), "failures")
    # equal texts are joined by text and id, so a text that fills much of the table is spread out
    first = rows.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    first = first.select(F.col("text_id").alias("of_text"), "first_id", F.lit(True).alias("original"))
    says = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("long").alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))]
    )
    rows = rows.join(first, (F.col("text_id") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    rows = rows.join(says, F.col("doc_id") == F.col("labelled"), "left")
    failed = F.col("failed") + F.when(F.col("original"), 0).otherwise(COPY)
    return rows.groupBy("part", failed.alias("failed")).agg(
        F.sum("docs").alias("docs"),
        *[F.coalesce(F.sum(F.col("docs") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")],
    )


def removal_steps(failed: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray]:
    """When documents leave: (mask x order, filters + 1 if never), and each filter's position.

    Orders are all permutations of the filters in lexicographic order; steps begin with 1.
    """
    places = 1 + np.argsort(np.array(list(permutations(range(filters)))), axis=1)
    passes = np.where(failed[:, None] >> np.arange(filters) & 1, 0, filters + 1)
    steps = np.full((len(failed), len(places)), filters + 1)
    for k in range(filters):
        np.minimum(steps, passes[:, k, None] + places[:, k], out=steps)
    return steps, places


def order_counts(counts: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part, from its documents counted by mask."""
    n, failed = len(FILTERS), counts["failed"].to_numpy()
    steps, places = removal_steps(failed, n)
    orders = np.arange(len(places))
    weights = {c: counts[c].to_numpy(np.int64) for c in ("docs", "good", "toxic")}
    lost = {}
    for name, weight in weights.items():
        lost[name] = np.zeros((len(places), n + 2), np.int64)
        np.add.at(lost[name], (orders, steps), weight[:, None])
        lost[name] = lost[name][:, 1 : n + 1]
    at_step = np.argsort(places, axis=1)
    fails = np.array([weights["docs"][failed >> k & 1 == 1].sum() for k in range(n)])
    alone = np.array([weights["docs"][failed == 1 << k].sum() for k in range(n)])
    shares = np.zeros(n, np.int64)
    np.add.at(shares, at_step, lost["docs"])
    columns = {
        "kept": weights["docs"].sum() - lost["docs"].cumsum(axis=1),
        "removed": lost["docs"],
        "redundant": fails[at_step] - lost["docs"],
        "unique_fails": alone[at_step],
        "good_lost": lost["good"],
        "toxic_lost": lost["toxic"],
        "shapley": shares[at_step],
    }
    names = ["".join(FILTERS[k] for k in order) for order in at_step]
    return pd.DataFrame({
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(names, n),
        "step": np.tile(np.arange(1, n + 1), len(names)),
        **{name: values.ravel() for name, values in columns.items()},
    })


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at its step of every order, for each part of the documents.

    Returns one row per part, ``filter_order`` and ``step``: documents ``kept`` after the
    step and ``removed`` by it, those it would have removed had an earlier filter not done
    so (``redundant``), those that only this filter finds (``unique_fails``), the good and
    toxic ones among the removed, and ``shapley``, what the filter removes summed over all
    orders. For columns and odd rows see ``document_failures``; no documents give no rows.
    """
    counted = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counted)
    # a group has one row for each mask, 32 at most
    return document_failures(docs, labels).groupBy("part").applyInPandas(order_counts, schema)
