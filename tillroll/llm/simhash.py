"""SimHash near-duplicates by an exact, tiled comparison of fingerprints.

Fingerprints that agree in the population counts of their four 16-bit words form a
tile, and large tiles are cut. Two tiles are compared only if their counts differ by no
more than the radius in total: each differing bit changes one count by one at most, so
no link is lost. A pair of tiles is compared whole, by numpy's exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.staging import bound_batches, staged

#: About this many fingerprints are in a tile.
TILE = 2048
WORDS = 4
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_SPACE = str.maketrans({c: " " for c in "\t\n\x0b\f\r"})


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64 bits; a bit is set if it is in over half the hashes of the text's word shingles.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = [w for w in (text or "").translate(_LOWER).translate(_SPACE).split(" ") if w]
    if not words:
        return 0
    counts, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for begin in range(0, n, 1 << 15):
        part = words[begin : min(begin + (1 << 15), n) + shingle - 1]
        texts = map(" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in texts), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a whole text as ``long`` (its 64 bits, signed)."""

    bound_batches()

    @F.arrow_udf("long")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([simhash(x.as_py(), shingle) for x in batch], np.uint64).view(np.int64))

    return found(text)


def _spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within the radius, at most one for each fingerprint."""
    found = [
        (rows + begin, columns)
        for begin in range(0, len(left), 256)
        for rows, columns in [np.nonzero(np.bitwise_count(left[begin : begin + 256, None] ^ right) <= radius)]
    ]
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = at[np.concatenate([rows for rows, _ in found])]
    b = at[len(left) + np.concatenate([columns for _, columns in found])]
    root = np.arange(len(values))
    while len(a):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Values are linked directly or through others within the radius of each other.
    """
    word = lambda i: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
    tile = sum(word(i).cast("int") * 32**i for i in range(WORDS))
    prints = prints.select("fingerprint", tile.alias("tile"))
    # at most 17 ** 4 rows: one for each combination of counts
    cuts = prints.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("cuts"))
    cuts = F.broadcast(staged(cuts, "tile-sizes"))
    cut = F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int")
    tiles = staged(
        prints.join(cuts, "tile").groupBy("tile", cut.alias("cut")).agg(F.collect_list("fingerprint").alias("values")), "tiles"
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=WORDS) if sum(map(abs, s)) <= radius]
    shifts = [d for s in steps if (d := sum(x * 32**i for i, x in enumerate(s))) >= 0]
    others = cuts.select(F.col("tile").alias("other"), F.col("cuts").alias("other_cuts"))
    pairs = (
        tiles.withColumn("other", F.explode(F.array(*[F.col("tile") + F.lit(d) for d in shifts])))
        .join(others, "other")
        .withColumn("other_cut", F.explode(F.sequence(F.lit(0), F.col("other_cuts").cast("int") - 1)))
        .where("other > tile or other_cut >= cut")
    )
    right = tiles.select(F.col("tile").alias("other"), F.col("cut").alias("other_cut"), F.col("values").alias("other_values"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.offsets.to_numpy(), c.values.to_numpy().view(np.uint64)) for c in (batch["values"], batch["other_values"])]
            found = [
                _spanning_links(*(values[ends[i] : ends[i + 1]] for ends, values in sides), radius)
                for i in range(batch.num_rows)
            ]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *part]).view(np.int64) for part in zip(*found)) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    joined = pairs.join(right, ["other", "other_cut"]).select("values", "other_values")
    return joined.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, row: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that a document reaches, itself included.
    Null and empty texts have fingerprint zero and are linked like any other. Null ids
    take part but name a component only if it has no other id. Other columns are ignored.

    If ``row`` names a column with a different number in each row, the result has it too,
    and ``kept`` is true for exactly one row of each component: of those with the smallest
    id, the one with the smallest number.
    """
    number = [F.col(row).cast("long").alias("row")] if row else []
    prints = staged(docs.select(F.col("doc_id").cast("long"), *number, fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row") if row else F.col("doc_id")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(first).alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius))
    classes = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    linked = classes.where("root != fingerprint").select("root").distinct()
    named = classes.join(linked, "root", "left_semi").groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = classes.join(named, "root", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    component_id = F.col("component_id.doc_id" if row else "component_id").alias("component_id")
    kept = [F.col("row").alias(row), (F.col("row") == F.col("component_id.row")).alias("kept")] if row else []
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), component_id, *kept
    )
