"""Links between documents that share most of their word n-grams.

Overlaps are a product of the document x n-gram matrix with its transpose, computed in
blocks. The matrix's rows are first sorted into families that can hold links at all: two
similar sets differ in few n-grams, so if both are cut into a few more parts than that by
n-gram, some part is the same in both. Only sets with an equal part are in one family.
Within a family, blocks of rows are multiplied column block by column block. The sum of a
pair's counts is its overlap, and rows that can't reach the overlap which their sizes ask
for are left out of the next blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, spanning_links
from tillroll.llm.staging import bound_batches, staged

#: A block of rows has about this many n-grams and documents at most.
BLOCK_ENTRIES, BLOCK_ROWS = 1 << 18, 1024
BLOCK_COLUMNS = 4096
#: Sizes within this factor of each other are cut into the same number of parts.
BAND = 1.25


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct word n-grams; ``hashes`` keeps those of words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer
    words than ``size`` is one n-gram, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        found = _mix(found + codes[i : i + len(found)] + np.uint64(1))
    return np.unique(found)


def _bands(percent: int, largest: int) -> list[int]:
    """The largest set size in each band; sets in the first are only similar if they are equal."""
    bands = [(99 + percent) // (2 * (100 - percent))]
    while bands[-1] < largest:
        bands.append(int(bands[-1] * BAND) + 1)
    return bands


def equal_parts(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set; two different similar sets have one in common at least.

    Sets of which the larger is in some band differ in ``apart`` n-grams at most. They are
    cut into more parts than that, so several parts are the same in both. Parts with fewer
    than two n-grams say little and are left out where the rest is enough.
    """
    bands = _bands(percent, len(ngrams) * 100 // percent)
    found = [np.zeros(0, np.uint64)]
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(ngrams), dtype=np.uint64)])
    first = int(np.searchsorted(bands, len(ngrams)))
    for band in range(max(1, first), len(bands)):
        apart = 2 * bands[band] * (100 - percent) // (100 + percent)
        spare = 1 + apart // 8
        parts = apart + 1 + spare
        part = ((ngrams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        sizes = np.bincount(part.astype(np.int64), minlength=parts)
        ends = np.cumsum(sizes)
        hashes = _mix(totals[ends] - totals[ends - sizes] + _mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        thin = sizes < 2
        found.append(hashes if thin.sum() > spare else hashes[~thin])
    return np.concatenate(found)


def set_profile(text: Column, size: int, percent: int) -> Column:
    """``n_shingles``, ``set_id`` (equal for equal sets) and ``parts`` of a whole text's n-gram set."""
    bound_batches()

    @F.arrow_udf("n_shingles long, set_id binary, parts array<long>")
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes = _WordHashes()
            sets = [ngram_set(text.as_py(), size, hashes) for text in texts]
            parts = [equal_parts(s, percent).view(np.int64) for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                _lists(parts),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "set_id", "parts"])

    return profile(text)


def ngrams(text: Column, size: int) -> Column:
    """``ngram_set`` of a whole text as ``array<long>``."""
    bound_batches()

    @F.arrow_udf("array<long>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes = _WordHashes()
            yield _lists([ngram_set(text.as_py(), size, hashes).view(np.int64) for text in texts])

    return found(text)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def overlap_links(sizes: np.ndarray, entries: np.ndarray, split: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least ``percent`` of the n-grams of both in common.

    Row i is the next ``sizes[i]`` of ``entries``. If ``split`` is 0, all rows are compared
    with each other, otherwise those before ``split`` with the others.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values, column = np.unique(entries, return_inverse=True)
    sides = [np.arange(len(sizes))] * 2 if not split else [np.arange(split), np.arange(split, len(sizes))]
    if split:
        shared = np.bincount(column[owner < split], minlength=len(values)).astype(bool) & np.bincount(column[owner >= split], minlength=len(values)).astype(bool)
    else:
        shared = np.bincount(column) > 1
    # an overlap is at least this share of either set, so a row with fewer shared entries has no link
    left = np.bincount(owner[shared[column]], minlength=len(sizes))
    open_ = 100 * left >= percent * sizes
    use = shared[column] & open_[owner]
    owner, column = owner[use], (np.cumsum(shared) - 1)[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    a, b = (side[open_[side]] for side in sides)
    counts = np.zeros((len(a), len(b)))
    need = percent * (sizes[a][:, None] + sizes[b]) / (100 + percent)
    for begin in range(0, int(shared.sum()), BLOCK_COLUMNS):
        if not counts.size:
            break
        here = slice(*np.searchsorted(column, [begin, begin + BLOCK_COLUMNS]))
        dense = np.zeros((len(sizes), BLOCK_COLUMNS if begin or shared.sum() > BLOCK_COLUMNS else int(shared.sum())), np.float32)
        dense[owner[here], column[here] - begin] = 1
        left -= np.bincount(owner[here], minlength=len(sizes))
        counts += dense[a] @ dense[b].T
        hopeful = counts + np.minimum(left[a][:, None], left[b]) >= need - 1e-6
        keep_a, keep_b = hopeful.any(axis=1), hopeful.any(axis=0)
        a, b, counts, need = a[keep_a], b[keep_b], counts[keep_a][:, keep_b], need[keep_a][:, keep_b]
    both = (sizes[a][:, None] + sizes[b]).astype(np.int64)
    i, j = np.nonzero(((100 + percent) * counts.astype(np.int64) >= percent * both) & (a[:, None] != b))
    return a[i], b[j]


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family.

    ``sets`` has ``set_id``, ``family``, ``n_shingles`` and ``ngrams``. Sets are linked
    directly or through others, so there are fewer links than sets in every pair of blocks.
    """
    cuts = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_ENTRIES, F.count(F.lit(1)) / BLOCK_ROWS)).cast("int")
    large = sets.groupBy("family").agg(cuts.alias("cuts")).where("cuts > 1")
    cut = F.pmod(F.xxhash64("set_id"), F.coalesce("cuts", F.lit(1))).cast("int")
    blocks = sets.join(large, "family", "left").groupBy("family", F.coalesce("cuts", F.lit(1)).alias("cuts"), cut.alias("cut"))
    blocks = staged(blocks.agg(F.collect_list(F.struct("set_id", "ngrams")).alias("rows")), "ngram-blocks")
    pairs = blocks.where("cut < cuts - 1").withColumn("other", F.explode(F.sequence(F.col("cut") + 1, F.col("cuts") - 1)))
    others = blocks.select("family", F.col("cut").alias("other"), F.col("rows").alias("other_rows"))
    alone = blocks.where(F.size("rows") > 1).select("rows", F.lit(None).cast(blocks.schema["rows"].dataType).alias("other_rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [s for s in (batch["rows"][i].values, batch["other_rows"][i].values) if s is not None]
                ids = pa.concat_arrays([s.field("set_id") for s in sides])
                lists = pa.concat_arrays([s.field("ngrams") for s in sides])
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                split = len(sides[0]) if len(sides) > 1 else 0
                links = overlap_links(sizes, lists.flatten().to_numpy(), split, percent)
                a, b = spanning_links(*links, len(sizes))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    joined = pairs.join(others, ["family", "other"]).select("rows", "other_rows")
    return alone.unionByName(joined).mapInArrow(compare, "a binary, b binary")


def ngram_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents are linked if at least ``percent`` of all distinct n-grams of the two are in
    both. ``component_id`` is the smallest ``doc_id`` that a document reaches, itself
    included. Null texts and texts without words have no n-grams and no links. Null ids
    take part but name a component only if it has no other id; rows with the same id are
    documents of their own. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    text_key = F.xxhash64("text").alias("text_key")
    profiles = docs.select("doc_id", text_key, set_profile(F.col("text"), size, percent).alias("profile"))
    profiles = staged(profiles.select("doc_id", "text_key", "profile.*"), "ngram-profiles")
    some = profiles.where("n_shingles > 0").groupBy("set_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    classes = some.agg(first, F.first("n_shingles").alias("n_shingles"))

    parts = some.agg(F.first("parts").alias("parts")).select("set_id", F.explode("parts").alias("part"))
    families = connected_components(_neighbours(parts)).select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    # one document of each set in a family is read again, so that the n-grams of the rest are never stored
    wanted = classes.join(families, "set_id").select("set_id", "family", "n_shingles", "first.doc_id", "first.text_key")
    texts = docs.withColumn("key", text_key).withColumnRenamed("doc_id", "id")
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    texts = texts.dropDuplicates(["id", "key"])
    links = similar_sets(texts.select("set_id", "family", "n_shingles", ngrams(F.col("text"), size).alias("ngrams")), percent)

    roots = connected_components(links)
    named = roots.join(classes, F.col("node") == F.col("set_id")).select("root", "set_id", "first.unnamed", "first.doc_id")
    names = named.groupBy("root").agg(F.min(F.struct("unnamed", "doc_id"))["doc_id"].alias("component_id"))
    linked = named.join(names, "root").select("set_id", "component_id")
    alone = classes.join(linked, "set_id", "left_anti").select("set_id", F.col("first.doc_id").alias("component_id"))
    found = profiles.join(linked.unionByName(alone), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def _neighbours(parts: DataFrame) -> DataFrame:
    """Links (a, b) between sets that follow one another among those with the same part."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            part = batch["part"].to_numpy()
            same = np.flatnonzero(part[1:] == part[:-1])
            ids = batch["set_id"]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(same)), ids.take(pa.array(same + 1))], ["a", "b"])

    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(follow, "a binary, b binary")
