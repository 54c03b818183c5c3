"""Exact top-k search by inner product over vector-approximation blocks.

Vectors are dealt into blocks. In each block every component is also held as one of a
few cells; scanning the cells bounds each vector's score for a query. The exact vectors
are then read in the order of their bounds until none that is left can reach the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

#: Bytes of a block's vectors and of a block's queries, and cells for each component.
BLOCK_BYTES, QUERY_BYTES, CELLS = 4 << 20, 512 << 10, 16
#: Beyond so many blocks they grow, up to LARGE_BLOCK_BYTES, since every block gets all queries.
BLOCKS, LARGE_BLOCK_BYTES = 64, 16 << 20
#: Exact vectors read at a time.
READ = 32


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component isn't finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows, missing components as zero."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()[column.offsets[0].as_py() :]
    lengths = np.diff(ends)
    found = np.zeros((len(lengths), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = values[: lengths.sum()]
    return found


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query's place, id, score) of each query's ``k`` best vectors; ties go to the smaller id."""
    low, high = vectors.min(0), vectors.max(0)
    width = (high - low) / CELLS + 1e-9
    cells = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    middle, scaled = queries @ (low + width / 2), queries * width
    slack = np.abs(queries) @ (width / 2) + 1e-6 * (np.abs(queries) @ np.maximum(abs(low), abs(high))) + 1
    found = []
    for begin in range(0, len(queries), 128):
        some = slice(begin, begin + 128)
        # few cells at a time are turned into floats
        bounds = np.hstack([scaled[some] @ cells[i : i + 1024].T.astype(float) for i in range(0, len(cells), 1024)])
        bounds += (middle + slack)[some, None]
        for q, bound in enumerate(bounds, begin):
            best: list[tuple[int, int]] = []
            near = np.argpartition(-bound, min(8 * READ, len(bound) - 1))[: 8 * READ] if len(bound) > 8 * READ else np.arange(len(bound))
            order, at, all_ordered = near[np.argsort(-bound[near])], 0, len(near) == len(bound)
            while at < len(order) or not all_ordered:
                if at >= len(order):
                    order, all_ordered = np.argsort(-bound, kind="stable"), True
                    best, at = [], 0
                if len(best) == k and bound[order[at]] < -best[-1][0]:
                    break
                some = order[at : at + READ]
                some = some[ids[some] != own[q]]
                scores = vectors[some] @ queries[q]
                best = sorted([*best, *zip((-scores).tolist(), ids[some].tolist())])[:k]
                at += READ
            found += [(q, i, -score) for score, i in best]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). A score is the inner product;
    ties go to the smaller id. Shorter vectors count as ending in zeros. Rows with a null id
    or vector take no part; of vectors that share an id, none is found for a query of that id.
    No queries or no other vectors give no rows. Other columns are ignored.
    """
    rows = staged(vectors.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), "vector", is_query.alias("asks")), "vectors")
    size = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = size[2] or 0
    block_bytes = min(max(BLOCK_BYTES, size[0] * 8 * width // BLOCKS), LARGE_BLOCK_BYTES)
    blocks, query_blocks = (-(-n * 8 * width // most) or 1 for n, most in ((size[0], block_bytes), (size[1], QUERY_BYTES)))
    at = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    held = lambda df, names: df.agg(F.collect_list("vec_id").alias(names[0]), F.collect_list("vector").alias(names[1]))
    dealt = held(rows.groupBy(at(blocks, 1).alias("block")), ("ids", "vectors"))
    asked = held(rows.where("asks").groupBy(at(query_blocks, 2).alias("query_block")), ("query_ids", "queries"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, query_ids, queries = (batch[c][row].values for c in range(4))
                own = query_ids.to_numpy()
                found = search_block(_matrix(vectors, width), ids.to_numpy(), _matrix(queries, width), own, k)
                place, near, score = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(own[place]), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    # the queries are small until each block has a copy, so Spark would send all copies through the driver
    near = asked.hint("merge").join(dealt, "block").select("ids", "vectors", "query_ids", "queries")
    near = near.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
