"""Conversations that begin alike, as a tree of shared beginnings.

Every different sequence of first turns is a node below the sequence without its last
turn. A walk around the tree enters and leaves each node once. Its arcs are linked to the
next arc, the list is ranked by taking out items between larger neighbours until it is
short, and what a subtree holds is the difference of running sums along the walk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged
from tillroll.operators.keys import with_dense_key

#: A list of so many items is ranked in one task.
SHORT_LIST = 50_000
#: Siblings that look up their parent together, and conversations named in one row.
SPAN, SLICE = 256, 10_000


def list_positions(items: DataFrame) -> DataFrame:
    """``id`` and ``position`` (from 0) in a list held as rows of ``id``, ``before``, ``after``.

    The first item has no ``before``, the last no ``after``. Each round takes out about a
    third of the items, none of them neighbours, and notes how far they are from the item
    before. Positions then come back in the opposite order.
    """
    items = staged(items.withColumn("gap", F.when(F.col("before").isNull(), 0).otherwise(1).cast("long")), "list")
    taken = []
    while items.count() > SHORT_LIST:
        draw = [F.xxhash64(F.lit(len(taken)), c) for c in ("id", "before", "after")]
        inner = F.col("before").isNotNull() & F.col("after").isNotNull()
        out = inner & (draw[0] < draw[1]) & (draw[0] < draw[2])
        taken.append(items.where(out))
        none = F.lit(None).cast("long")
        news = [
            items.where(~out).select("id", "before", "after", "gap", none.alias("new_before"), none.alias("new_after"), none.alias("more")),
            taken[-1].select(F.col("after").alias("id"), none, none, none, "before", none, "gap"),
            taken[-1].select(F.col("before").alias("id"), none, none, none, none, "after", none),
        ]
        told = news[0].union(news[1]).union(news[2]).groupBy("id").agg(*[F.max(c).alias(c) for c in news[0].columns[1:]])
        items = staged(told.select(
            "id",
            F.coalesce("new_before", "before").alias("before"),
            F.coalesce("new_after", "after").alias("after"),
            (F.col("gap") + F.coalesce("more", F.lit(0))).alias("gap"),
        ), "list")
    found = staged(items.coalesce(1).mapInArrow(_short_positions, "id long, position long"), "positions")
    for out in reversed(taken):
        place = found.select(F.col("id").alias("before"), "position")
        back = out.join(place, "before").select("id", (F.col("position") + F.col("gap")).alias("position"))
        found = staged(found.union(back), "positions")
    return found


def _short_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches([*batches], pa.schema([(c, pa.int64()) for c in ("id", "before", "after", "gap")]))
    ids, position = rows["id"].to_numpy(), rows["gap"].to_numpy().copy()
    order = np.argsort(ids)
    before = rows["before"].fill_null(-1).to_numpy()
    before = np.where(before < 0, np.arange(len(ids)), order[np.searchsorted(ids, before, sorter=order) % max(len(ids), 1)])
    for _ in range(len(ids).bit_length()):
        position, before = position + position[before], before[before]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(position)], ["id", "position"])


def _visits(turns: DataFrame, turnless: DataFrame | None, tokens: Column) -> DataFrame:
    """One row for each node that each conversation passes: ``depth``, two halves of its key, its parent's.

    A key combines the hashes of all turns so far with their places.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", F.row_number().over(by_turn).alias("depth"), F.lead(F.lit(False), 1, True).over(by_turn).alias("ends"))
    own = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth")]
    rows = rows.select("conv_id", "depth", "ends", tokens.cast("long").alias("tokens"), own[0].alias("own1"), own[1].alias("own2"))
    rows = rows.select("*", *[F.bit_xor(f"own{i}").over(so_far).alias(f"key{i}") for i in (1, 2)])
    rows = rows.select("conv_id", "depth", "ends", "tokens", "key1", "key2", *[F.col(f"key{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"parent{i}") for i in (1, 2)])
    top = rows.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if turnless is not None:
        top = top.union(turnless.select("conv_id", F.lit(True)).distinct())
    zero = F.lit(0).cast("long")
    return rows.union(top.select("conv_id", F.lit(0), "ends", zero, zero, zero, zero, zero))


def turn_trie(turns: DataFrame, turnless: DataFrame | None = None, tokens: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where conversations end.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; ``turnless`` lists conversations
    without turns in ``conv_id``. ``tokens`` measures a ``text`` (characters by default).

    Nodes have ``node`` (a number), ``conv_id`` (the smallest conversation that begins
    so), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, and over the whole
    subtree ``n_leaves`` and ``saved_tokens``: the tokens not computed again if every
    shared beginning is computed once. The second table has ``node`` and ascending
    ``conv_ids`` of conversations that end there, 10,000 at most in each ``slice``.

    Turns follow by number, null first, then role and text; repeated rows stay. A null
    role or text is empty. Rows with a null ``conv_id`` are one conversation, which is
    counted but not named. No conversations give no nodes. Other columns are ignored.
    """
    visits = staged(_visits(turns, turnless, F.char_length("text") if tokens is None else tokens), "visits")
    key, parent = ["depth", "key1", "key2"], ["depth", "parent1", "parent2"]
    nodes = visits.groupBy(*key, "parent1", "parent2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("tokens").alias("tokens")
    )
    # siblings get successive numbers
    nodes = with_dense_key(nodes, [*parent, "conv_id"], "node")
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2"))
    nodes = staged(nodes.join(below.agg(F.min("node").alias("first"), F.max("node").alias("last")), key, "left"), "nodes")
    # parents are repeated for every SPAN numbers, so that no task gets all children of one
    spans = F.explode(F.sequence(F.floor(F.col("first") / SPAN), F.floor(F.col("last") / SPAN)))
    over = nodes.where("first is not null").select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), spans.alias("span"),
        F.struct("node", "conv_id", "first", "last").alias("parent"),
    )
    nodes = nodes.withColumn("span", F.floor(F.col("node") / SPAN)).join(over, [*parent, "span"], "left")
    nodes = staged(nodes.select("node", "conv_id", "depth", "key1", "key2", "n_convs", "tokens", "first", "last", "parent"), "family")

    enter, leave = lambda node: 2 * F.col(node), lambda node: 2 * F.col(node) + 1
    arcs = F.array(
        F.struct(
            enter("node").alias("id"),
            F.when(F.col("node") == F.col("parent.first"), enter("parent.node")).when(F.col("parent").isNotNull(), enter("node") - 1).alias("before"),
            F.coalesce(enter("first"), leave("node")).alias("after"),
        ),
        F.struct(
            leave("node").alias("id"),
            F.coalesce(leave("last"), enter("node")).alias("before"),
            F.when(F.col("node") == F.col("parent.last"), leave("parent.node")).when(F.col("parent").isNotNull(), leave("node") + 1).alias("after"),
        ),
    )
    sums = _subtree_sums(list_positions(nodes.select(F.inline(arcs))), nodes.select(
        "node", F.col("first").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")
    ))
    tree = nodes.join(sums, "node").select(
        "node", "conv_id", F.col("depth").cast("long"), F.col("parent.conv_id").alias("parent_conv_id"), "n_convs",
        F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
    )
    ends = visits.where("ends").groupBy(*key, F.floor(F.col("conv_id") / SLICE).alias("slice"))
    ends = ends.agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids")).join(nodes.select("node", *key), key)
    return tree, ends.select("node", "slice", "conv_ids")


def _subtree_sums(positions: DataFrame, values: DataFrame) -> DataFrame:
    """``values`` by ``node``, each column summed over the node's subtree.

    Running sums are taken in stretches of the walk, some for each shuffle partition, and
    begin with the total of all earlier stretches.
    """
    names = [c for c in values.columns if c != "node"]
    stretches = 8 * int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = positions.count() // stretches + 1
    walk = positions.withColumn("node", F.floor(F.col("id") / 2)).join(values, "node")
    value = [F.when(F.col("id") % 2 == 0, F.col(c)).otherwise(0).alias(c) for c in names]
    walk = staged(walk.select("node", "position", F.floor(F.col("position") / length).alias("stretch"), *value), "walk")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = walk.groupBy("stretch").agg(*[F.sum(c).alias(c) for c in names])
    begins = begins.select("stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in names])
    so_far = Window.partitionBy("stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    walk = walk.select("*", *[F.sum(c).over(so_far).alias(f"{c}_here") for c in names]).join(F.broadcast(begins), "stretch")
    total = {c: F.col(f"{c}_before") + F.col(f"{c}_here") for c in names}
    return walk.groupBy("node").agg(*[(F.max(total[c]) - F.min(total[c]) + F.max(c)).alias(c) for c in names])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of its conversations' ids, ascending and joined by commas.

    A node's slices are hashed one after the other and never held together.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, found = None, None, []
        for batch in batches:
            for row, ids in zip(batch["node"].to_pylist(), batch["conv_ids"].to_pylist()):
                if row != node and node is not None:
                    found.append((node, state.hexdigest()))
                state, comma = (state, ",") if row == node else (hashlib.sha256(), "")
                node = row
                state.update((comma + ",".join(map(str, ids))).encode())
            yield _digest_rows(found)
            found = []
        if node is not None:
            yield _digest_rows([(node, state.hexdigest())])

    ends = ends.where(F.size("conv_ids") > 0).repartition("node").sortWithinPartitions("node", "slice")
    return ends.select("node", "conv_ids").mapInArrow(digests, "node long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
