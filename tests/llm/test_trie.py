"""Shared beginnings of conversations against a plain loop."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import turn_trie
from tillroll.llm.queries import trie_digests


def _wanted(rows, turnless):
    turns = {c: [] for c in turnless}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv, said in turns.items():
        said = [(role, text) for _, _, role, text in sorted(said)]
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append((conv, d == len(said)))
    below = {node: [n for n in members if n and n[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    named = {node: min((c for c, _ in convs if c is not None), default=None) for node, convs in members.items()}
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(c for c, ends in members[node] if ends and c is not None)).encode())
    return sorted(
        (
            (named[n], len(n), named[n[:-1]] if n else None, len(members[n]), len(below[n]), leaves[n], saved[n], digest(n).hexdigest())
            for n in members
        ),
        key=str,
    )


@pytest.fixture()
def short_lists(monkeypatch):
    monkeypatch.setattr(turn_trie, "SHORT_LIST", 40)
    monkeypatch.setattr(turn_trie, "SPAN", 3)
    monkeypatch.setattr(turn_trie, "SLICE", 7)


def test_trie_of_random_conversations(spark, short_lists):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é€"])) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(c, 0, "user", "the same beginning") for c in range(100, 140)]
    # odd rows: no number, no role or text, a repeated row, a number twice, no conversation
    rows += [(200, None, "user", None), (200, 0, None, "x"), (200, 0, None, "x"), (201, 1, "user", "b"), (201, 1, "user", "a"), (None, 0, "user", "a")]
    rows += [(300, 0, "user", "long " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    turnless = spark.createDataFrame([(500,), (501,)], "conv_id long")
    found = sorted(map(tuple, trie_digests(turns, turnless).collect()), key=str)
    assert found == _wanted(rows, [500, 501])


def test_empty_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_digests(turns, turns.select("conv_id")).count() == 0


def test_positions_in_a_long_list(spark, short_lists):
    order = random.Random(1).sample(range(2000), 2000)
    links = zip(order, [None, *order], [*order[1:], None])
    found = turn_trie.list_positions(spark.createDataFrame([*links], "id long, before long, after long"))
    assert [r["id"] for r in found.orderBy("position").collect()] == order
