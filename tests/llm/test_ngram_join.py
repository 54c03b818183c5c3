"""The n-gram join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from tillroll.llm import ngram_join
from tillroll.llm.ngram_join import equal_parts, ngram_groups, overlap_links


def _set(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def _wanted(rows, percent=90):
    sets, root = [_set(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    ids = {r: min((rows[i][0] for i, x in enumerate(root) if x == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((doc, len(s), ids[r]) for (doc, _), s, r in zip(rows, sets, root)), key=str)


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.choice([0, len(words), rng.randrange(len(words))])
        words[at : at + rng.randint(0, 1)] = [f"new{rng.randrange(99)}"][: rng.randint(0, 1)]
        words = words or ["none"]
    return " ".join(words)


@pytest.mark.parametrize("percent", [90, 60])
def test_groups_of_edited_texts(spark, monkeypatch, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 16)
    rng, texts = random.Random(percent), []
    for _ in range(60):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 3, 12, 13, 25, 60, 120]))]
        texts += [_edited(rng, words, rng.choice([0, 1, 1, 2, 3])) for _ in range(6)]
    hot = [f"hot{i}" for i in range(80)]
    texts += [_edited(rng, hot, rng.randint(0, 3)) for _ in range(60)]
    texts += [None, "", " \t", "One TWO three", "one two THREE", *["same words again and again"] * 30, "w " * 30_000]
    rows = [*enumerate(texts), (None, "same words again and again"), (None, "no id here"), (3, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, set_id string")
    assert sorted(map(tuple, ngram_groups(docs, 3, percent).collect()), key=str) == _wanted(rows, percent)


def test_no_documents(spark):
    assert ngram_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_have_an_equal_part():
    rng = np.random.default_rng(2)
    for size in [*range(1, 40), 100, 257, 1000, 5000]:
        for _ in range(20):
            both = np.unique(rng.integers(0, 2**64 - 1, size, np.uint64))
            more = np.unique(np.concatenate([both, rng.integers(0, 2**64 - 1, size // 9, np.uint64)]))
            if len(more) > len(both):
                assert np.intersect1d(equal_parts(both, 90), equal_parts(more, 90)).size, size


def test_overlaps_over_several_blocks_of_columns(monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_COLUMNS", 16)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 10**6, 200)
    sets = [np.unique(np.concatenate([rng.choice(base, 190, False), rng.integers(0, 10**6, rng.integers(0, 12))])) for _ in range(30)]
    for split in (0, 11):
        a, b = overlap_links(np.array([len(s) for s in sets]), np.concatenate(sets), split, 90)
        wanted = {
            (i, j)
            for i, s in enumerate(sets)
            for j, t in enumerate(sets)
            if (i < split <= j or (not split and i != j)) and 100 * len(np.intersect1d(s, t)) >= 90 * len(np.union1d(s, t))
        }
        assert set(zip(a.tolist(), b.tolist())) == wanted
        assert 0 < len(wanted) < 870
