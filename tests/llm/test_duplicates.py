"""Exact and near duplicates against plain loops."""

import collections
import random
import re

import numpy as np
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.exact_dedup import exact_groups
from tillroll.llm.simhash import fingerprint_links, near_duplicates, simhash

TEXTS = ["a b", "ab ", "a  b\n", None, "", " \t", "x", "A b", "a b", "y" * 50_000, "ab", "ab", *["hot text"] * 40, *["hottext"] * 3]


def test_equal_texts(documents):
    docs = documents(TEXTS, keep_id="clash", content="clash")
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), i))
    wanted = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    found = exact_groups(docs).collect()
    assert len(found) == len(TEXTS)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == wanted
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    assert exact_groups(docs.limit(0)).count() == 0


def test_simhash_bits():
    text = "The  CAT sat\non the\tmat É"
    words = ["the", "cat", "sat", "on", "the", "mat", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text) == wanted
    assert simhash("two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def _components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_join_everything_within_the_radius(spark):
    rng = random.Random(3)
    values = {0, 1, 3, 7, 15, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    values = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    bits = np.array(values, np.int64).view(np.uint64)
    close = [(i, j) for i in range(len(bits)) for j in range(i) if bin(int(bits[i] ^ bits[j])).count("1") <= 2]
    wanted = {values[i]: values[r] for i, r in enumerate(_components(len(values), close))}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == wanted


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_near_duplicates_of_odd_rows(documents):
    texts = [None, "", "one two three four", "ONE two  three four", "something else entirely here", "one two"]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(texts, fingerprint="clash")).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}
    assert near_duplicates(documents([]).limit(0)).count() == 0
