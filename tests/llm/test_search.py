"""Vector search and URL rules against plain loops."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.url_rules import judge
from tillroll.llm.vector_search import search_block, top_k, whole_numbers


def test_top_k_with_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)] + [None, [1.0, None], [float("nan")], [float("inf")], [], [0.5]]
    vectors[7] = vectors[8] = vectors[100]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    df = df.withColumn("vector", whole_numbers(F.col("embedding")))
    found = [tuple(r) for r in top_k(df, F.col("vec_id") % 50 == 0).collect()]
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    wanted = []
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(found) == sorted(wanted)
    assert top_k(df.limit(0), F.lit(True)).count() == 0


def test_queries_stay_off_the_driver(spark):
    rows = spark.range(600).select(F.col("id").alias("vec_id"), F.array(F.col("id"), F.lit(1).cast("long")).alias("vector"))
    found = top_k(rows, F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 60
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_many_ties_in_a_block():
    vectors, ids = np.ones((3000, 4), np.int64), np.arange(3000)[::-1].copy()
    found = search_block(vectors, ids, vectors[:1], np.array([0]), 5)
    assert sorted(i for _, i, _ in found) == [1, 2, 3, 4, 5]


RULES = [
    ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
    ("a.example.net/en/x", "block"), ("example.net/en/x/y", "block"), ("a.b.example.net", "block"), ("example.net/", "allow"),
]
URLS = [
    None, "", "no url", "http://", "http://a.net", "http://a.net/", "HTTP://A.Example.NET/en/x?q", "http://example.net/en/x/y/z", "http://a.example.net/en/x/y",
    "http://notexample.net/en/", "http://x.a.b.example.net", "http://example.com/de", "http://www.example.com/de/#a", "http://w.org/fr/?://b.net/", "http://org/fr/", "http://exämple.org/fr/a",
]


def _plain(url, rules):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for rule, verdict in rules:
        on, slash, below = rule.partition("/")
        if ("." + host).endswith("." + on) and path.startswith(slash + below):
            fitting.append((len(rule), len(on), rule, verdict))
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


@pytest.mark.parametrize("rules", [RULES, RULES[:4], []])
def test_longest_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    found = judge(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(found) == len(URLS) * 2
    for row in found:
        assert tuple(row)[1:] == _plain((URLS * 2)[row["page_id"]], rules)


def test_rules_are_found_from_any_range(spark):
    hosts = [f"{a}.{b}.com" for a in "abcdef" for b in "stuvwx"]
    rules = [(f"{host}/", "block") for host in hosts[::3]] + [("com/", "allow"), ("t.com/x", "block"), ("a.s.com/x/y", "allow")]
    urls = [f"http://{sub}{host}/{path}" for host in hosts for sub in ("", "www.") for path in ("", "x", "x/y/z")] + ["http://a.s.com/x"] * 300
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        found = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "rule string, verdict string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(urls)
    assert all(tuple(row)[1:] == _plain(urls[row["page_id"]], rules) for row in found)
