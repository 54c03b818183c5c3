"""Recommendations against a list of best sellers."""

import random

from tillroll.operators.recommendations import recommend
from tillroll.plans import jobs


def test_recommendations_beat_best_sellers(spark):
    """Customers, made up for this test, mostly buy from one of five ranges of products."""
    rng = random.Random(1)
    bought, later = {}, {}
    for c in range(300):
        taste = [f"P{c % 5}-{i}" for i in range(20)]
        basket = rng.sample(taste, 12) + [f"P{rng.randrange(5)}-{rng.randrange(20)}" for _ in range(2)]
        rest = sorted(set(taste) - set(basket))
        later[f"c{c}"], bought[f"c{c}"] = set(rest[:4]), set(basket)
    rows = [(f"{c}{i}", p, c) for c, products in bought.items() for i, p in enumerate(products)]
    rows += [("x", "P1-1", None), ("x", None, "c1"), ("y1", "p1-1 ", "C1 ")]
    found = recommend(spark.createDataFrame(rows, "invoice_no string, stock_code string, customer_id string"), count=8).collect()
    lists = {}
    for r in found:
        lists.setdefault(r["customer_id"].lower().rstrip(), []).append(r["stock_code"].upper().rstrip())
    assert set(lists) == set(bought) and all(len(p) == 8 and not set(p) & bought[c] for c, p in lists.items() if c != "c1")
    sold = [p for products in bought.values() for p in products]
    best = sorted(set(sold), key=sold.count, reverse=True)
    hits = sum(len(later[c] & set(p)) for c, p in lists.items())
    plain = sum(len(later[c] & set([p for p in best if p not in bought[c]][:8])) for c in lists)
    assert hits > 3 * plain


def test_nobody_gets_what_they_have(spark, small):
    found = jobs.product_recommendations(spark, small)
    assert found.count() > 0 and found.where("rank > 10 or stock_code is null").count() == 0
    assert recommend(jobs.silver_fact_main(spark, small).limit(0)).count() == 0
