"""The filter audit against running every order of filters by hand."""

import re
from itertools import permutations

from tillroll.llm.filter_audit import FILTERS, failed_by, filter_audit

LONG = " ".join(f"word{i}" for i in range(200))


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }


def test_text_filters():
    for text in [LONG, "", LONG.upper(), "a " * 500, "É" * 90 + "AB", "É" * 98 + "AB", "x y " * 200, "100 %", LONG + " |"]:
        assert failed_by(text) == sum(bad << i for i, bad in enumerate(_fails(text).values())), text[:20]
    assert failed_by(None) == failed_by("")


def test_audit_of_all_orders(spark):
    texts = [LONG, LONG, LONG + " #", LONG.title(), "short", "short", "SHORT", "a " * 300, "a " * 300 + "&", None, "", "A* " * 5000]
    rows = [(i, text, ["x", "y", None, ""][i % 4]) for i, text in enumerate(texts)]
    rows += [(None, "short", "x"), (None, "only without id", "x"), (4, "short", "y"), *[(100 + i, LONG, "x") for i in range(30)]]
    labels = [(0, 1, 0), (1, 1, 1), (2, None, 1), (2, 1, 0), (6, 1, None), (105, 1, 1), (None, 1, 1), (999, 1, 1)]
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    said = lambda i, k: any(row[k] == 1 for row in labels if row[0] == i and i is not None)
    known = [
        (part or "", {k for k, bad in _fails(text or "").items() if bad} | ({"E"} if first.get(text or "", i) != i else set()), said(i, 1), said(i, 2))
        for i, text, part in rows
    ]
    wanted, shapley = {}, {}
    for part in {p for p, *_ in known}:
        for order in map("".join, permutations(FILTERS)):
            left = mine = [d for d in known if d[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                failing = [d for d in mine if name in d[1]]
                wanted[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in mine), sum(d[2] for d in gone), sum(d[3] for d in gone)
                )
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, part string, failed string")
    found = filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(wanted)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, part string")
    assert filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
