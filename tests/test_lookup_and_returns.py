"""Names alike, net sales, the lookup table's layout and changes between export files, on lines made up for these tests."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.test_purchases import RAW, day, line
from tillroll.operators import deliveries, lookup, returns, similar_names
from tillroll.operators.dimensions import dim_country, dim_customer, dim_date, dim_product
from tillroll.operators.facts import sales_fact
from tillroll.session import now_utc, run_timestamp
from tillroll.sources.tables import Warehouse


def alike(spark, *names, percent=80):
    rows = [("1", f"c{i % 2}", name, 1, day(0), Decimal("1.00"), "7", "France") for i, name in enumerate(names)]
    named = similar_names.names_and_codes(spark.createDataFrame(rows, RAW))
    return {(r.product_name, r.other_name): r for r in similar_names.similar_names(named, percent).collect()}


def test_every_similar_pair_is_found(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abc ", k=rng.randint(1, 9))).rstrip(" ") for _ in range(150)} | {"", "ab", "éte 𝄞x", "éte 𝄞xy"}
    groups = {n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names}
    for percent in (50, 80):
        expected = {(a, b) for a in names for b in names if a < b and groups[a] and 100 * len(groups[a] & groups[b]) >= percent * len(groups[a] | groups[b])}
        expected = {pair for pair in expected if groups[pair[1]]}
        assert expected and set(alike(spark, *names, percent=percent)) == expected


def test_case_and_final_spaces_are_one_name(spark):
    # 8 of 10 groups are shared: exactly the limit
    found = alike(spark, "abcdefghijk", "ABCDEFGHIJK ", "abcdefghijx", "abcdefghij", None)
    row = found["abcdefghij", "abcdefghijk"]
    assert (row.product_lines, row.other_lines, row.shared_codes) == (1, 2, 1) and row.similarity == pytest.approx(8 / 9)
    assert found["abcdefghijk", "abcdefghijx"].similarity == 0.8


def test_returns_come_off_the_latest_dearest_purchase(spark):
    rng = random.Random(5)
    lines = [
        line(("C" if back else "") + str(i), rng.choice(["a", "A ", "x", None, "post"]), rng.randint(1, 9) * (-1 if back else 1),
             rng.choice([day(n) for n in range(0, 90, 3)] + [None]), rng.choice(["7", "8", None]), rng.choice(["1.00", "2.50", "0.00"]))
        for i in range(600) for back in [rng.random() < 0.45]
    ]
    months = defaultdict(lambda: [0] * 5)
    stacks = defaultdict(list)
    month = lambda d: d and f"{d:%Y-%m}"
    for invoice, code, _, units, date, price, customer, _ in sorted(lines, key=lambda x: (x[4] is None, x[4] or day(0), x[3] < 0, x[5])):
        product = (customer, code and code.lower().rstrip())
        if product[1] == "post" or (units > 0 and (price <= 0 or code is None)):
            continue
        complete = None not in (*product, date)
        if units > 0:
            months[month(date)][0] += units
            months[month(date)][1] += units * price
            if complete:
                stacks[product].append([units, price, date])
            continue
        left = -units
        while complete and left and stacks[product]:
            top = stacks[product][-1]
            taken = min(left, top[0])
            top[0], left = top[0] - taken, left - taken
            months[month(top[2])][2] += taken
            months[month(top[2])][3] += taken * top[1]
            if not top[0]:
                stacks[product].pop()
        months[month(date)][4] += left
    found = {r[0]: tuple(r)[1:] for r in returns.net_sales_monthly(spark.createDataFrame(lines, RAW)).collect()}
    assert found == {m: (q, g, rq, rr, g - rr, u) for m, (q, g, rq, rr, u) in months.items()}
    assert returns.net_sales_monthly(spark.createDataFrame([], RAW)).count() == 0


def test_a_customer_and_a_country_lie_in_few_files(spark, tmp_path):
    rng = random.Random(1)
    countries = ["France", "Malta", "Spain", "Zambia"]
    lines = []
    for i in range(8000):
        who = rng.randrange(400)
        home = countries[who % 4] if who < 20 else "United Kingdom"
        lines.append((str(i), f"p{i % 9}", "name", 1, day(i % 90), Decimal("1.00"), None if rng.random() < 0.2 else f"{who:04d}", home))
    main = spark.createDataFrame(lines, RAW)
    dims = dim_product(main), dim_customer(main), dim_country(main), dim_date(main)
    wide = lookup.sales_lookup(sales_fact(main, *dims, run_timestamp(now_utc())), *dims)
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        stored = Warehouse(spark, str(tmp_path)).replace(wide, "gold", "lookup_layout", range_by=lookup.LAYOUT, sort_by=lookup.LAYOUT)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    spans = stored.groupBy("_metadata.file_path").agg(*[f(c) for c in ("customer_id", "country_name") for f in (lookup.F.min, lookup.F.max)]).collect()
    assert len(spans) > 40 and stored.count() == 8000
    reads = lambda value, at: sum(r[at] is not None and r[at] <= value <= r[at + 1] for r in spans)
    assert max(reads(f"{who:04d}", 1) for who in range(20, 400, 7)) <= len(spans) // 4
    assert max(reads(country, 3) for country in countries) <= len(spans) // 4


def test_changed_columns_of_export_files(spark):
    row = lambda file, code, units, reason=None: (file, reason, "1", code, None, units, day(0), Decimal("1.00"), "7", "France")
    schema = "file_name string, reason string, " + RAW
    rows = [row("a/1", "x", 1), row("a/1", "x", None), row("a/2", "X ", 1), row("a/2", "y", 2), row("a/2", "y", 2), row("b/3", "x", 1), row("a/0", "y", 2, "bad")]
    files = spark.createDataFrame([(f,) for f in ("a/0", "a/1", "a/2", "b/3", "a/2")], "file_name string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in deliveries.export_drift(spark.createDataFrame(rows, schema), files).collect()}
    assert len(found) == 4 * 8
    assert found["a/0", "stock_code"] == (0, None, None) and found["b/3", "stock_code"] == (1, 0.0, 1.0)
    assert found["a/1", "quantity"] == (2, 0.5, 1.0) and found["a/1", "description"] == (2, 1.0, None)
    assert found["a/2", "stock_code"] == (3, 0.0, pytest.approx(2 / 3)) and found["a/2", "country"] == (3, 0.0, 0.0)
