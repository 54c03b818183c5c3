"""Returns, sequences, names and rolling figures on made-up lines, and rolling figures against exact counts."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tests.compare import duck
from tests.test_purchases import RAW, day, line
from tillroll.operators import habits, name_history, rolling
from tillroll.oracles import MAIN_CTE, MERCH_CTE
from tillroll.plans import jobs


def test_absences_worked_out_by_hand(spark):
    visits = {"a": [0, 2, 2, 5], "b": [1, 3], "c": [4], "A ": [5]}
    lines = [line(str(i), "x", 1, day(d), c) for c, days in visits.items() for i, d in enumerate(days)] + [line("9", "x", 1, None, "d")]
    found = sorted(map(tuple, habits.time_to_next_purchase(spark.createDataFrame(lines, RAW)).collect()))
    # lengths: a 2, 3, open 0; b 2, open 2; c open 1
    assert found == [(2, 4, 2, 0.5), (3, 1, 1, 0.0)]
    assert habits.time_to_next_purchase(spark.createDataFrame([], RAW)).count() == 0


def test_planted_sequences(spark):
    lines = [line("1", code, 1, day(d), f"c{c}") for c in range(30) for d, code in enumerate("xyx" if c < 3 else ("xy" if c < 5 else "z"))]
    lines += [line("2", code, 1, day(0), "c29") for code in "xy"] + [line("3", None, 1, day(0), "c0"), line("4", "x", 1, None, "c7")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in habits.purchase_sequences(spark.createDataFrame(lines, RAW)).collect()}
    share = {n: (n, pytest.approx(n / 30)) for n in (3, 5)}
    assert found == {("x", "y", None): share[5], ("y", "x", None): share[3], ("x", "x", None): share[3], ("x", "y", "x"): share[3]}
    assert habits.purchase_sequences(spark.createDataFrame([], RAW)).count() == 0


def test_sequences_are_counted_for_a_few_customers_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(habits, "CUSTOMERS", 3)
    draw = random.Random(5)
    bought = {f"c{c}": {(draw.randrange(6), draw.choice("uvwxyz")) for _ in range(draw.randrange(1, 9))} for c in range(40)}
    lines = [line(str(d), code, 1, day(d), c) for c, purchases in bought.items() for d, code in purchases]
    followed = Counter()
    for purchases in bought.values():
        chosen = [sorted(some) for n in (2, 3) for some in combinations(purchases, n) if len({d for d, _ in some}) == n]
        followed.update({tuple(code for _, code in some) for some in chosen})
    found = habits.purchase_sequences(spark.createDataFrame(lines, RAW).repartition(2)).collect()
    assert {tuple(c for c in r[:3] if c): r.customer_count for r in found} == {s: n for s, n in followed.items() if n >= 4}
    assert any(r.third_code for r in found)


def test_renamed_product_has_adjoining_periods(spark):
    named = [(0, "old"), (31, None), (62, "OLD "), (92, "new"), (93, "new"), (94, "old"), (125, "old")]
    rows = [("1", "a", name, 2, day(d), Decimal("1.50"), "7", "France") for d, name in named] + [("1", "b", None, None, day(0), None, None, None)]
    merch = spark.createDataFrame(rows, RAW)
    months = name_history.names_by_month(merch)
    found = sorted(map(tuple, name_history.name_history(months).collect()), key=str)
    first, second, third = dt.date(2011, 3, 1), dt.date(2011, 6, 1), dt.date(2011, 7, 1)
    eve = dt.timedelta(1)
    assert found == [
        ("a", "new", second, third - eve, 3, 6, Decimal("9.00")),
        ("a", "old", first, second - eve, 3, 6, Decimal("9.00")),
        ("a", "old", third, None, 1, 2, Decimal("3.00")),
        ("b", None, None, None, 1, 0, Decimal("0.00")),
    ]
    assert sorted(r["valid_name"] or "" for r in name_history.lines_with_names(merch, months).collect()) == ["", *["new"] * 3, *["old"] * 4]


def test_rolling_figures_against_exact_counts(spark, medium):
    found = {(r["full_date"], r["window_days"]): r for r in jobs.rolling_sales_metrics(spark, medium).collect()}
    distinct = ", ".join(f"count(DISTINCT lower(rtrim({c})))" for c in rolling.DISTINCT.values())
    exact = duck(medium).sql(f"""
        WITH {MAIN_CTE}, {MERCH_CTE}, m AS (SELECT *, CAST(invoice_date AS DATE) AS day FROM merch WHERE invoice_date IS NOT NULL),
        d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS full_date FROM m)
        SELECT full_date, n, coalesce(sum(quantity * unit_price), 0), count(day), {distinct}
        FROM d CROSS JOIN (VALUES (7), (30), (90)) w(n) LEFT JOIN m ON day <= full_date AND day > full_date - CAST(n AS INTEGER) GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(found)
    for date, n, revenue, lines, *counts in exact:
        row = found[date, n]
        assert (row["total_revenue"], row["invoice_row_count"]) == (revenue, lines), (date, n)
        for name, count in zip(rolling.DISTINCT, counts):
            assert abs(row[name] - count) <= (2 if count < 40 else 0.05 * count), (date, n, name)


def test_one_day_and_no_days(spark):
    one = rolling.rolling_metrics(rolling.daily_summaries(spark.createDataFrame([line("1", "a", 2, day(0))], RAW)), (1, 7)).collect()
    assert [(r["window_days"], r["total_orders"], r["total_revenue"]) for r in one] == [(1, 1, 4), (7, 1, 4)]
    assert rolling.rolling_metrics(rolling.daily_summaries(spark.createDataFrame([], RAW))).count() == 0
