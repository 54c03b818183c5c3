"""Matches, baskets and deliveries on invoice lines that are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import deliveries, purchases

RAW = "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id string, country string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2011, 3, 1, 12) + dt.timedelta(days=n)


def line(invoice, code, quantity, date, customer="7", price="2.00"):
    return (invoice, code, "x", quantity, date, Decimal(price), customer, "France")


def matched(spark, *lines) -> list[tuple]:
    found = purchases.cancellation_matches(spark.createDataFrame(lines, RAW))
    return sorted(tuple(r)[5:] for r in found.collect())


@pytest.mark.parametrize("units", [1, 5, 7, 8, 2**31 - 1])
def test_latest_sale_of_enough_units(spark, units):
    sales = [line("1", "a", units, day(0)), line("2", "a", units - 1, day(2)), line("3", "a", units, day(9))]
    assert matched(spark, *sales, line("c4", "A ", -units, day(3))) == [("1", day(0), units, 3)]


def test_ties_go_to_the_smallest_invoice_then_the_largest_sale(spark):
    sales = [line("2", "a", 90, day(1)), line("1", "a", 4, day(1)), line("1", "a", 6, day(1)), line("0", "a", 2, day(1))]
    assert matched(spark, *sales, line("C4", "a", -3, day(1))) == [("1", day(1), 6, 0)]


def test_each_cancelled_line_stays_once(spark):
    cancelled = [line("C4", "a", -1, day(3)), line("C4", "a", -1, day(3)), line("C5", "a", -1, None), line("C6", None, -1, day(3)), line("C7", "a", -1, day(3), None)]
    found = purchases.cancellation_matches(spark.createDataFrame([line("1", "a", 1, day(0)), line("1", "a", 1, day(0), None), *cancelled], RAW))
    assert sorted((r.invoice_no, r.sale_invoice_no) for r in found.collect()) == [("c4", "1"), ("c4", "1"), ("c5", None), ("c6", None), ("c7", None)]


def test_pairs_need_their_share_of_orders(spark):
    orders = {"1": "ab", "2": "abc", "3": "a", "4": "d"}
    lines = [line(o, code, 1, day(0)) for o, codes in orders.items() for code in codes + codes[0].upper()]
    found = purchases.bought_together(spark.createDataFrame(lines, RAW), min_share="0.5").collect()
    assert sorted(tuple(r) for r in found) == [("A", "b", 2, pytest.approx(2 / 3), pytest.approx(4 / 3)), ("b", "A", 2, 1.0, pytest.approx(4 / 3))]


LOG = [("f1", None), ("f1", day(40)), ("f1", day(50)), ("f2", day(5)), ("f3", day(5))]


def test_invoice_is_as_late_as_its_first_file(spark):
    lines = [("f1", "n1", day(1), None), ("f3", "N1 ", day(2), None), ("f2", "n1", None, None), ("f0", "n2", day(1), None), ("f1", None, day(1), None), ("f2", "n3", day(1), "bad")]
    parsed = spark.createDataFrame(lines, "file_name string, invoice_no string, invoice_date timestamp_ntz, reason string")
    found = deliveries.invoice_lateness(parsed, spark.createDataFrame(LOG, "file_name string, delivered_at timestamp_ntz"))
    assert sorted(tuple(r) for r in found.collect()) == [("N1 ", day(1).date(), "f2", day(5), 4), ("n2", day(1).date(), "f0", None, None)]


def test_repeated_line_counts_when_it_first_arrived(spark):
    lines = [("f1", *line("1", "a", 1, day(0))), ("f2", *line("1", "A", 1, day(0))), ("f1", *line("2", "a", 3, day(0))), ("f0", *line("3", "a", 5, day(0))), ("f2", *line("C4", "a", 5, day(0)))]
    loaded = spark.createDataFrame(lines, "file_name string, " + RAW)
    found = deliveries.revenue_restatement(loaded, spark.createDataFrame(LOG, "file_name string, delivered_at timestamp_ntz"))
    rows = {r.arrival_month: (r.invoice_month, r.line_count, r.revenue, r.revenue_to_date) for r in found.collect()}
    assert rows == {"2011-03": ("2011-03", 1, 2, 2), "2011-04": ("2011-03", 1, 6, 8), None: ("2011-03", 1, 10, 18)}
