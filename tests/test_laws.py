"""Laws of the jobs whose exact output SQL cannot state: estimates, samples, models,
storage layout, refresh and incremental maintenance."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tillroll.functions.text import key
from tillroll.oracles import MAIN_CTE, MERCH_CTE, SALES_MONTHLY_SQL
from tillroll.plans import jobs
from tillroll.plans.context import JobContext
from tillroll.schemas import RAW_COLUMNS


def test_approx_monthly_within_stated_error(spark, medium):
    approx = {r.year_month: r for r in jobs.approx_gold_sales_monthly(spark, medium).collect()}
    exact = {r.year_month: r for r in jobs.gold_sales_monthly(spark, medium).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_revenue, a.total_quantity_sold, a.invoice_row_count) == (e.total_revenue, e.total_quantity_sold, e.invoice_row_count)
        for c in ("total_orders", "total_unique_customers", "total_countries", "total_unique_products"):
            ex, es = getattr(e, c), getattr(a, c)
            assert abs(es - ex) <= (2 if ex < 40 else 0.05 * ex), (k, c, es, ex)


def test_order_value_quantiles_within_rank_error(spark, medium):
    got = {r.year_month: r for r in jobs.order_value_quantiles(spark, medium).collect()}
    con = duck(medium)
    values = con.sql(
        "WITH " + ",".join([MAIN_CTE, MERCH_CTE]) + """
        SELECT strftime(invoice_date, '%Y-%m') AS ym, lower(rtrim(invoice_no)) AS inv,
               CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS v
        FROM merch GROUP BY 1, 2"""
    ).fetchall()
    by_month: dict = {}
    for ym, _, v in values:
        by_month.setdefault(ym, []).append(v)
    assert set(by_month) == set(got)
    for ym, vs in by_month.items():
        vs.sort()
        n = len(vs)
        r = got[ym]
        assert r.invoices == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.median_order_value), (0.9, r.p90_order_value)):
            target = math.ceil(q * n)
            lo = sum(1 for v in vs if v < value) + 1
            hi = sum(1 for v in vs if v <= value)
            assert lo <= target + tol and hi >= target - tol, (ym, q, value, lo, hi, target)


def test_line_sample_bounds_and_repeatability(spark, medium):
    main = JobContext(spark, medium).main()
    n = main.count()
    a = jobs.line_sample(spark, medium)
    b = jobs.line_sample(spark, medium)
    rows_a = Counter(map(tuple, a.collect()))
    assert rows_a == Counter(map(tuple, b.collect()))
    assert max(rows_a.values()) == 1
    k = sum(rows_a.values())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    main_rows = Counter(map(tuple, main.collect()))
    assert all(main_rows[r] for r in rows_a)
    guests = main.where("customer_id IS NULL").count() / n
    sampled = sum(1 for r in rows_a if r[7] is None) / k
    assert abs(sampled - guests) <= 4 * math.sqrt(guests * (1 - guests) / k)


def test_kmeans_segments_cover_customers(spark, medium):
    seg = jobs.customer_kmeans_segments(spark, medium)
    mart = jobs.gold_customer(spark, medium).where("last_purchase_date IS NOT NULL")
    rows = seg.collect()
    assert len(rows) == mart.count()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert 2 <= len({r.segment for r in rows}) <= 4


def test_sorted_daily_mart_files_are_in_order(spark, small):
    stored = jobs.gold_sorted_write(spark, small)
    path = JobContext(spark, small, job="gold_sales_daily").warehouse.folders("gold", "fact_sales_daily")[0]
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    rows = []
    for f in files:
        rows += duckdb.sql(f"SELECT month, day FROM '{path}/{f}'").fetchall()
    assert len(rows) == stored.count()
    keyed = [(-1, -1) if m is None else (m, d) for m, d in rows]
    assert keyed == sorted(keyed)


def test_star_layout_prunes_months(spark, small):
    stored = jobs.star_layout_write(spark, small)
    month = stored.select(F.min("year_month")).first()[0]
    one = stored.where(F.col("year_month") == month)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert all(f"year_month={month}" in f for f in files)
    assert one.count() == stored.where(F.col("date_sk").between(month * 100, month * 100 + 99)).count()


def test_mart_readback_is_in_calendar_order(spark, small):
    rows = [(r.year, r.month) for r in jobs.mart_readback(spark, small).collect()]
    keyed = [(-1, -1) if y is None else (y, m) for y, m in rows]
    assert keyed == sorted(keyed)


def _groups(df):
    return Counter(
        tuple(r)
        for r in df.select(*[(key(c) if dict(df.dtypes)[c] == "string" else F.col(c)).alias(c) for c in RAW_COLUMNS]).collect()
    )


def test_conform_refuses_long_text(spark):
    from tillroll.operators.conform import conform
    from tillroll.session import run_timestamp

    df = spark.createDataFrame([("x" * 51, "ok")], "invoice_no string, country string")
    with pytest.raises(ValueError, match="invoice_no longer than 50"):
        conform(df, {"invoice_no": 50, "country": 100}, (), run_timestamp())
    good = conform(spark.createDataFrame([("x" * 50, None)], "invoice_no string, country string"), {"invoice_no": 50}, (), run_timestamp())
    assert good.count() == 1
    with pytest.raises(ValueError, match="country is required"):
        conform(spark.createDataFrame([("a", None)], "invoice_no string, country string"), {}, ("country",), run_timestamp())


def test_constraint_checks_find_planted_defects(spark):
    from tillroll.operators import quality

    dim = spark.createDataFrame([(1, "France"), (1, "france "), (None, "Spain")], "country_sk bigint, country_name string")
    got = {(r.column_name, r.rule): r.violations for r in quality.constraint_violations({"dim_country": dim}).collect()}
    assert got == {("country_sk", "not_null"): 1, ("country_sk", "unique"): 1, ("country_name", "unique"): 1}


def test_full_refresh_replaces(spark, small):
    a = jobs.table_full_refresh(spark, small).count()
    b = jobs.table_full_refresh(spark, small).count()
    assert a == b == JobContext(spark, small).main().count()


def test_top_customers_keep_ties(spark):
    from tillroll.operators.reports import top_by

    rows = [(f"c{i}", "Retail", 1, float(v)) for i, v in enumerate([9, 9, 8, 7, 7, 7, 1])]
    df = spark.createDataFrame(rows, "customer_id string, customer_type string, total_orders bigint, total_spend double")
    got = {r.customer_id: r.spend_rank for r in top_by(df, "total_spend", 3, "spend_rank", ["customer_id"]).collect()}
    assert got == {"c0": 1, "c1": 1, "c2": 3}
    got4 = {r.customer_id: r.spend_rank for r in top_by(df, "total_spend", 4, "spend_rank", ["customer_id"]).collect()}
    assert sorted(got4.values()) == [1, 1, 3, 4, 4, 4]


def test_monthly_sql_total_matches_job(spark, small):
    con = duck(small)
    total = sum(r[4] for r in con.sql(SALES_MONTHLY_SQL).fetchall())
    rev = jobs.gold_sales_monthly(spark, small).agg(F.sum("total_revenue")).first()[0]
    assert total == rev
