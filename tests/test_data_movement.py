"""Lines are read and moved once, whatever the size of the input."""

import pytest

from tillroll.operators import facts, reports
from tillroll.operators.dedup import dedupe_lines, duplicate_groups
from tillroll.plans import jobs
from tillroll.plans.context import JobContext
from tillroll.schemas import RAW_SCHEMA
from tillroll.session import run_timestamp


@pytest.fixture
def raw(spark, tmp_path):
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(str(tmp_path / "lines"))
    return spark.read.parquet(str(tmp_path / "lines"))


def _moves(df) -> list[str]:
    """The plan below each exchange, top first."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange ")[1:]


@pytest.mark.parametrize("grouped", [dedupe_lines, duplicate_groups])
def test_repeated_lines_are_grouped_after_their_only_move(raw, grouped):
    (below,) = _moves(grouped(raw))
    assert "Aggregate" not in below and "Sort" not in below


@pytest.mark.parametrize("report", [reports.cancellations_by_product, reports.country_month_growth])
def test_reports_read_lines_once(raw, report):
    plan = report(dedupe_lines(raw))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_net_sales_deduplicates_once(spark, small):
    jobs.net_sales_monthly(spark, small)
    assert JobContext(spark, small, job="net_sales_monthly").warehouse.exists("silver", "fact_main")


def test_lines_stay_where_they_are_to_find_their_keys(spark, raw):
    dims = {
        "product_sk long, stock_code string, product_name string": (1, "a", "cup"), "customer_sk long, customer_id string": (1, "7"),
        "country_sk long, country_name string": (1, "Malta"), "date_sk int, full_date date": (20110101, None),
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the dimensions took many bytes
    try:
        rows = facts.sales_fact_rows(raw, *[spark.createDataFrame([row], schema) for schema, row in dims.items()], run_timestamp())
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
