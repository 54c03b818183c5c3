"""Plan checks: jobs stay in the JVM and never funnel line-sized data into one task."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Every batch job except the model jobs, whose training runs in Spark ML (JVM) too but
# whose scoring plans carry vector columns; they are checked for Python nodes only.
JOBS = [
    "silver_fact_main", "gold_sales_monthly", "gold_sales_daily", "gold_sales_country", "gold_customer",
    "silver_fact_sales", "silver_fact_sales_null_safe", "star_sales_by_month_country", "gold_product_sales",
    "gold_dim_product", "gold_time_analysis", "operational_charges", "cancellations_by_product",
    "segment_monthly_revenue", "top_customers_by_spend", "top_products_by_revenue", "bronze_csv_load",
    "csv_rejected_lines", "duplicate_rows", "data_quality_inspection", "customer_rfm_scores",
    "approx_gold_sales_monthly", "order_value_quantiles", "customer_cohort_retention", "country_month_growth",
    "surrogate_keys", "dim_product", "dim_customer", "customer_churn_model",
]


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.split("\n")
    children = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            for below in lines[i + 1:]:
                text = re.sub(r"^[\s:+\-|*()0-9]*", "", below)
                if text and not text.startswith(("AQEShuffleRead", "ShuffleQueryStage", "Sort ")):
                    children.append(text)
                    break
    return children


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_jvm_and_parallel(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(n in plan for n in PYTHON_NODES), name
    for child in _single_partition_children(plan):
        # Allowed: the per-partition top-k limit, and aggregates that are already small
        # (per-partition sizes for dense keys, one-row totals).
        assert child.startswith(("WindowGroupLimit", "HashAggregate")), (name, child)
        if child.startswith("HashAggregate"):
            assert "keys=[]" in child or "_kp" in child, (name, child)
