"""Versions of stored tables, numbering by place, and what reads of raw lines cost."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.keys import with_count_below, with_stored_position
from tillroll.plans import jobs
from tillroll.sources.tables import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_failed_write_leaves_the_table(spark, warehouse):
    held = warehouse.replace(spark.range(3), "silver", "numbers")
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "silver", "numbers")

    def refuse(stored):
        raise ValueError(f"{stored.count()} rows refused")

    with pytest.raises(ValueError, match="5 rows refused"):
        warehouse.replace(spark.range(5), "silver", "numbers", check=refuse)
    assert warehouse.read("silver", "numbers").count() == 3
    warehouse.replace(spark.range(7), "silver", "numbers")
    assert (held.count(), warehouse.read("silver", "numbers").count()) == (3, 7)
    assert spark.table("silver.numbers").count() == 7


def test_append_is_one_commit(spark, warehouse):
    before = warehouse.replace(spark.range(3), "silver", "grown")
    assert warehouse.append(spark.range(3, 5), "silver", "grown") == 2
    assert warehouse.append(spark.range(0), "silver", "grown") == 0
    assert before.count() == 3
    assert sorted(r[0] for r in spark.table("silver.grown").collect()) == [0, 1, 2, 3, 4]


def test_numbering_does_not_depend_on_splits(spark, tmp_path):
    spark.range(50_000).repartition(3).write.parquet(f"{tmp_path}/t")
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({r["id"]: r["n"] for r in with_stored_position(spark.read.parquet(f"{tmp_path}/t"), "n").collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and sorted(found[0].values()) == list(range(1, 50_001))


def test_count_below_with_a_common_value(spark):
    values = [1] * 500 + [0, 2, 2, 3, None]
    found = with_count_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below").distinct().collect()
    assert {r["v"]: r["below"] for r in found} == {0: 0, 1: 1, 2: 501, 3: 503}


def test_completeness_reads_two_columns_without_a_reshuffle(spark, small):
    plan = jobs.completeness(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<description:string,customer_id:string>" in plan
    assert plan.count("Exchange") == 1


def test_inspection_keeps_its_profile_and_previews(spark, small):
    figures = jobs.data_quality_inspection(spark, small)
    assert figures.where("check_name = 'raw_rows'").first()["value"] > 0
    for name in ("profile", "raw_preview", "guest_preview", "cancellation_preview", "adjustment_preview"):
        assert spark.table(f"quality.{name}").count() > 0


@pytest.mark.parametrize("name", ["bronze_load", "silver_build", "gold_sales_build", "gold_customer_build", "gold_product_build", "gold_time_build"])
def test_builds_report_rows(spark, small, name):
    rows = getattr(jobs, name)(spark, small).collect()
    assert rows and all(max(v for v in r if isinstance(v, int)) >= 0 for r in rows)


def test_previews_show_only_what_they_name(spark, small):
    assert jobs.table_preview(spark, small).count() == 50
    cancelled, adjusted = jobs.cancellation_lines(spark, small).collect(), jobs.adjustment_lines(spark, small).collect()
    assert cancelled and all(r["invoice_no"].upper().startswith("C") for r in cancelled)
    assert all(r["invoice_no"].upper().startswith("A") for r in adjusted)
