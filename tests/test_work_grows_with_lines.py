"""Lines are cut into tasks by their number, and repeated work is done on few of them. All lines are made up for these tests."""

import datetime as dt

from tillroll.operators import dedup
from tillroll.schemas import RAW_SCHEMA


def _lines(spark, rows):
    usual = {"invoice_no": "1", "stock_code": "A", "description": "cup", "quantity": 1, "invoice_date": dt.datetime(2011, 1, 1), "customer_id": "7", "country": "Malta"}
    return spark.createDataFrame([tuple((usual | row).get(f.name) for f in RAW_SCHEMA.fields) for row in rows], RAW_SCHEMA)


def test_a_task_gets_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_LINES", 10)
    lines = _lines(spark, [{"invoice_no": str(i)} for i in range(95)])
    assert dedup.equal_lines_together(lines).rdd.getNumPartitions() == 10


def test_large_tables_keep_to_partitions_that_are_written_directly(spark, monkeypatch):
    lines = _lines(spark, [{"invoice_no": str(i)} for i in range(95)])
    monkeypatch.setattr(dedup, "TASK_LINES", 5)
    monkeypatch.setattr(dedup, "DIRECT_PARTITIONS", 8)
    assert dedup.equal_lines_together(lines).rdd.getNumPartitions() == 8
    monkeypatch.setattr(dedup, "MOST_LINES", 10)
    assert dedup.equal_lines_together(lines).rdd.getNumPartitions() == 10


def test_new_lines_are_those_that_no_stored_line_equals(spark):
    stored = _lines(spark, [{"description": "Cup "}, {"country": None}, {"quantity": 5}])
    batch = _lines(spark, [{"description": "CUP"}, {"country": None}, {"customer_id": None}, {"customer_id": None}, {"quantity": 6}])
    found = dedup.new_lines(stored, batch).select("customer_id", "quantity").collect()
    assert sorted(map(tuple, found), key=str) == [("7", 6), (None, 1)]


def test_new_lines_move_only_stored_lines_that_may_be_repeated(spark, tmp_path):
    _lines(spark, [{"invoice_no": str(i)} for i in range(50)]).write.parquet(str(tmp_path / "stored"))
    new = dedup.new_lines(spark.read.parquet(str(tmp_path / "stored")), _lines(spark, [{"invoice_no": "3"}, {"invoice_no": "x"}]))
    assert "BroadcastHashJoin" in new._jdf.queryExecution().executedPlan().toString()
    assert [r["invoice_no"] for r in new.collect()] == ["x"]
