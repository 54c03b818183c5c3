"""Layer builds: each reads the stored previous layer and replaces its own tables.

Constraint checks run on a table's rows before it is published, and a build never
overwrites a table that the same step reads.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.operators import dimensions, facts, marts, quality
from tillroll.operators.dedup import dedupe_lines
from tillroll.schemas import WIDE_MONEY
from tillroll.sources import export_csv
from tillroll.sources.tables import Warehouse


def _counts(rows: list[tuple[str, DataFrame]]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in rows]
    return reduce(DataFrame.unionByName, parts)


def _check(tables: dict[str, DataFrame]) -> None:
    quality.assert_no_violations(quality.constraint_violations(tables, [c for c in quality.STAR_CONSTRAINTS if c[0] in tables]))


def checked(name: str) -> Callable[[DataFrame], None]:
    """A check of a table's constraints on its stored rows, before they are published."""
    return lambda stored: _check({name: stored})


def load_bronze(wh: Warehouse, lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parses export lines, quarantines bad ones and replaces the raw table.

    Returns the per-file report (file_name, lines_read, rows_loaded, rows_rejected,
    status, seconds). The whole load runs as distributed jobs, so every file's seconds
    is its share, by lines read, of the load's wall time.
    """
    started = time.monotonic()
    parsed = export_csv.parse_export_lines(lines, rules)
    staged = wh.replace(parsed, "bronze", "_parsed_export_lines")
    wh.replace(export_csv.rejected_lines(staged), "bronze", "quarantine_lines", sort_by=["file_name", "line_no"])
    wh.replace(export_csv.loaded_rows(staged, rules), "bronze", "fact_transactions_raw")
    status = wh.replace(export_csv.file_status(staged, rules), "bronze", "load_report_files")
    elapsed = time.monotonic() - started
    total = status.agg(F.sum("lines_read").alias("_all"))
    return status.crossJoin(F.broadcast(total)).select(
        "file_name", "lines_read", "rows_loaded", "rows_rejected", "status",
        (F.lit(elapsed) * F.col("lines_read") / F.greatest(F.col("_all"), F.lit(1))).cast("double").alias("seconds"),
    )


def build_silver(wh: Warehouse, raw: DataFrame, run_ts: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """fact_main, four dimensions and fact_sales; returns (table_name, row_count)."""
    main = wh.replace(dedupe_lines(raw), "silver", "fact_main", sort_by=["invoice_date"])
    dims = {
        "dim_country": dimensions.dim_country(main),
        "dim_customer": dimensions.dim_customer(main),
        "dim_date": dimensions.dim_date(main, rules),
        "dim_product": dimensions.dim_product(main),
    }
    stored = {name: wh.replace(df, "silver", name, check=checked(name)) for name, df in dims.items()}
    rows = facts.sales_fact_rows(
        main, stored["dim_product"], stored["dim_customer"], stored["dim_country"], stored["dim_date"],
        run_ts, null_safe_product=rules.null_safe_product_join,
    )
    fact_out = publish_fact(wh, rows)
    stored["fact_sales"] = fact_out
    order = ["fact_main", "dim_country", "dim_customer", "dim_date", "dim_product", "fact_sales"]
    return _counts([("fact_main", main)] + [(n, stored[n]) for n in order[1:]])


def publish_fact(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Stores fact rows, numbers them, checks the keys, and writes the fact by month.

    The rows are stored once and numbered by their place in the stored files. The checks
    run on the stored numbered rows, which are then published as they are.
    """
    stored_rows = wh.replace(rows, "silver", "_fact_sales_rows")
    keyed = facts.key_stored_rows(stored_rows)
    return wh.replace(
        keyed.withColumn("year_month", (F.col("date_sk") / 100).cast("int")),
        "silver", "fact_sales", partition_by=["year_month"], range_by=["year_month", "product_sk"], sort_by=["product_sk"],
        check=checked("fact_sales"),
    )


def build_gold_sales(wh: Warehouse, main: DataFrame, run_ts: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily, monthly and country marts; returns (table_name, row_count, total_revenue)."""
    merch = marts.merchandise_lines(main, rules)
    built = [
        ("fact_sales_daily", wh.replace(marts.sales_daily(merch, run_ts), "gold", "fact_sales_daily", one_file=True, sort_by=["month", "day"])),
        ("fact_sales_monthly", wh.replace(marts.sales_monthly(merch, run_ts), "gold", "fact_sales_monthly", one_file=True, sort_by=["year", "month"])),
        ("fact_sales_country", wh.replace(marts.sales_country(merch, run_ts), "gold", "fact_sales_country", one_file=True, sort_by=["country"])),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_revenue").cast(WIDE_MONEY).alias("total_revenue")).select(
            F.lit(n).alias("table_name"), "row_count", "total_revenue"
        )
        for n, df in built
    ]
    return reduce(DataFrame.unionByName, parts)


def build_gold_customer(wh: Warehouse, main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """fact_customer; returns (customer_type, customers, total_spend, total_quantity)."""
    mart = wh.replace(marts.customer_mart(main, rules), "gold", "fact_customer", check=checked("fact_customer"))
    return mart.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").cast(WIDE_MONEY).alias("total_spend"),
        F.sum("total_quantity_sold").cast("bigint").alias("total_quantity"),
    )


def build_gold_product(wh: Warehouse, main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    merch = marts.merchandise_lines(main, rules)
    dim = wh.replace(dimensions.gold_dim_product(merch), "gold", "dim_product_gold")
    fact = wh.replace(marts.product_sales(merch), "gold", "fact_product_sales")
    return dim.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("dim_product_gold").alias("table_name"), "row_count", F.lit(None).cast(WIDE_MONEY).alias("total_revenue")
    ).unionByName(
        fact.agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_revenue").cast(WIDE_MONEY).alias("total_revenue")).select(
            F.lit("fact_product_sales").alias("table_name"), "row_count", "total_revenue"
        )
    )


def build_gold_time(wh: Warehouse, main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    merch = marts.merchandise_lines(main, rules)
    cal = wh.replace(dimensions.gold_dim_date(main, rules), "gold", "dim_date_gold")
    tm = wh.replace(marts.time_analysis(merch), "gold", "fact_time_analysis")
    return _counts([("dim_date_gold", cal), ("fact_time_analysis", tm)])
