"""Data-quality checks and previews of raw and deduplicated lines.

Counts are single-pass aggregates; previews are bounded top-k or limit reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import invoice_class, is_adjustment, is_cancellation
from tillroll.functions.text import key
from tillroll.operators.dedup import duplicate_groups


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: type, nullability and observed null count.

    One aggregate per table counts every column's nulls at once; the result is
    unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
        )
        stack = ", ".join(
            f"'{f.name}', '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields)
        )
        parts.append(
            counts.selectExpr(
                f"'{name}' AS table_name",
                f"stack({len(fields)}, {stack}) AS (column_name, data_type, null_count)",
                "_rows AS row_count",
            ).select(
                "table_name",
                "column_name",
                "data_type",
                F.lit(True).alias("is_nullable"),
                F.col("null_count").cast("bigint").alias("null_count"),
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def layer_row_counts(raw: DataFrame, main: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bronze").alias("layer"), "row_count"
    ).unionByName(
        main.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("silver").alias("layer"), "row_count")
    )


def completeness(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("customer_id").alias("customer_id_count"),
        F.count("description").alias("description_count"),
    )


def negative_quantity_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("quantity") < 0)


def negative_quantity_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count_if(F.col("quantity") < 0).cast("bigint").alias("negative_quantity_rows"))


def distinct_invoices(main: DataFrame) -> DataFrame:
    return main.agg(F.count_distinct(key("invoice_no")).alias("distinct_invoices"))


def guest_line_count(main: DataFrame) -> DataFrame:
    return main.agg(F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("guest_lines"))


def transaction_reconciliation(main: DataFrame) -> DataFrame:
    cls = invoice_class()
    return main.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(cls == "sale").cast("bigint").alias("sale_lines"),
        F.count_if(cls == "return").cast("bigint").alias("return_lines"),
        F.count_if(cls == "finance").cast("bigint").alias("finance_lines"),
    ).withColumn(
        "undefined_lines",
        F.col("total_lines") - F.col("sale_lines") - F.col("return_lines") - F.col("finance_lines"),
    )


def table_preview(df: DataFrame, n: int = 50) -> DataFrame:
    """Any n rows; no order is promised."""
    return df.limit(n)


def guest_lines_top(main: DataFrame, n: int = 1000) -> DataFrame:
    """The first n lines without a customer, by invoice key with nulls first."""
    return (
        main.where(F.col("customer_id").isNull())
        .orderBy(key("invoice_no").asc_nulls_first())
        .limit(n)
    )


def cancellation_lines(main: DataFrame, n: int = 100) -> DataFrame:
    return main.where(is_cancellation()).limit(n)


def adjustment_lines(raw: DataFrame, n: int = 100) -> DataFrame:
    return raw.where(is_adjustment()).limit(n)


# (table, column, rule) checks run on the star and the customer mart before publishing.
STAR_CONSTRAINTS = [
    ("dim_country", "country_sk", "not_null"),
    ("dim_country", "country_sk", "unique"),
    ("dim_country", "country_name", "unique"),
    ("dim_customer", "customer_sk", "not_null"),
    ("dim_customer", "customer_sk", "unique"),
    ("dim_customer", "customer_id", "not_null"),
    ("dim_date", "date_sk", "not_null"),
    ("dim_date", "date_sk", "unique"),
    ("dim_product", "product_sk", "not_null"),
    ("dim_product", "product_sk", "unique"),
    ("fact_sales", "sales_sk", "not_null"),
    ("fact_sales", "sales_sk", "unique"),
    ("fact_sales", "product_sk", "not_null"),
    ("fact_sales", "country_sk", "not_null"),
    ("fact_sales", "date_sk", "not_null"),
    ("fact_customer", "customer_sk", "not_null"),
    ("fact_customer", "customer_sk", "unique"),
]


def _nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls of several columns, counted in one pass: (column_name, violations)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])).alias("v")
    ).select("v.*")


def _repeats(df: DataFrame, column: str) -> DataFrame:
    """Values that more than one row has, counted: (column_name, violations)."""
    c = F.col(column)
    k = key(c) if dict(df.dtypes)[column] == "string" else c
    repeated = df.where(c.isNotNull()).groupBy(k.alias("_k")).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(column).alias("column_name"), "violations")


def constraint_violations(
    tables: dict[str, DataFrame], checks: list[tuple[str, str, str]] | None = None
) -> DataFrame:
    """One row per (table, column, rule) with the number of violations; all zero when clean."""
    rules = [rule for rule in checks or STAR_CONSTRAINTS if rule[0] in tables]
    found = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        needed = [c for t, c, r in rules if (t, r) == (table, "not_null")]
        unique = [c for t, c, r in rules if (t, r) == (table, "unique")]
        counted = [("not_null", _nulls(tables[table], needed))] if needed else []
        counted += [("unique", _repeats(tables[table], c)) for c in unique]
        found += [v.select(F.lit(table).alias("table_name"), "column_name", F.lit(r).alias("rule"), "violations") for r, v in counted]
    return reduce(DataFrame.unionByName, found)


def assert_no_violations(violations: DataFrame) -> None:
    """Raises before publishing when any constraint is broken."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ValueError(f"constraint violations: {detail}")


def inspection_figures(raw: DataFrame, main: DataFrame) -> DataFrame:
    """The inspection checks as (check_name, value) rows."""
    raw_figs = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("customer_id").alias("raw_customer_ids"),
        F.count("description").alias("raw_descriptions"),
        F.count_if(F.col("quantity") < 0).cast("bigint").alias("raw_negative_quantity"),
    )
    raw_dups = duplicate_groups(raw).agg(F.count(F.lit(1)).alias("raw_duplicate_groups"))
    main_dups = duplicate_groups(main).agg(F.count(F.lit(1)).alias("silver_duplicate_groups"))
    cls = invoice_class()
    main_figs = main.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct(key("invoice_no")).alias("silver_distinct_invoices"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("silver_guest_lines"),
        F.count_if(cls == "sale").cast("bigint").alias("silver_sale_lines"),
        F.count_if(cls == "return").cast("bigint").alias("silver_return_lines"),
        F.count_if(cls == "finance").cast("bigint").alias("silver_finance_lines"),
        F.count_if(cls == "undefined").cast("bigint").alias("silver_undefined_lines"),
    )
    wide = raw_figs.crossJoin(raw_dups).crossJoin(main_figs).crossJoin(main_dups)
    names = [
        "raw_rows", "raw_customer_ids", "raw_descriptions", "raw_negative_quantity", "raw_duplicate_groups",
        "silver_rows", "silver_duplicate_groups", "silver_distinct_invoices", "silver_guest_lines",
        "silver_sale_lines", "silver_return_lines", "silver_finance_lines", "silver_undefined_lines",
    ]
    stack = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (check_name, value)")


@dataclass
class Inspection:
    """Everything the inspection run reports: figures, column profile and previews."""

    figures: DataFrame
    profile: DataFrame
    raw_preview: DataFrame
    guest_preview: DataFrame
    cancellation_preview: DataFrame
    adjustment_preview: DataFrame


def inspect(raw: DataFrame, main: DataFrame) -> Inspection:
    """The inspection checks on raw and deduplicated lines (main should be stored)."""
    return Inspection(
        figures=inspection_figures(raw, main),
        profile=column_profile({"invoice_lines": raw, "fact_main": main}),
        raw_preview=table_preview(raw, 50),
        guest_preview=guest_lines_top(main, 1000),
        cancellation_preview=cancellation_lines(main, 100),
        adjustment_preview=adjustment_lines(raw, 100),
    )
