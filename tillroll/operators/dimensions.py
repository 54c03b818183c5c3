"""Star-schema dimensions built from the deduplicated lines (main), unfiltered.

Cancellations and charges create members and move first and last dates. Text members are grouped by key and show their smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions.calendar import calendar_columns
from tillroll.functions.text import key
from tillroll.operators.keys import with_dense_key


def country_members(main: DataFrame) -> DataFrame:
    """country_name per distinct non-null country key."""
    return (
        main.where(F.col("country").isNotNull())
        .select(key("country").alias("_k"), "country")
        .distinct()
        .groupBy("_k")
        .agg(F.min("country").alias("country_name"))
    )


def dim_country(main: DataFrame) -> DataFrame:
    """country_sk 1..N and country_name per distinct non-null country key."""
    return with_dense_key(country_members(main), ["_k"], "country_sk").select("country_sk", "country_name")


def customer_members(main: DataFrame) -> DataFrame:
    """First and last activity date per known customer."""
    per_spelling = (
        main.where(F.col("customer_id").isNotNull())
        .groupBy(key("customer_id").alias("_k"), "customer_id")
        .agg(
            F.min(F.to_date("invoice_date")).alias("first_purchase_date"),
            F.max(F.to_date("invoice_date")).alias("last_purchase_date"),
        )
    )
    return per_spelling.groupBy("_k").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


def dim_customer(main: DataFrame) -> DataFrame:
    """First and last activity date and a dense key per known customer."""
    return with_dense_key(customer_members(main), ["_k"], "customer_sk").select(
        "customer_sk", "customer_id", "first_purchase_date", "last_purchase_date"
    )


def dim_date(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per calendar date observed in main, gaps left unfilled."""
    days = main.select(F.to_date("invoice_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    return days.select(*calendar_columns(F.col("d"), rules.weekend_days))


def product_members(main: DataFrame) -> DataFrame:
    """First date seen per (code key, description key); nulls are values of their own."""
    per_spelling = main.groupBy(
        key("stock_code").alias("_kc"),
        key("description").alias("_kd"),
        "stock_code",
        "description",
    ).agg(F.min(F.to_date("invoice_date")).alias("first_seen_date"))
    return per_spelling.groupBy("_kc", "_kd").agg(
        F.min("stock_code").alias("stock_code"),
        F.min("description").alias("product_name"),
        F.min("first_seen_date").alias("first_seen_date"),
    )


def dim_product(main: DataFrame) -> DataFrame:
    """The product members with a dense key."""
    return with_dense_key(product_members(main), ["_kc", "_kd"], "product_sk").select(
        "product_sk", "stock_code", "product_name", "first_seen_date"
    )


def stock_code_keys(main: DataFrame) -> DataFrame:
    """Dense key per distinct stock code key, null code first, then code-point order."""
    codes = main.select(key("stock_code").alias("stock_code_key")).distinct()
    return with_dense_key(codes, [F.col("stock_code_key").asc_nulls_first()], "sk").select(
        "stock_code_key", "sk"
    )


def gold_dim_product(merch: DataFrame) -> DataFrame:
    """One row per stock code key of merchandise lines, named by its commonest description.

    Ties go to the smallest description key; the name shows that key's smallest spelling.
    """
    lines = merch.select(
        key("stock_code").alias("_kc"), "stock_code", key("description").alias("_kd"),
        "description", F.to_date("invoice_date").alias("_d"),
    ).where(F.col("_kc").isNotNull())
    codes = lines.groupBy("_kc", "stock_code").agg(F.min("_d").alias("_d")).groupBy("_kc").agg(
        F.min("stock_code").alias("stock_code"), F.min("_d").alias("first_seen_date")
    )
    per_desc = (
        lines.where(F.col("_kd").isNotNull())
        .groupBy("_kc", "_kd", "description")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_kc", "_kd")
        .agg(F.sum("_n").alias("_n"), F.min("description").alias("product_name"))
    )
    best = Window.partitionBy("_kc").orderBy(F.col("_n").desc(), F.col("_kd").asc())
    names = (
        per_desc.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("_kc", "product_name")
    )
    return codes.join(names, "_kc", "left").select("stock_code", "product_name", "first_seen_date")


def gold_dim_date(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every calendar day from the first to the last invoice date, with attributes."""
    span = main.agg(
        F.min(F.to_date("invoice_date")).alias("lo"), F.max(F.to_date("invoice_date")).alias("hi")
    ).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*calendar_columns(F.col("d"), rules.weekend_days))
