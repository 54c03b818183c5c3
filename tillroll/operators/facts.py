"""The line-grain sales fact and a typical star query over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.functions.rules import is_valid_sale
from tillroll.functions.text import key
from tillroll.operators.keys import broadcast_if_small, with_dense_key, with_stored_position
from tillroll.schemas import MONEY, WIDE_MONEY

FACT_COLUMNS = [
    "sales_sk",
    "invoice_no",
    "product_sk",
    "customer_sk",
    "country_sk",
    "date_sk",
    "quantity",
    "unit_price",
    "line_revenue",
    "created_at",
]


def sales_fact_rows(
    main: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_country: DataFrame,
    dim_date: DataFrame,
    run_ts: Column,
    null_safe_product: bool = False,
) -> DataFrame:
    """Valid sale lines with their four dimension keys and exact revenue, not yet keyed.

    Product, country and date lookups are inner joins, so lines without a code,
    description, country or date drop out (unless ``null_safe_product`` matches null
    codes and descriptions to their own product rows). Guests keep a null customer key.
    Every dimension is broadcast after its row count is checked, so the lines, which are far
    more, don't move. The product and customer dimensions grow with the data; beyond the
    limit adaptive execution splits skewed partitions (one customer may hold a tenth of
    the lines). The country and date dimensions are bounded by the country list and the
    calendar. One country holds most lines, and a shuffle join would put them all in one task.
    """
    lines = main.where(is_valid_sale()).select(
        "invoice_no",
        key("stock_code").alias("_kc"),
        key("description").alias("_kd"),
        key("customer_id").alias("_ku"),
        key("country").alias("_kn"),
        F.to_date("invoice_date").alias("_d"),
        "quantity",
        "unit_price",
    )
    products = broadcast_if_small(
        dim_product.select("product_sk", key("stock_code").alias("_pc"), key("product_name").alias("_pd"))
    )
    customers = broadcast_if_small(dim_customer.select("customer_sk", key("customer_id").alias("_cu")))
    countries = broadcast_if_small(dim_country.select("country_sk", key("country_name").alias("_cn")))
    dates = broadcast_if_small(dim_date.select("date_sk", F.col("full_date").alias("_dd")))
    if null_safe_product:
        pcond = lines["_kc"].eqNullSafe(products["_pc"]) & lines["_kd"].eqNullSafe(products["_pd"])
    else:
        pcond = (lines["_kc"] == products["_pc"]) & (lines["_kd"] == products["_pd"])
    with_product = lines.join(products, pcond, "inner")
    # Guest lines (a quarter of all lines) have no customer to look up; keeping them out
    # of the join keeps their null keys from landing in one shuffle partition.
    known = with_product.where(F.col("_ku").isNotNull()).join(customers, F.col("_ku") == customers["_cu"], "left")
    guests = with_product.where(F.col("_ku").isNull()).withColumn("customer_sk", F.lit(None).cast("bigint"))
    with_customer = known.drop("_cu").unionByName(guests)
    joined = (
        with_customer.join(countries, with_customer["_kn"] == countries["_cn"], "inner")
        .join(dates, with_customer["_d"] == dates["_dd"], "inner")
    )
    rows = joined.select(
        "invoice_no",
        "product_sk",
        "customer_sk",
        "country_sk",
        "date_sk",
        "quantity",
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        line_revenue().cast(MONEY).alias("line_revenue"),
        run_ts.alias("created_at"),
    )
    return rows


def sales_fact(
    main: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_country: DataFrame,
    dim_date: DataFrame,
    run_ts: Column,
    null_safe_product: bool = False,
) -> DataFrame:
    """The sales fact with ``sales_sk`` 1..N.

    The key's assignment is open, so rows are numbered where they are: one
    materialisation and no extra shuffle. Pipelines that store the rows first use
    :func:`key_stored_rows` instead and skip that materialisation.
    """
    rows = sales_fact_rows(main, dim_product, dim_customer, dim_country, dim_date, run_ts, null_safe_product)
    return with_dense_key(rows, None, "sales_sk").select(*FACT_COLUMNS)


def key_stored_rows(stored_rows: DataFrame) -> DataFrame:
    """Numbers fact rows read back from storage by their place in the stored files."""
    return with_stored_position(stored_rows, "sales_sk").select(*FACT_COLUMNS)


def sales_by_month_country(fact: DataFrame, dim_date: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Revenue, units, orders and lines by year, month and country name."""
    dates = dim_date.select("date_sk", "year", "month")
    countries = dim_country.select("country_sk", "country_name")
    joined = fact.join(F.broadcast(dates), "date_sk").join(countries, "country_sk")
    return joined.groupBy("year", "month", "country_name").agg(
        F.sum("line_revenue").cast(WIDE_MONEY).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct(key("invoice_no")).alias("total_orders"),
        F.count(F.lit(1)).alias("line_count"),
    )
