"""Reports built on the marts: charges, cancellations, segments, top lists, checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.functions.rules import invoice_class, is_cancellation, is_valid_sale
from tillroll.functions.text import key, smallest_spelling
from tillroll.schemas import MONEY, WIDE_MONEY


def operational_charges(main: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Lines carrying a charge code, by code and invoice class.

    The code list is a small fixed lookup table, so it is broadcast.
    """
    codes = charge_codes.select(key("stock_code").alias("_kc"), F.col("stock_code").alias("code"), "kind")
    lines = main.select(
        key("stock_code").alias("_kc"), invoice_class().alias("invoice_class"), "quantity", line_revenue().alias("_r")
    )
    g = lines.join(F.broadcast(codes), "_kc").groupBy("code", "kind", "invoice_class").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("_r").cast(MONEY).alias("total_amount"),
    )
    return g.select(F.col("code").alias("stock_code"), "kind", "invoice_class", "line_count", "total_quantity", "total_amount")


def cancellations_by_product(main: DataFrame) -> DataFrame:
    """Cancelled lines, units and value per code key, against units sold on valid sales."""
    back, sold = F.coalesce(is_cancellation(), F.lit(False)), F.coalesce(is_valid_sale(), F.lit(False))
    # both kinds of lines in one pass, first by spelling, of which a code has few
    spelled = main.where(back | sold).groupBy(key("stock_code").alias("_kc"), "stock_code").agg(
        F.count_if(back).alias("_n"),
        F.sum(F.when(back, F.col("quantity"))).alias("_back"),
        F.sum(F.when(back, line_revenue())).alias("_value"),
        F.sum(F.when(sold, F.col("quantity"))).alias("_sold"),
    )
    codes = spelled.groupBy("_kc").agg(
        F.min(F.when(F.col("_n") > 0, F.col("stock_code"))).alias("stock_code"),
        F.sum("_n").alias("cancel_lines"),
        (-F.sum("_back")).cast("bigint").alias("cancelled_quantity"),
        (-F.sum("_value")).cast(MONEY).alias("cancelled_value"),
        F.coalesce(F.sum("_sold"), F.lit(0)).cast("bigint").alias("sold_quantity"),
    )
    rate = F.when(F.col("sold_quantity") != 0, F.col("cancelled_quantity").cast("double") / F.col("sold_quantity"))
    return codes.where("cancel_lines > 0").select(
        "stock_code", "cancel_lines", "cancelled_quantity", "cancelled_value", "sold_quantity", rate.alias("cancel_rate")
    )


def segment_monthly_revenue(merch: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly merchandise revenue split into WholeSale, Retail, Guest and Unclassified."""
    seg = segments.select(key("customer_id").alias("_ku"), "customer_type")
    lines = merch.withColumn("_ku", key("customer_id"))
    # guest lines have no customer to look up, and their null key would be one large group
    known = lines.where("_ku is not null").join(seg, "_ku", "left")
    j = known.unionByName(lines.where("_ku is null"), allowMissingColumns=True)
    segment = (
        F.when(F.col("customer_id").isNull(), "Guest")
        .when(F.col("customer_type").isNull(), "Unclassified")
        .otherwise(F.col("customer_type"))
    )
    return j.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("year_month"), segment.alias("segment")).agg(
        F.sum(line_revenue()).cast(MONEY).alias("total_revenue"),
        F.count_distinct(key("invoice_no")).alias("total_orders"),
        F.count_distinct("_ku").alias("total_customers"),
    )


def top_by(df: DataFrame, measure: str, k: int, rank_name: str, columns: list[str]) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger measure) is at most k; ties kept.

    The rank filter lets Spark insert a per-partition group limit before the final
    single ranking step, so only each partition's top k plus ties are exchanged.
    """
    w = Window.orderBy(F.col(measure).desc())
    ranked = df.withColumn(rank_name, F.rank().over(w).cast("int"))
    return ranked.where(F.col(rank_name) <= k).select(*columns, rank_name)


def revenue_reconciliation(
    daily: DataFrame,
    monthly: DataFrame,
    country: DataFrame,
    product: DataFrame,
    time: DataFrame,
    merch: DataFrame,
) -> DataFrame:
    """Total revenue of each mart and seasonality grain against the merchandise lines."""
    def total(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.sum("total_revenue").cast(WIDE_MONEY).alias("total_revenue")).select(
            F.lit(source).alias("source"), "total_revenue"
        )

    grains = [
        total(time.where(F.col("grain") == g), s)
        for g, s in (("month", "month_of_year"), ("day_of_week", "day_of_week"), ("hour", "hour_of_day"))
    ]
    parts = [total(daily, "daily"), total(monthly, "monthly"), total(country, "country"), total(product, "product"), *grains]
    expected = merch.agg(F.sum(line_revenue()).cast(WIDE_MONEY).alias("expected_revenue"))
    return reduce(DataFrame.unionByName, parts).crossJoin(expected).select(
        "source",
        "total_revenue",
        "expected_revenue",
        F.coalesce(F.col("total_revenue") == F.col("expected_revenue"), F.lit(False)).alias("matches"),
    )


def customer_key_crosswalk(dim_customer: DataFrame, mart: DataFrame) -> DataFrame:
    """The silver dimension key and the mart key of each customer, matched by id key."""
    d = dim_customer.select(key("customer_id").alias("_k"), F.col("customer_id").alias("_di"), F.col("customer_sk").alias("dim_customer_sk"))
    m = mart.select(key("customer_id").alias("_k"), F.col("customer_id").alias("_mi"), F.col("customer_sk").alias("mart_customer_sk"))
    j = d.join(m, "_k", "full")
    return j.select(
        F.least("_di", "_mi").alias("customer_id"),
        "dim_customer_sk",
        "mart_customer_sk",
        F.col("mart_customer_sk").isNotNull().alias("in_mart"),
    )


def cohort_retention(cust_lines: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    A customer's cohort is the 'yyyy-MM' of their first customer line; lines without a
    date are skipped. One row per (cohort, activity month) with at least one buyer.
    """
    months = (
        cust_lines.where(F.col("invoice_date").isNotNull())
        .select(key("customer_id").alias("_ku"), F.date_format("invoice_date", "yyyy-MM").alias("activity_month"))
        .distinct()
    )
    cohorts = months.groupBy("_ku").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        months.join(cohorts, "_ku")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    since = F.months_between(F.to_date("activity_month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM")).cast("int")
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        since.alias("months_since_first"),
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
    )


def country_month_growth(merch: DataFrame) -> DataFrame:
    """Revenue per country and month against the same country's previous calendar month.

    growth_pct = 100 * (revenue - previous) / previous, rounded half away from zero to
    cents; null when the previous month had no lines or no revenue.
    """
    month = F.trunc(F.to_date("invoice_date"), "month")
    spelled = merch.where(F.col("invoice_date").isNotNull()).groupBy(key("country").alias("_kn"), "country", month.alias("_m")).agg(
        F.sum(line_revenue()).alias("_rev")
    )
    monthly = spelled.groupBy("_kn", "_m").agg(F.sum("_rev").alias("_rev"), F.min("country").alias("country"))
    # a country has one row for each month
    country = Window.partitionBy("_kn")
    before = country.orderBy("_m")
    prev = F.when(F.lag("_m").over(before) == F.add_months("_m", -1), F.lag("_rev").over(before))
    j = monthly.select("_m", "_rev", prev.alias("_prev"), F.min("country").over(country).alias("country"))
    from tillroll.functions.money import percent_of

    change = F.col("_rev") - F.col("_prev")
    return j.select(
        "country",
        F.date_format("_m", "yyyy-MM").alias("year_month"),
        F.col("_rev").cast(MONEY).alias("total_revenue"),
        F.col("_prev").cast(MONEY).alias("previous_revenue"),
        percent_of(change, F.col("_prev"), scale=2).cast("decimal(18,2)").alias("growth_pct"),
    )
