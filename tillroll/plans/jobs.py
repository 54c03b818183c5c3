"""Registered jobs: each takes (spark, folder of input tables) and returns a DataFrame.

Input tables are parquet files named after the table (``invoice_lines``,
``export_csv_lines``, ``charge_codes``) in the given folder. Jobs that build a table
write it to the warehouse for that folder (replacing its contents) and return the
stored table read back, so the result is what a reader of the table would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import Rules
from tillroll.functions.rules import is_customer_line, is_merchandise, is_valid_sale
from tillroll.operators import (
    analytics, deliveries, dimensions, facts, habits, lookup, marts, name_history, purchases, quality, recommendations, reports, returns, rolling, similar_names
)
from tillroll.operators.dedup import duplicate_groups
from tillroll.plans import builds, erasure, incremental, layer_update, refresh
from tillroll.plans.context import JobContext
from tillroll.schemas import MAIN_COLUMNS
from tillroll.sources import export_csv

# ---------------------------------------------------------------- line rules


def silver_fact_main(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicated invoice lines with their exact amount."""
    return JobContext(spark, source, job="silver_fact_main").main()


def valid_sale_lines(spark: SparkSession, source: str) -> DataFrame:
    return marts.valid_sale_lines(JobContext(spark, source, job="valid_sale_lines").main(where=is_valid_sale()))


def merchandise_lines(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="merchandise_lines")
    return _merch(ctx)


def customer_lines(spark: SparkSession, source: str) -> DataFrame:
    return marts.customer_lines(JobContext(spark, source, job="customer_lines").main(where=is_customer_line()))


def line_revenue(spark: SparkSession, source: str) -> DataFrame:
    return marts.with_line_revenue(JobContext(spark, source, job="line_revenue").main())


def invoice_class(spark: SparkSession, source: str) -> DataFrame:
    return marts.with_invoice_class(JobContext(spark, source, job="invoice_class").main())


# ---------------------------------------------------------------- dimensions and keys


def surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    return dimensions.stock_code_keys(JobContext(spark, source, job="surrogate_keys").main())


def dim_country(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="dim_country")
    return ctx.warehouse.replace(dimensions.dim_country(ctx.main()), "silver", "dim_country")


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="dim_customer")
    return ctx.warehouse.replace(dimensions.dim_customer(ctx.main()), "silver", "dim_customer")


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="dim_date")
    return ctx.warehouse.replace(dimensions.dim_date(ctx.main(), ctx.rules), "silver", "dim_date")


def dim_date_sat_sun_weekend(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="dim_date_sat_sun_weekend", rules=Rules(weekend_days=(1, 7)))
    return dimensions.dim_date(ctx.main(), ctx.rules)


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="dim_product")
    return ctx.warehouse.replace(dimensions.dim_product(ctx.main()), "silver", "dim_product")


def _star(ctx: JobContext) -> dict[str, DataFrame]:
    """Stores fact_main and the four dimensions; returns them read back."""
    wh = ctx.warehouse
    main = wh.replace(ctx.main(), "silver", "fact_main")
    return {
        "fact_main": main,
        "dim_product": wh.replace(dimensions.dim_product(main), "silver", "dim_product"),
        "dim_customer": wh.replace(dimensions.dim_customer(main), "silver", "dim_customer"),
        "dim_country": wh.replace(dimensions.dim_country(main), "silver", "dim_country"),
        "dim_date": wh.replace(dimensions.dim_date(main, ctx.rules), "silver", "dim_date"),
    }


def _fact(ctx: JobContext, null_safe: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    star = _star(ctx)
    fact = facts.sales_fact(
        star["fact_main"], star["dim_product"], star["dim_customer"], star["dim_country"], star["dim_date"],
        ctx.created_at, null_safe_product=null_safe,
    )
    return star, fact


def silver_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="silver_fact_sales")
    star = _star(ctx)
    rows = facts.sales_fact_rows(
        star["fact_main"], star["dim_product"], star["dim_customer"], star["dim_country"], star["dim_date"], ctx.created_at
    )
    return builds.publish_fact(ctx.warehouse, rows).select(*facts.FACT_COLUMNS)


def silver_fact_sales_null_safe(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="silver_fact_sales_null_safe")
    _, fact = _fact(ctx, null_safe=True)
    return fact


def star_layout_write(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="star_layout_write")
    star = _star(ctx)
    rows = facts.sales_fact_rows(
        star["fact_main"], star["dim_product"], star["dim_customer"], star["dim_country"], star["dim_date"], ctx.created_at
    )
    return builds.publish_fact(ctx.warehouse, rows)


def star_sales_by_month_country(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="star_sales_by_month_country")
    star, fact = _fact(ctx)
    stored = ctx.warehouse.replace(fact, "silver", "fact_sales_flat")
    return facts.sales_by_month_country(stored, star["dim_date"], star["dim_country"])


# ---------------------------------------------------------------- gold marts


def _merch(ctx: JobContext) -> DataFrame:
    return marts.merchandise_lines(ctx.main(where=is_merchandise(ctx.rules)), ctx.rules)


def gold_sales_daily(spark: SparkSession, source: str) -> DataFrame:
    """Daily (month and day, years pooled) sales mart, stored in (month, day) order."""
    ctx = JobContext(spark, source, job="gold_sales_daily")
    mart = marts.sales_daily(_merch(ctx), ctx.created_at)
    return ctx.warehouse.replace(mart, "gold", "fact_sales_daily", one_file=True, sort_by=["month", "day"])


def gold_sorted_write(spark: SparkSession, source: str) -> DataFrame:
    return gold_sales_daily(spark, source)


def gold_sales_daily_by_year(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_sales_daily_by_year")
    return marts.sales_daily_by_year(_merch(ctx), ctx.created_at)


def gold_sales_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Monthly sales mart, stored in (year, month) order."""
    ctx = JobContext(spark, source, job="gold_sales_monthly")
    mart = marts.sales_monthly(_merch(ctx), ctx.created_at)
    return ctx.warehouse.replace(mart, "gold", "fact_sales_monthly", one_file=True, sort_by=["year", "month"])


def mart_readback(spark: SparkSession, source: str) -> DataFrame:
    stored = gold_sales_monthly(spark, source)
    return stored.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def gold_sales_monthly_strict(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_sales_monthly_strict")
    return marts.sales_monthly_strict(_merch(ctx), ctx.created_at)


def gold_sales_country(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_sales_country")
    mart = marts.sales_country(_merch(ctx), ctx.created_at)
    return ctx.warehouse.replace(mart, "gold", "fact_sales_country", one_file=True, sort_by=["country"])


def _customer_mart(ctx: JobContext) -> DataFrame:
    mart = marts.customer_mart(ctx.main(where=is_customer_line()), ctx.rules)
    return ctx.warehouse.replace(mart, "gold", "fact_customer", check=builds.checked("fact_customer"))


def gold_customer(spark: SparkSession, source: str) -> DataFrame:
    return _customer_mart(JobContext(spark, source, job="gold_customer"))


def gold_customer_fractional_basket(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_customer_fractional_basket", rules=Rules(fractional_basket=True))
    return marts.customer_mart(ctx.main(where=is_customer_line()), ctx.rules)


def customer_segment(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_segment")
    return marts.customer_segment(ctx.main(where=is_customer_line()), ctx.rules)


def gold_dim_product(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_dim_product")
    return ctx.warehouse.replace(dimensions.gold_dim_product(_merch(ctx)), "gold", "dim_product_gold")


def gold_product_sales(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_product_sales")
    return ctx.warehouse.replace(marts.product_sales(_merch(ctx)), "gold", "fact_product_sales")


def gold_dim_date(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_dim_date")
    return ctx.warehouse.replace(dimensions.gold_dim_date(ctx.main(), ctx.rules), "gold", "dim_date_gold")


def gold_time_analysis(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_time_analysis")
    return ctx.warehouse.replace(marts.time_analysis(_merch(ctx)), "gold", "fact_time_analysis")


def operational_charges(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="operational_charges")
    return reports.operational_charges(ctx.main(), ctx.table("charge_codes"))


def cancellations_by_product(spark: SparkSession, source: str) -> DataFrame:
    return reports.cancellations_by_product(JobContext(spark, source, job="cancellations_by_product").main())


def segment_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="segment_monthly_revenue")
    main = ctx.warehouse.replace(ctx.main(), "silver", "fact_main")
    return reports.segment_monthly_revenue(
        marts.merchandise_lines(main, ctx.rules), marts.customer_segment(main, ctx.rules)
    )


def top_customers_by_spend(spark: SparkSession, source: str) -> DataFrame:
    mart = gold_customer(spark, source)
    return reports.top_by(mart, "total_spend", 10, "spend_rank", ["customer_id", "customer_type", "total_orders", "total_spend"])


def top_products_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    mart = gold_product_sales(spark, source)
    return reports.top_by(
        mart, "total_revenue", 10, "revenue_rank", ["stock_code", "total_quantity_sold", "total_revenue", "revenue_pct"]
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="revenue_reconciliation")
    wh = ctx.warehouse
    main = wh.replace(ctx.main(), "silver", "fact_main")
    merch = marts.merchandise_lines(main, ctx.rules)
    return reports.revenue_reconciliation(
        wh.replace(marts.sales_daily(merch, ctx.created_at), "gold", "fact_sales_daily"),
        wh.replace(marts.sales_monthly(merch, ctx.created_at), "gold", "fact_sales_monthly"),
        wh.replace(marts.sales_country(merch, ctx.created_at), "gold", "fact_sales_country"),
        wh.replace(marts.product_sales(merch), "gold", "fact_product_sales"),
        wh.replace(marts.time_analysis(merch), "gold", "fact_time_analysis"),
        merch,
    )


def customer_key_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_key_crosswalk")
    wh = ctx.warehouse
    main = wh.replace(ctx.main(), "silver", "fact_main")
    dim = wh.replace(dimensions.dim_customer(main), "silver", "dim_customer")
    mart = wh.replace(marts.customer_mart(main, ctx.rules), "gold", "fact_customer")
    return reports.customer_key_crosswalk(dim, mart)


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_cohort_retention")
    return reports.cohort_retention(marts.customer_lines(ctx.main(where=is_customer_line())))


def country_month_growth(spark: SparkSession, source: str) -> DataFrame:
    return reports.country_month_growth(_merch(JobContext(spark, source, job="country_month_growth")))


def cancellation_matches(spark: SparkSession, source: str) -> DataFrame:
    """Every cancelled line with the purchase that it most likely reverses."""
    ctx = JobContext(spark, source, job="cancellation_matches")
    return purchases.cancellation_matches(ctx.warehouse.replace(ctx.main(), "silver", "fact_main"))


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of products that at least one order in a hundred has together."""
    ctx = JobContext(spark, source, job="products_bought_together")
    lines = ctx.main(where=is_merchandise(ctx.rules) & is_valid_sale())
    return purchases.bought_together(ctx.warehouse.replace(lines, "silver", "merchandise_sales"))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Ten products for every known customer that they haven't bought yet."""
    ctx = JobContext(spark, source, job="product_recommendations")
    lines = ctx.main(where=is_merchandise(ctx.rules) & is_valid_sale())
    return recommendations.recommend(ctx.warehouse.replace(lines, "silver", "merchandise_sales"), count=10)


def time_to_next_purchase(spark: SparkSession, source: str) -> DataFrame:
    """How many customers are still away after so many days."""
    return habits.time_to_next_purchase(marts.customer_lines(JobContext(spark, source, job="time_to_next_purchase").main(where=is_customer_line())))


def purchase_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Products that a tenth of all customers buy one after the other."""
    ctx = JobContext(spark, source, job="purchase_sequences")
    lines = ctx.main(where=is_merchandise(ctx.rules) & is_valid_sale())
    return habits.purchase_sequences(ctx.warehouse.replace(lines, "silver", "merchandise_sales"))


def product_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Each product's names with their dates, and its sales under them; also stores the lines with their names."""
    ctx = JobContext(spark, source, job="product_name_history")
    merch = ctx.warehouse.replace(_merch(ctx), "silver", "merchandise_lines")
    months = ctx.warehouse.replace(name_history.names_by_month(merch), "silver", "product_months")
    ctx.warehouse.replace(name_history.lines_with_names(merch, months), "silver", "lines_with_names")
    return ctx.warehouse.replace(name_history.name_history(months), "silver", "product_name_history")


def rolling_sales_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Sales over the last 7, 30 and 90 days of every date, from stored daily summaries."""
    ctx = JobContext(spark, source, job="rolling_sales_metrics")
    return rolling.rolling_metrics(ctx.warehouse.replace(rolling.daily_summaries(_merch(ctx)), "gold", "daily_summaries"))


def similar_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of product names that are probably one name respelt."""
    ctx = JobContext(spark, source, job="similar_product_names")
    named = ctx.warehouse.replace(similar_names.names_and_codes(_merch(ctx)), "silver", "product_names")
    return similar_names.similar_names(named, percent=80)


def net_sales_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Monthly merchandise sales less what was sent back later."""
    ctx = JobContext(spark, source, job="net_sales_monthly")
    mart = returns.net_sales_monthly(ctx.warehouse.replace(ctx.main(), "silver", "fact_main"), ctx.rules)
    return ctx.warehouse.replace(mart, "gold", "net_sales_monthly", one_file=True, sort_by=["year_month"])


def sales_lookup_table(spark: SparkSession, source: str) -> DataFrame:
    """The sales fact with names for its keys, stored for reads of one customer or country."""
    ctx = JobContext(spark, source, job="sales_lookup_table")
    star = _star(ctx)
    dims = [star[name] for name in ("dim_product", "dim_customer", "dim_country", "dim_date")]
    rows = facts.sales_fact_rows(star["fact_main"], *dims, ctx.created_at)
    fact = builds.publish_fact(ctx.warehouse, rows)
    wide = lookup.sales_lookup(fact, *dims)
    return ctx.warehouse.replace(wide, "gold", "sales_lookup", range_by=lookup.LAYOUT, sort_by=lookup.LAYOUT).select(*lookup.LOOKUP_COLUMNS)


def export_drift(spark: SparkSession, source: str) -> DataFrame:
    """How each export file's columns differ from earlier files of its folder."""
    ctx = JobContext(spark, source, job="export_drift")
    return deliveries.export_drift(_parsed_export(ctx), ctx.table("export_csv_lines"))


def _parsed_export(ctx: JobContext) -> DataFrame:
    parsed = export_csv.parse_export_lines(ctx.table("export_csv_lines"), ctx.rules)
    return ctx.warehouse.replace(parsed, "bronze", "parsed_export_lines")


def invoice_lateness(spark: SparkSession, source: str) -> DataFrame:
    """How many days after its date each invoice arrived."""
    ctx = JobContext(spark, source, job="invoice_lateness")
    return deliveries.invoice_lateness(_parsed_export(ctx), ctx.table("export_deliveries"))


def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """How each month's merchandise revenue grew as later export files arrived."""
    ctx = JobContext(spark, source, job="revenue_restatement")
    loaded = export_csv.loaded_lines(_parsed_export(ctx), ctx.rules)
    return deliveries.revenue_restatement(loaded, ctx.table("export_deliveries"), ctx.rules)


# ---------------------------------------------------------------- layer builds


def bronze_csv_load(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="bronze_csv_load")
    return export_csv.loaded_rows(_parsed_export(ctx), ctx.rules)


def csv_rejected_lines(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="csv_rejected_lines")
    parsed = export_csv.parse_export_lines(ctx.table("export_csv_lines"), ctx.rules)
    return ctx.warehouse.replace(export_csv.rejected_lines(parsed), "bronze", "quarantine_lines", sort_by=["file_name", "line_no"])


def bronze_load(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="bronze_load")
    return builds.load_bronze(ctx.warehouse, ctx.table("export_csv_lines"), ctx.rules)


def silver_build(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="silver_build")
    raw = ctx.warehouse.replace(ctx.raw(), "bronze", "fact_transactions_raw")
    return builds.build_silver(ctx.warehouse, raw, ctx.created_at, ctx.rules)


def _stored_main(ctx: JobContext) -> DataFrame:
    return ctx.warehouse.replace(ctx.main(), "silver", "fact_main")


def gold_sales_build(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_sales_build")
    return builds.build_gold_sales(ctx.warehouse, _stored_main(ctx), ctx.created_at, ctx.rules)


def gold_customer_build(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_customer_build")
    return builds.build_gold_customer(ctx.warehouse, _stored_main(ctx), ctx.rules)


def gold_product_build(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_product_build")
    return builds.build_gold_product(ctx.warehouse, _stored_main(ctx), ctx.rules)


def gold_time_build(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="gold_time_build")
    return builds.build_gold_time(ctx.warehouse, _stored_main(ctx), ctx.rules)


def layer_refresh(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="layer_refresh")
    return refresh.layer_refresh(ctx.warehouse, ctx.table("export_csv_lines"), ctx.rules)


def incremental_layer_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Layers built from the raw lines, then brought up to date with the export files."""
    ctx = JobContext(spark, source, job="incremental_layer_refresh")
    layer_update.build_from_lines(ctx.warehouse, ctx.raw(), ctx.rules)
    return layer_update.update_layers(ctx.warehouse, ctx.table("export_csv_lines"), ctx.rules)


def customer_erasure(spark: SparkSession, source: str) -> DataFrame:
    """Layers built from the raw lines, then without the ids of customers inactive for 180 days."""
    ctx = JobContext(spark, source, job="customer_erasure")
    layer_update.build_from_lines(ctx.warehouse, ctx.raw(), ctx.rules)
    return erasure.erase_inactive_customers(ctx.warehouse, days=180, rules=ctx.rules)


def table_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="table_full_refresh")
    return ctx.warehouse.replace(ctx.main(), "silver", "fact_main").select(*MAIN_COLUMNS)


def schema_conform(spark: SparkSession, source: str) -> DataFrame:
    from tillroll.operators.conform import conform

    ctx = JobContext(spark, source, job="schema_conform")
    conformed = conform(ctx.raw(), ctx.rules.main_widths, required=(), run_ts=ctx.created_at)
    return ctx.warehouse.replace(conformed, "bronze", "conformed_lines")


def incremental_fact_main_merge(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="incremental_fact_main_merge")
    ctx.warehouse.replace(ctx.main(), "silver", "fact_main", sort_by=["invoice_date"])
    merged, _ = incremental.merge_fact_main(ctx.warehouse, export_csv.loaded_rows(_parsed_export(ctx), ctx.rules))
    return merged.select(*MAIN_COLUMNS)


def incremental_dim_customer_upsert(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="incremental_dim_customer_upsert")
    ctx.warehouse.replace(dimensions.dim_customer(ctx.main()), "silver", "dim_customer")
    batch = export_csv.loaded_rows(_parsed_export(ctx), ctx.rules)
    return incremental.upsert_dim_customer(ctx.warehouse, batch)


# ---------------------------------------------------------------- quality and previews


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="column_profile")
    return quality.column_profile({"invoice_lines": ctx.raw(), "fact_main": ctx.main()})


def duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_groups(JobContext(spark, source, job="duplicate_rows").raw())


def layer_row_counts(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="layer_row_counts")
    return quality.layer_row_counts(ctx.raw(), ctx.main())


def completeness(spark: SparkSession, source: str) -> DataFrame:
    return quality.completeness(JobContext(spark, source, job="completeness").raw())


def negative_quantity_rows(spark: SparkSession, source: str) -> DataFrame:
    return quality.negative_quantity_rows(JobContext(spark, source, job="negative_quantity_rows").raw())


def negative_quantity_count(spark: SparkSession, source: str) -> DataFrame:
    return quality.negative_quantity_count(JobContext(spark, source, job="negative_quantity_count").raw())


def distinct_invoices(spark: SparkSession, source: str) -> DataFrame:
    return quality.distinct_invoices(JobContext(spark, source, job="distinct_invoices").main())


def guest_line_count(spark: SparkSession, source: str) -> DataFrame:
    return quality.guest_line_count(JobContext(spark, source, job="guest_line_count").main())


def transaction_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return quality.transaction_reconciliation(JobContext(spark, source, job="transaction_reconciliation").main())


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="constraint_violations")
    star, fact = _fact(ctx)
    tables = {k: v for k, v in star.items() if k != "fact_main"}
    tables["fact_sales"] = ctx.warehouse.replace(fact, "silver", "_fact_sales_staged")
    tables["fact_customer"] = ctx.warehouse.replace(marts.customer_mart(star["fact_main"], ctx.rules), "gold", "_fact_customer_staged")
    return quality.constraint_violations(tables)


def data_quality_inspection(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="data_quality_inspection")
    main = ctx.warehouse.replace(ctx.main(), "silver", "fact_main")
    found = quality.inspect(ctx.raw(), main)
    for name in ("profile", "raw_preview", "guest_preview", "cancellation_preview", "adjustment_preview"):
        ctx.warehouse.replace(getattr(found, name), "quality", name)
    return ctx.warehouse.replace(found.figures, "quality", "figures")


def table_preview(spark: SparkSession, source: str) -> DataFrame:
    return quality.table_preview(JobContext(spark, source, job="table_preview").raw(), 50)


def guest_lines_top(spark: SparkSession, source: str) -> DataFrame:
    return quality.guest_lines_top(JobContext(spark, source, job="guest_lines_top").main(), 1000)


def cancellation_lines(spark: SparkSession, source: str) -> DataFrame:
    return quality.cancellation_lines(JobContext(spark, source, job="cancellation_lines").main(), 100)


def adjustment_lines(spark: SparkSession, source: str) -> DataFrame:
    return quality.adjustment_lines(JobContext(spark, source, job="adjustment_lines").raw(), 100)


# ---------------------------------------------------------------- estimates and models


def approx_gold_sales_monthly(spark: SparkSession, source: str) -> DataFrame:
    return analytics.approx_sales_monthly(_merch(JobContext(spark, source, job="approx_gold_sales_monthly")))


def order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return analytics.order_value_quantiles(_merch(JobContext(spark, source, job="order_value_quantiles")))


def line_sample(spark: SparkSession, source: str) -> DataFrame:
    return analytics.line_sample(JobContext(spark, source, job="line_sample").main(), 0.01, seed=42)


def _as_of(main: DataFrame):
    return main.agg(F.max(F.to_date("invoice_date")).alias("_as_of"))


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_rfm_scores")
    main = ctx.warehouse.replace(ctx.main(), "silver", "fact_main")
    mart = ctx.warehouse.replace(marts.customer_mart(main, ctx.rules), "gold", "fact_customer")
    with_as_of = mart.crossJoin(F.broadcast(_as_of(main)))
    return analytics.rfm_scores(with_as_of, F.col("_as_of"))


def customer_kmeans_segments(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_kmeans_segments")
    main = ctx.warehouse.replace(ctx.main(), "silver", "fact_main")
    mart = ctx.warehouse.replace(marts.customer_mart(main, ctx.rules), "gold", "fact_customer")
    with_as_of = mart.crossJoin(F.broadcast(_as_of(main)))
    return analytics.kmeans_segments(with_as_of, F.col("_as_of"))


def customer_churn_model(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_churn_model")
    main = ctx.warehouse.replace(ctx.main(), "silver", "fact_main")
    scored, _ = analytics.churn_model(marts.customer_lines(main))
    return scored


def customer_lifetime_value_model(spark: SparkSession, source: str) -> DataFrame:
    ctx = JobContext(spark, source, job="customer_lifetime_value_model")
    main = ctx.warehouse.replace(ctx.main(), "silver", "fact_main")
    scored, _ = analytics.lifetime_value_model(marts.customer_lines(main))
    return scored


def monthly_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    last_day = JobContext(spark, source).raw().agg(F.to_date(F.max("invoice_date"))).first()[0]
    return analytics.revenue_forecast(gold_sales_monthly(spark, source), horizon=6, last_day=last_day)


__all__ = [n for n in dir() if not n.startswith("_")]
