"""Gold reporting marts over the deduplicated lines.

Each mart filters main with one of the line rules, groups it, and computes measures
from one shared list. Distinct counts use text keys. Display spellings are computed in
a separate, much smaller aggregate so the main aggregate stays hash-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions.money import line_revenue, per_unit, percent_of
from tillroll.functions.rules import invoice_class, is_customer_line, is_merchandise, is_valid_sale
from tillroll.functions.text import key, smallest_spelling
from tillroll.schemas import MONEY


def merchandise_lines(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines the sales reports count: no C/A invoices, none of the excluded charge codes."""
    return main.where(is_merchandise(rules))


def valid_sale_lines(main: DataFrame) -> DataFrame:
    """Positive quantity and price, not a cancellation."""
    return main.where(is_valid_sale())


def customer_lines(main: DataFrame) -> DataFrame:
    """Known customer, positive quantity and revenue; six columns."""
    return main.where(is_customer_line()).select(
        "customer_id", "invoice_no", "invoice_date", "quantity", "unit_price", "description"
    )


def with_line_revenue(main: DataFrame) -> DataFrame:
    return main.withColumn("line_revenue", line_revenue().cast(MONEY))


def with_invoice_class(main: DataFrame) -> DataFrame:
    return main.withColumn("invoice_class", invoice_class())


def _sales_aggregates(with_country: bool = True) -> list[Column]:
    aggs = [
        F.count_distinct(key("invoice_no")).alias("total_orders"),
        F.sum(line_revenue()).alias("_rev"),
        F.count_distinct(key("customer_id")).alias("total_unique_customers"),
    ]
    if with_country:
        aggs.append(F.count_distinct(key("country")).alias("total_countries"))
    aggs += [
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.count_distinct(key("description")).alias("total_unique_products"),
        F.count(F.lit(1)).alias("invoice_row_count"),
    ]
    return aggs


def _sales_measures(with_country: bool = True) -> list[Column]:
    cols = [
        F.col("total_orders"),
        F.col("_rev").cast(MONEY).alias("total_revenue"),
        per_unit(F.col("_rev"), F.col("total_orders")).alias("avg_order_value"),
        F.col("total_unique_customers"),
    ]
    if with_country:
        cols.append(F.col("total_countries"))
    cols += [F.col("total_quantity_sold"), F.col("total_unique_products"), F.col("invoice_row_count")]
    return cols


def sales_daily(merch: DataFrame, run_ts: Column) -> DataFrame:
    """Per 'MM-dd' of the invoice date with years pooled; null dates form one row."""
    d = F.col("invoice_date")
    g = merch.groupBy(
        F.date_format(d, "MM-dd").alias("month_day"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    ).agg(*_sales_aggregates())
    return g.select("month_day", "month", "day", *_sales_measures(), run_ts.alias("created_at"))


def sales_daily_by_year(merch: DataFrame, run_ts: Column) -> DataFrame:
    """Per calendar date of the invoice date."""
    d = F.col("invoice_date")
    g = merch.groupBy(F.to_date(d).alias("full_date")).agg(*_sales_aggregates())
    return g.select(
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        *_sales_measures(),
        run_ts.alias("created_at"),
    )


def sales_monthly(merch: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Per 'yyyy-MM' of the invoice date; null dates form one row."""
    d = F.col("invoice_date")
    g = merch.groupBy(
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
    ).agg(*_sales_aggregates())
    cols = ["year_month", "year", "month", *_sales_measures()]
    if run_ts is not None:
        cols.append(run_ts.alias("created_at"))
    return g.select(*cols)


def sales_monthly_strict(merch: DataFrame, run_ts: Column) -> DataFrame:
    """The monthly mart over lines with positive revenue only."""
    return sales_monthly(merch.where(line_revenue() > 0), run_ts)


def sales_country(merch: DataFrame, run_ts: Column) -> DataFrame:
    """Per country key; the null country is one row. Shows the smallest spelling."""
    keyed = merch.withColumn("_kc", key("country"))
    g = keyed.groupBy("_kc").agg(*_sales_aggregates(with_country=False))
    names = smallest_spelling(keyed, "_kc", "country")
    return g.join(names, g["_kc"].eqNullSafe(names["_kc"]), "left").select(
        "country", *_sales_measures(with_country=False), run_ts.alias("created_at")
    )


def customer_mart_rows(
    main: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Customer value measures per customer key, without the surrogate key."""
    lines = customer_lines(main).withColumn("_k", key("customer_id"))
    g = lines.groupBy("_k").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.count_distinct(key("invoice_no")).alias("total_orders"),
        F.sum(line_revenue()).alias("_spend"),
        F.count_distinct(key("description")).alias("total_unique_products"),
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
    )
    names = smallest_spelling(lines, "_k", "customer_id")
    return customer_measures(g.join(names, "_k"), rules)


def customer_measures(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The customer mart's measures from each customer's counts, units, dates and ``_spend``."""
    if rules.fractional_basket:
        basket = per_unit(F.col("total_quantity_sold"), F.col("total_orders"))
    else:
        basket = F.expr("total_quantity_sold div nullif(total_orders, 0)").cast(MONEY)
    carried = [c for c in ("_k", "customer_sk") if c in sums.columns]
    return sums.select(
        *carried,
        "customer_id",
        F.when(F.col("total_quantity_sold") >= rules.wholesale_threshold, "WholeSale")
        .otherwise("Retail")
        .alias("customer_type"),
        "total_orders",
        F.col("_spend").cast(MONEY).alias("total_spend"),
        "total_quantity_sold",
        "total_unique_products",
        per_unit(F.col("_spend"), F.col("total_orders")).alias("average_order_value"),
        basket.alias("average_basket_size"),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff(F.to_date("last_purchase_date"), F.to_date("first_purchase_date")).alias(
            "customer_tenure_days"
        ),
    )


CUSTOMER_COLUMNS = [
    "customer_sk",
    "customer_id",
    "customer_type",
    "total_orders",
    "total_spend",
    "total_quantity_sold",
    "total_unique_products",
    "average_order_value",
    "average_basket_size",
    "first_purchase_date",
    "last_purchase_date",
    "customer_tenure_days",
]


def customer_mart(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """fact_customer: one row per known customer with a dense key in customer-key order."""
    from tillroll.operators.keys import with_dense_key

    rows = customer_mart_rows(main, rules)
    return with_dense_key(rows, ["_k"], "customer_sk").select(*CUSTOMER_COLUMNS)


def customer_segment(main: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """WholeSale or Retail per known customer by lifetime units on customer lines."""
    lines = customer_lines(main).withColumn("_k", key("customer_id"))
    units = lines.groupBy("_k").agg(F.sum("quantity").alias("_q"))
    names = smallest_spelling(lines, "_k", "customer_id")
    return units.join(names, "_k").select(
        "customer_id",
        F.when(F.col("_q") >= rules.wholesale_threshold, "WholeSale").otherwise("Retail").alias("customer_type"),
    )


def product_sales(merch: DataFrame) -> DataFrame:
    """Units, revenue, mean unit price and revenue share per stock code key."""
    keyed = merch.withColumn("_kc", key("stock_code")).where(F.col("_kc").isNotNull())
    g = keyed.groupBy("_kc").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum(line_revenue()).alias("_rev"),
        F.sum("unit_price").alias("_psum"),
        F.count("unit_price").alias("_pn"),
        F.count(F.lit(1)).alias("line_count"),
    )
    total = merch.agg(F.sum(line_revenue()).alias("_all"))
    names = smallest_spelling(keyed, "_kc", "stock_code")
    pct = percent_of(F.col("_rev"), F.col("_all"), scale=4)
    return (
        g.join(names, "_kc")
        .crossJoin(F.broadcast(total))
        .select(
            "stock_code",
            "total_quantity_sold",
            F.col("_rev").cast(MONEY).alias("total_revenue"),
            per_unit(F.col("_psum"), F.col("_pn")).alias("avg_unit_price"),
            "line_count",
            pct.alias("revenue_pct"),
        )
    )


def time_analysis(merch: DataFrame) -> DataFrame:
    """Revenue, orders and lines by month of year, day of week and hour of day.

    One pass with grouping sets; the grouping id names each row's grain.
    """
    d = F.col("invoice_date")
    staged = merch.select(
        F.month(d).alias("m"),
        F.dayofweek(d).alias("w"),
        F.hour(d).alias("h"),
        key("invoice_no").alias("_ki"),
        line_revenue().alias("_r"),
    )
    g = staged.groupingSets([["m"], ["w"], ["h"]], "m", "w", "h").agg(
        F.grouping_id().alias("gid"),
        F.sum("_r").alias("_rev"),
        F.count_distinct("_ki").alias("total_orders"),
        F.count(F.lit(1)).alias("line_count"),
    )
    grain = F.when(F.col("gid") == 3, "month").when(F.col("gid") == 5, "day_of_week").otherwise("hour")
    bucket = F.when(F.col("gid") == 3, F.col("m")).when(F.col("gid") == 5, F.col("w")).otherwise(F.col("h"))
    return g.select(
        grain.alias("grain"),
        bucket.cast("int").alias("bucket"),
        F.col("_rev").cast(MONEY).alias("total_revenue"),
        "total_orders",
        "line_count",
    )
