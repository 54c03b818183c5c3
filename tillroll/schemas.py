"""Declared schemas of the warehouse tables. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(28, 2)

RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

MAIN_COLUMNS = [
    "invoice_no",
    "invoice_date",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "total_amount",
    "customer_id",
    "country",
]

MAIN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("total_amount", MONEY),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Text columns of a line, compared by key rather than by bytes.
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id", "country")

SALES_MEASURES = [
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "total_unique_customers",
    "total_countries",
    "total_quantity_sold",
    "total_unique_products",
    "invoice_row_count",
]
