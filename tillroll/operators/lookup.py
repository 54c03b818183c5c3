"""A wide sales table laid out for reads of one customer or one country."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import key
from tillroll.operators.keys import broadcast_if_small

LOOKUP_COLUMNS = [
    "invoice_no", "full_date", "stock_code", "product_name", "customer_id", "country_name", "quantity", "unit_price", "line_revenue",
]
#: The order that keeps a customer's and a country's lines in few files; lines of one place
#: are cut into files by date and invoice, so a large customer doesn't end up in one file.
LAYOUT = ["place", "full_date", "invoice_no"]
_BITS = 16


def _crossed(one: Column, other: Column) -> Column:
    """A number whose binary digits come from both numbers in turn, so near numbers of either stay near."""
    digit = lambda c, i, to: F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1).cast("bigint")), to)
    return reduce(add, [digit(c, i, 2 * i + shift) for i in range(_BITS) for shift, c in enumerate((one, other))])


def _scaled(sk: str, dimension: DataFrame) -> Column:
    """A dimension's key, which follows the order of its names, spread over all places; 0 for null."""
    rows = max(dimension.count(), 1)
    return F.coalesce(F.floor(F.col(sk) * (2**_BITS - 1) / rows), F.lit(0)).cast("bigint")


def sales_lookup(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, dim_country: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The sales fact with names in place of its keys, and ``place``, its position in the layout."""
    place = _crossed(_scaled("customer_sk", dim_customer), _scaled("country_sk", dim_country))
    customers = broadcast_if_small(dim_customer.select("customer_sk", "customer_id"))
    # guests have no customer to look up, and would all meet in one task
    known = fact.where("customer_sk is not null").join(customers, "customer_sk", "left")
    guests = fact.where("customer_sk is null").withColumn("customer_id", F.lit(None).cast("string"))
    return (
        known.unionByName(guests)
        .join(broadcast_if_small(dim_product.select("product_sk", "stock_code", "product_name")), "product_sk")
        .join(broadcast_if_small(dim_country.select("country_sk", "country_name")), "country_sk")
        .join(broadcast_if_small(dim_date.select("date_sk", "full_date")), "date_sk")
        .withColumns({"invoice_no": key("invoice_no"), "place": place})
        .select(*LOOKUP_COLUMNS, "place")
    )
