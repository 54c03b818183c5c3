"""Products that a customer may want, learned from what all customers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import key, smallest_spelling
from tillroll.operators.keys import with_dense_key


def recommend(sales: DataFrame, count: int = 10, factors: int = 16, seed: int = 7) -> DataFrame:
    """The ``count`` best products for each customer among those they haven't bought.

    ``sales`` are lines of real sales. How often a customer ordered a product says how sure
    their interest is; a matrix factorisation for such implicit ratings fills in the rest.
    Returns ``customer_id``, ``rank`` (from 1), ``stock_code`` and ``score``. Customers who
    have bought nearly everything get fewer. Guests and lines without a code don't count.
    """
    lines = sales.where("customer_id is not null and stock_code is not null")
    lines = lines.select("customer_id", "stock_code", "invoice_no", key("customer_id").alias("_c"), key("stock_code").alias("_p"))
    orders = lines.groupBy("_c", "_p").agg(F.count_distinct(key("invoice_no")).alias("orders"))
    # the factorisation needs numbers as keys
    customers = with_dense_key(smallest_spelling(lines, "_c", "customer_id"), ["_c"], "_cn").withColumn("_cn", F.col("_cn").cast("int"))
    products = with_dense_key(smallest_spelling(lines, "_p", "stock_code"), ["_p"], "_pn").withColumn("_pn", F.col("_pn").cast("int"))
    bought = orders.join(customers, "_c").join(products, "_p").select("_cn", "_pn", F.log1p("orders").alias("interest")).checkpoint()
    if bought.isEmpty():
        return customers.select("customer_id", F.lit(1).alias("rank"), F.lit("").alias("stock_code"), F.lit(0.0).alias("score")).limit(0)
    als = ALS(
        userCol="_cn", itemCol="_pn", ratingCol="interest", implicitPrefs=True, rank=factors, regParam=0.1, alpha=20.0, maxIter=10, seed=seed
    )
    model = als.fit(bought)

    # a list long enough to leave out what was bought; customers with about as many products share a length
    size = bought.groupBy("_cn").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size")).checkpoint()
    lists = [
        model.recommendForUserSubset(size.where(F.col("size") == r["size"]), count + 2 ** r["size"])
        for r in size.select("size").distinct().orderBy("size").collect()
    ]
    found = reduce(DataFrame.unionByName, lists).select("_cn", F.inline("recommendations")).withColumnRenamed("rating", "score")
    best = Window.partitionBy("_cn").orderBy(F.col("score").desc(), "_pn")
    found = found.join(bought, ["_cn", "_pn"], "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return found.join(customers, "_cn").join(products, "_pn").select("customer_id", "rank", "stock_code", F.col("score").cast("double"))
