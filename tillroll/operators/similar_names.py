"""Product names that differ so little that they are probably one name respelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import key


def letter_groups(name: Column) -> Column:
    """The distinct runs of three characters in a text, spaces included."""
    places = F.sequence(F.lit(1), F.length(name) - 2)
    runs = F.transform(places, lambda place: F.substring(name, place, 3))
    return F.when(F.length(name) >= 3, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def names_and_codes(merch: DataFrame) -> DataFrame:
    """How many lines carry each ``name`` with each ``code``; both are shown as keys."""
    named = merch.where("description is not null").select(key("description").alias("name"), key("stock_code").alias("code"))
    return named.groupBy("name", "code").agg(F.count(F.lit(1)).alias("lines"))


def similar_names(named: DataFrame, percent: int = 80) -> DataFrame:
    """Every pair of names that share at least ``percent`` of their letter groups.

    ``named`` comes from :func:`names_and_codes`, stored, as it is read several times. Two
    names as alike as that share one of the rarest letter groups of each, so only names that
    meet in such a group are compared. Names of fewer than three characters are in no pair.
    """
    grams = named.select("name").distinct().select("name", F.explode(letter_groups(F.col("name"))).alias("gram"))
    spread = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    ranked = grams.join(spread, "gram").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("names", "gram"))).alias("grams"))
    rarest = ranked.select(
        "name", F.size("grams").alias("size"),
        F.posexplode(F.expr(f"slice(grams, 1, size(grams) - (size(grams) * {percent} + 99) div 100 + 1)")).alias("place", "rare"),
    ).select("name", F.col("rare.gram").alias("gram"), "size", (F.col("size") - F.col("place")).alias("left"))

    one, other = rarest.alias("a"), rarest.alias("b")
    # at the first group that two names share, the rest must be long enough for all they need
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.size") + F.col("b.size"))
    met = one.join(other, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.name") < F.col("b.name")) & enough)
    pairs = met.select(F.col("a.name").alias("product_name"), F.col("b.name").alias("other_name")).distinct()
    groups = F.transform("grams", lambda gram: gram["gram"])
    mine, others = (ranked.select(F.col("name").alias(name), groups.alias(held)) for name, held in (("product_name", "mine"), ("other_name", "others")))
    pairs = pairs.join(mine, "product_name").join(others, "other_name")
    pairs = pairs.select("product_name", "other_name", F.size(F.array_intersect("mine", "others")).alias("both"), (F.size("mine") + F.size("others")).alias("sizes"))
    pairs = pairs.where((100 + percent) * F.col("both") >= percent * F.col("sizes")).withColumn("either", F.col("sizes") - F.col("both"))

    lines = named.groupBy("name").agg(F.sum("lines").alias("lines"))
    codes = named.where("code is not null")
    of_one = codes.select(F.col("name").alias("product_name"), "code")
    of_other = codes.select(F.col("name").alias("other_name"), "code")
    shared = pairs.join(of_one, "product_name").join(of_other, ["other_name", "code"]).groupBy("product_name", "other_name").agg(F.count(F.lit(1)).alias("shared_codes"))
    return (
        pairs.join(lines.select(F.col("name").alias("product_name"), F.col("lines").alias("product_lines")), "product_name")
        .join(lines.select(F.col("name").alias("other_name"), F.col("lines").alias("other_lines")), "other_name")
        .join(shared, ["product_name", "other_name"], "left")
        .select(
            "product_name", "other_name", (F.col("both") / F.col("either")).alias("similarity"),
            "product_lines", "other_lines", F.coalesce("shared_codes", F.lit(0)).cast("bigint").alias("shared_codes"),
        )
    )
