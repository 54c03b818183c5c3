"""How customers come back: how long they stay away, and what they buy after what."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import key
from tillroll.session import ensure_checkpoint_dir

#: Customers whose sequences are counted at a time.
CUSTOMERS = 1000


def time_to_next_purchase(lines: DataFrame) -> DataFrame:
    """The share of customers still away after so many days, by the Kaplan-Meier estimate.

    ``lines`` are customer lines. Every date on which somebody buys begins an absence, which
    ends with their next purchase or is still open on the last date of all. Returns one
    row per length with a return: ``days``, ``at_risk``, ``returns``, ``share_away``.
    Lines without a date don't count.
    """
    days = lines.select(key("customer_id").alias("customer"), F.to_date("invoice_date").alias("day")).where("day is not null").distinct()
    last = days.agg(F.max("day").alias("last"))
    following = F.lead("day").over(Window.partitionBy("customer").orderBy("day"))
    absences = days.withColumn("next", following).crossJoin(F.broadcast(last))
    lengths = absences.groupBy(F.datediff(F.coalesce("next", "last"), "day").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("next").alias("returns")
    )
    # one row for each length: no more than days in the calendar
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    counted = lengths.withColumn("at_risk", F.sum("ended").over(longer)).where("returns > 0")
    return counted.select("days", "at_risk", "returns", F.product(1 - F.col("returns") / F.col("at_risk")).over(shorter).alias("share_away"))


def _followers(products: int, often: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the customers who follow each sequence of two products, or of three if ``often`` is given.

    A row has a customer's purchases, sorted pairs of product number and day. ``often`` says which
    sequences of two are frequent; of a frequent sequence of three, every two are.
    """
    never = np.iinfo(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followers: dict[tuple[int, int], np.ndarray] = {}
        for lists in (batch.column(0).slice(at, CUSTOMERS) for batch in batches for at in range(0, batch.num_rows, CUSTOMERS)):
            product, day = (values.cast(pa.int32()).to_numpy() for values in lists.flatten().flatten())
            who = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            new = np.append(True, (who[1:] != who[:-1]) | (product[1:] != product[:-1]))
            before = np.where(new, never.min, np.roll(day, 1))
            first = np.full((products, len(lists)), never.max, np.int32)
            last = np.full_like(first, never.min)
            first[product[new], who[new]] = day[new]
            end = np.roll(new, -1)
            last[product[end], who[end]] = day[end]
            for a in range(products):
                if often is None:
                    followers[a, -1] = followers.get((a, -1), 0) + np.count_nonzero(first[a] < last, axis=1)
                    continue
                # the soonest purchase of each product after the first one of ``a``
                since = first[a][who]
                next_one = (day > since) & (before <= since)
                soonest = np.full_like(first, never.max)
                soonest[product[next_one], who[next_one]] = day[next_one]
                for b in np.flatnonzero(often[a]):
                    thirds = often[a] & often[b]
                    followers[a, b] = followers.get((a, b), 0) + np.count_nonzero(soonest[b] < last[thirds], axis=1)
        for (a, b), counts in followers.items():
            others = np.arange(products) if often is None else np.flatnonzero(often[a] & often[b])
            ids = [np.full(len(others), a), others] if often is None else [np.full(len(others), a), np.full(len(others), b), others]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*ids, counts)], ["a", "b", "c"][: len(ids)] + ["n"])

    return count


def purchase_sequences(sales: DataFrame, percent: int = 10) -> DataFrame:
    """Two or three products that ``percent`` of all customers buy in this order, each on a later date.

    ``sales`` are lines of real sales. Returns ``first_code``, ``second_code``, ``third_code`` (null in
    sequences of two), ``customer_count`` and ``support``. Lines without customer, code or
    date don't count, but customers without any code do.

    Each task counts the sequences of its own customers, and only the counts are brought together.
    """
    lines = sales.where("customer_id is not null and invoice_date is not null").select(
        key("customer_id").alias("customer"), key("stock_code").alias("code"), F.to_date("invoice_date").alias("day")
    )
    customers = lines.select("customer").distinct().count()
    least = max(1, -(-customers * percent // 100))
    lines = lines.where("code is not null")
    # a frequent sequence has only frequent products: at most 100 / percent times those of a mean customer
    ensure_checkpoint_dir(sales.sparkSession)
    frequent = lines.select("customer", "code").distinct().groupBy("code").count().where(F.col("count") >= least)
    frequent = frequent.select("code", (F.row_number().over(Window.orderBy("code")) - 1).alias("id")).checkpoint()
    products = frequent.count()
    days = lines.join(F.broadcast(frequent), "code").select("customer", "id", F.unix_date("day").alias("day")).distinct()
    bought = days.groupBy("customer").agg(F.array_sort(F.collect_list(F.struct("id", "day"))).alias("bought")).select("bought").checkpoint()

    def counted(ids: list[str], often: np.ndarray | None = None) -> DataFrame:
        counts = bought.mapInArrow(_followers(products, often), ", ".join(f"{c} long" for c in (*ids, "n")))
        return counts.groupBy(*ids).agg(F.sum("n").alias("customer_count")).where(F.col("customer_count") >= least)

    pairs = counted(["a", "b"]).checkpoint()
    often = np.zeros((products, products), bool)
    for a, b in pairs.select("a", "b").collect():
        often[a, b] = True
    found = pairs.unionByName(counted(["a", "b", "c"], often), allowMissingColumns=True)
    for name, number in (("first_code", "a"), ("second_code", "b"), ("third_code", "c")):
        found = found.join(F.broadcast(frequent.select(F.col("code").alias(name), F.col("id").alias(number))), number, "left")
    return found.select("first_code", "second_code", "third_code", "customer_count", (F.col("customer_count") / customers).alias("support"))
