"""Conforming rows to a table's declaration before they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def violations(df: DataFrame, widths: dict[str, int], required: tuple[str, ...] = ()) -> Column:
    """A message naming the first broken rule of a row, or null."""
    checks = [F.when(F.length(c) > w, F.lit(f"{c} longer than {w} characters")) for c, w in widths.items()]
    checks += [F.when(F.col(c).isNull(), F.lit(f"{c} is required")) for c in required]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def conform(df: DataFrame, widths: dict[str, int], required: tuple[str, ...], run_ts: Column) -> DataFrame:
    """Rows unchanged plus ``created_at``; fails on the first over-long or missing value.

    A cheap scan for any violation runs first, so a bad input fails before anything is
    written; the same test is kept in the plan with ``raise_error`` as a guard.
    """
    problem = violations(df, widths, required)
    first = df.select(problem.alias("_v")).where(F.col("_v").isNotNull()).limit(1).collect()
    if first:
        raise ValueError(f"cannot conform rows: {first[0]['_v']}")
    guarded = df.select(
        *[F.when(problem.isNull(), F.col(c)).otherwise(F.raise_error(problem)).alias(c) if i == 0 else F.col(c)
          for i, c in enumerate(df.columns)]
    )
    return guarded.withColumn("created_at", run_ts)
