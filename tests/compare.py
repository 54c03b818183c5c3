"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "export_csv_lines", "charge_codes")
SKIP = {"created_at", "seconds"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_equal(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    rel = con.sql(sql)
    d_cols = [c for c in rel.columns if c not in SKIP]
    s_cols = [c for c in spark_df.columns if c not in SKIP]
    if d_cols != s_cols:
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    d_rows = [tuple(_norm(v) for v in r) for r in rel.select(*[f'"{c}"' for c in d_cols]).fetchall()]
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.select(*s_cols).collect()]
    if ordered:
        return s_rows == d_rows, "ordered rows differ"
    sc, dc = Counter(s_rows), Counter(d_rows)
    if sc == dc:
        return True, ""
    extra = list((sc - dc).elements())[:5]
    missing = list((dc - sc).elements())[:5]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {extra}; only sql: {missing}"
