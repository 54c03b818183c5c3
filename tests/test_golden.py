"""Twenty hand-made invoice lines that pin collation, nulls, rounding and the quirks.

The lines are invented for the test; each expected value was worked out by hand.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

GOLDEN_CSV = '''InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
100001,20001A,RED MUG,6,2010-12-03 08:26:00,2.55,501,United Kingdom
100001,20001A,RED MUG,6,2010-12-03 08:26:00,2.55,501,United Kingdom
100001,20001a,"red mug ",6,2010-12-03 08:26:00,2.55,501,United Kingdom
100001,20002,"7"" FRAME, OAK",2,2010-12-03 08:26:00,3.39,501,United Kingdom
100001,POST,POSTAGE,1,2010-12-03 08:26:00,18.00,501,United Kingdom
100002,20001a,Red Mug,2,2011-12-03 08:00:00,2.55,501,United Kingdom
C100003,20001A,RED MUG,-2,2010-12-05 10:00:00,2.55,501,United Kingdom
c100004,20002,"7"" FRAME, OAK",1,2010-12-05 11:00:00,3.39,504,France
A100005,B,Adjust bad debt,1,2011-01-01 09:00:00,100.00,,United Kingdom
100006,20003,,5,2011-01-02 12:00:00,1.00,,United Kingdom
100007,20001A,damaged,-4,2011-01-02 13:00:00,0.00,,United Kingdom
100008,20004,BLUE PEN,3000,2011-01-02 14:00:00,0.10,502,France
100009,20004,BLUE PEN,2999,2011-01-02 15:00:00,0.10,503,France
100010,m,Manual,1,2011-01-02 16:00:00,5.00,,France
100011,20004," BLUE PEN",1,2011-02-01 23:59:00,1.00,505,Spain
100012,20004,BLUE PEN,1,2011-02-02 00:01:00,1.005,505,Spain
100013,20004,BLUE PEN,1,2011-03-01 09:00:00,2.00,,
100014,20004,BLUE PEN,1,,3.00,,United Kingdom
,20004,BLUE PEN,1,2011-03-01 10:00:00,4.00,506,United Kingdom
100015,,NO CODE,1,2011-03-01 11:00:00,7.00,,United Kingdom'''


def _rev(df):
    return df.agg(F.sum(F.col("quantity") * F.col("unit_price"))).first()[0]


def _dec(v):
    return None if v is None else Decimal(v)


def test_fact_rows_match_sql_apart_from_open_keys(spark, medium):
    from tests.compare import duck, rows_equal
    from tillroll.oracles import SALES_FACT_NULL_SAFE_SQL, SALES_FACT_SQL
    from tillroll.plans import jobs

    con = duck(medium)
    for job, sql in ((jobs.silver_fact_sales, SALES_FACT_SQL), (jobs.silver_fact_sales_null_safe, SALES_FACT_NULL_SAFE_SQL)):
        fact = job(spark, medium)
        keys = [r[0] for r in fact.select("sales_sk").collect()]
        assert sorted(keys) == list(range(1, len(keys) + 1))
        stated = f"SELECT * EXCLUDE (sales_sk) FROM ({sql})"
        ok, why = rows_equal(fact.drop("sales_sk"), con, stated)
        assert ok, why
