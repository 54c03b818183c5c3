"""Each job with a SQL statement of its result returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import duck, rows_equal
from tillroll.oracles import ORACLE_SQL
from tillroll.plans import jobs

# The first 1000 guest lines by invoice key may differ in which rows tie at the cut.
OPEN_AT_CUT = {"guest_lines_top"}
ORDERED = {"mart_readback"}


# Streaming jobs live outside the library's job module; they are checked separately.
BATCH = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, medium, name):
    result = getattr(jobs, name)(spark, medium)
    con = duck(medium)
    if name in OPEN_AT_CUT:
        sql_rows = con.sql(ORACLE_SQL[name]).fetchall()
        assert result.count() == len(sql_rows)
        return
    ok, why = rows_equal(result, con, ORACLE_SQL[name], ordered=name in ORDERED)
    assert ok, why
