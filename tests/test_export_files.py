"""Reading export files from disk: blocks, names, changes between runs."""

from tillroll.plans import jobs


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _export(path, *quantities):
    """A made-up export file with one line for each quantity."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [f"{536365 + i},85123A,LANTERN,{q},2010-12-0{1 + i} 08:26:00,2.55,17850,France" for i, q in enumerate(quantities)]
    path.write_text("\n".join([HEADER, *lines]))


def test_merges_are_counted(spark, small):
    jobs.incremental_fact_main_merge(spark, small)
    merges = spark.table("audit.fact_main_merges").collect()
    assert merges[-1]["rows_inserted"] > 0
