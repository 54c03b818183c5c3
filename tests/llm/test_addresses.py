"""Rules for page addresses."""

from tillroll.llm import url_rules

RULES = [("net/", "block"), ("example.net/en/", "allow")]


def test_each_row_keeps_one_number_through_all_shuffles(spark):
    urls = ["http://a.example.net/en/x", "http://a.example.net/x", "http://example.org/", None]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)] * 5, "page_id long, url string")
    judged = url_rules.judge(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    # a number given after a shuffle changes when a task runs again
    assert "monotonically_increasing_id" not in judged._jdf.queryExecution().optimizedPlan().toString()
    found = sorted((r["page_id"], r["rule"], r["verdict"]) for r in judged.collect())
    assert found == [x for x in [(0, "example.net/en/", "allow"), (1, "net/", "block"), (2, None, "allow"), (3, None, "allow")] for _ in range(5)]
