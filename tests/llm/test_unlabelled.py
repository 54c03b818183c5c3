"""The corpus pipeline without language labels."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_stay_where_no_document_has_a_label(documents):
    docs = documents(["Some text", "текст", None, "", "12 !?"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(docs.sparkSession, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
