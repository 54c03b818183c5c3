"""Small document tables that the tests build."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def build(texts, ids=None, **extra):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, *(v for v in extra.values())) for i, t in zip(ids, texts)]
        columns = ", ".join(f"{name} string" for name in extra)
        return spark.createDataFrame(rows, "doc_id long, text string" + (", " + columns if columns else ""))

    return build
