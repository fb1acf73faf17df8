"""Small invented documents with the odd cases that every operator must stand."""

from __future__ import annotations

import pytest

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a table of documents from ``{doc_id: text}`` or a list of pairs."""

    def make(texts, extra: str | None = None):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, None, "web", len(t) if t is not None else None) for i, t in pairs]
        df = spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3)
        if extra:
            from pyspark.sql import functions as F
            for name in extra.split(","):
                df = df.withColumn(name, F.lit("kept"))
        return df

    return make
