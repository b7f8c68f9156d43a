import pytest
from pyspark.sql import types as T

DOCUMENT = (T.StructType().add("doc_id", T.LongType()).add("text", T.StringType()).add("lang", T.StringType())
            .add("source", T.StringType()).add("n_chars", T.LongType()).add("score", T.StringType()))


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (id, text) or (id, text, lang, source), with a further column named like a result."""
    def make(rows):
        full = [(i, t, *(rest or ("en", f"s{i}")), len(t or ""), "x") for i, t, *rest in rows]
        return spark.createDataFrame(full, DOCUMENT)
    return make
