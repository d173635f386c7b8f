import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row long, key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from texts (ids from 0) or from (id, text) pairs, with columns whose names operators use inside."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, None, 0, "x") for i, t in rows], SCHEMA)

    return make
