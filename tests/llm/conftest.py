import pytest


@pytest.fixture
def documents(spark):
    """A function from texts (or (id, text) pairs) to a documents table with extra columns."""

    def table(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "x", i) for i, t in rows], "doc_id long, text string, score string, id long"
        )

    return table
