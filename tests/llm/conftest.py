import pytest

DOCUMENT = "doc_id long, text string, n_words string"  # n_words clashes with a column that operators make


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (id, text) pairs."""

    def build(*rows):
        rows = [row if isinstance(row, tuple) else (k, row) for k, row in enumerate(rows)]
        return spark.createDataFrame([(*row, "x") for row in rows], DOCUMENT)

    return build
