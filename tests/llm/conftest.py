import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or longer rows."""
    def make(rows, partitions=3):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS).repartition(partitions)
    return make
