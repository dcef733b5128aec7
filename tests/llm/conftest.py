import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Builds a table of documents from ``(doc_id, text)`` pairs."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], DOCUMENTS)
    return build
