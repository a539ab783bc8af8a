import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text[, source, lang]) rows."""

    def build(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
