"""Small corpora that the tests build."""

import pytest
from corpora import ODD_TEXTS


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from ``(doc_id, text)`` rows, with columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "made-up", 0, 7, True) for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars int, copies int, kept boolean")

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Odd texts, a null id and a row that comes twice."""
    return make_docs([*enumerate(ODD_TEXTS), (None, "no id"), (5, "One  two"), (5, "another text with id five")])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
