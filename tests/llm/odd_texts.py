import pytest

# Every text, credential and person in these tests is made up.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "İ ß ﬁ 🎉 日本語", "z" * 5000, "x y " * 3000, "\x00\x01", "line\n\n\nline"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, one repeated row, one row without a key, and columns named like results."""
    rows = [(i, t, None if i % 3 else "s", "extra") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "one", "s", None)], "doc_id bigint, text string, source string, spans string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
