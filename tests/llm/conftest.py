import pytest

#: Made up: texts that a corpus may hold and that are easy to trip over.
ODD_TEXTS = [None, "", " \n\t ", "a", "ß", "\0", "😀 é İ", "word " * 3000, "x" * 50_000, "one\n\n\ntwo", "one\n\n\ntwo"]


@pytest.fixture
def odd_documents(spark):
    """Documents with odd texts, repeated rows, nulls in other columns and columns that operators use inside."""
    rows = [(k, text, None if k % 2 else "en", None if k % 3 else "s", k, "mine") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, size long, id string")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
