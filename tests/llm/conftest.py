import pytest

ODD_TEXTS = [
    None, "", " ", "word", "two words", " \n\t ", "a  b\n\nc \n d", "ÀÉ ñ ß 日本 🙂", "x" * 5000,
    "it's 12 o'clock,\r\nthey'll say so　 ", "tab\there \x0bnul\0byte", "same text", "same text",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts with nulls, copies, odd white space and columns named like those of results."""
    rows = [(i if i != 3 else None, text, None, i, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, size int, n_tokens string")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
