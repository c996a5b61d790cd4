import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string, place int, size string, shard string, _part int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, repeated rows, and columns named like our own."""
    texts = [None, "", "   \n", "one two", "1 2 3 !!", "word " * 60_000, "the same text in every copy of this row", "日本語 текст שלום", "a\x00b"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", i, "r", "x", i, "big", "y", 1) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (None, None, None, None, None, None, None, None, None, None, None), (None, texts[6], "en", "s1", 1, "r", "x", 1, "big", "y", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
