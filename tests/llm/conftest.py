import pytest

# Texts and labels in this folder are made up for the tests.


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in each column, blanks, ties, repeats, a very long text and clashing names."""
    rows = [(0, None, "en", "a", 1), (1, "", None, None, 2), (2, " \n\t ", "en", "a", 3),
            (3, "the same words again and again", "en", "b", 4),
            (4, "the same words again and again", "en", None, 5),
            (5, "long " * 30_000, None, "b", 6), (6, "x", "de", "c", 7), (7, "ÄÖ 日本 😀 \x01.", "de", "c", 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")
