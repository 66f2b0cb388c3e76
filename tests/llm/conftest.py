import pytest

#: Made-up rows for the tests: nulls, empty, blank and repeated texts, a repeated id, and a column whose name clashes.
ODD = [
    (1, "alpha beta gamma delta", "en", "a", 9),
    (2, None, "en", None, 9),
    (3, "", None, "a", 9),
    (4, " \t\n ", "de", "b", 9),
    (5, "alpha beta gamma delta", "en", "b", 9),
    (5, "alpha beta gamma delta", "en", "b", 9),
    (6, "é ü x\x0by\x1cz 🎉", "fr", "é", 9),
    (7, "word " * 3000, "en", None, 9),
    (8, "x" * 5000, None, "a", 9),
]
SCHEMA = "doc_id long, text string, lang string, source string, size int"


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
