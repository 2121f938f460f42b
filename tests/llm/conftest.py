import pytest
from pyspark.sql import Row

# made-up texts; the keys and passwords in them are invented
LONG = " ".join(f"word{i % 97} the of and" for i in range(400))
TEXTS = [
    (1, LONG, "en", "a"), (2, LONG, "en", "a"), (3, LONG + " more", "fr", "b"), (4, None, "en", None), (5, "", None, "a"),
    (6, " \n\t ", "xx", "b"), (7, "one two", "de", "c"), (7, "one two", "de", "c"), (None, "password = hunter2secret", "en", "a"),
    (None, None, None, None), (8, "É é ß 😀 " * 60, "es", "a"), (9, "x" * 50_000, "en", "a"),
    (10, "Licensed under the Apache License, Version 2.0\n" + LONG, "en", "c"),
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, key string, component double"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, repeats, blank and long texts, and extra columns named like working columns."""
    rows = [(i, t, lang, s, None if t is None else len(t), True, "k", 1.5) for i, t, lang, s in TEXTS]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([Row(doc_id=i, quality=1, toxic=int(i % 2)) for i in range(1, 9)])
