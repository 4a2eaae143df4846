import pytest

SCHEMA = "doc_id bigint, text string, score string, hits int, part string, key double, start string, known int"


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows: null and repeated ids, null, empty, blank, repeated and very long texts, and columns named like results."""
    texts = [(1, "the cat sat on the mat and looked at the dog"), (2, None), (3, ""), (4, " \n\t"), (5, "one"), (5, "one"), (None, "two words"), (6, "!!! ??? ..."), (7, "Straße 日本語 😀 été"), (8, "long words " * 20_000)]
    return spark.createDataFrame([(i, t, "x", 1, "y", 0.5, "z", None) for i, t in texts], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
