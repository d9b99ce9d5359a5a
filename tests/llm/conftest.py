"""Documents with everything that can be odd about them; all texts are made up for the tests."""

import random

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars int, "
          "score double, key string, words string, hits string, found string, line string")


def rows(*texts, first=0):
    """Rows of SCHEMA whose further columns clash with names that the operators might use."""
    return [(first + at, text, None, "host", None, 0.0, "k", "w", "h", "f", "l") for at, text in enumerate(texts)]


@pytest.fixture(scope="session")
def words():
    pick = random.Random(4)
    return ["".join(pick.choice("abdeilmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(300)]


@pytest.fixture(scope="session")
def odd_rows(words):
    pick = random.Random(5)
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 400))) for _ in range(40)]
    texts += [None, "", " \n\t ", "Só três", texts[0], texts[1] + " and", "long " * 60_000, "á İstanbul x it's 12,5!"]
    found = rows(*texts)
    return found + [found[3], (None, "no id", None, None, None, 0.0, "k", "w", "h", "f", "l"),
                    (None, None, None, None, None, 0.0, "k", "w", "h", "f", "l")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
