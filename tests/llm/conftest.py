"""Small documents with everything that real tables hold: nulls, blanks, repeated rows, long texts, clashing names."""

import random

import pytest

from quayside.session import ship_package

WORDS = "the of and to in river stone light paper garden window quiet morning letter market season bridge copper".split()


def prose(seed: int, words: int) -> str:
    """Made-up text that no other seed repeats."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (str(draw.randrange(10 ** 6)) if draw.random() < 0.3 else "") for _ in range(words)) + "."


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Columns named like those that the operators use inside must pass through untouched."""
    texts = [None, "", " \t\n", "one", prose(1, 80), prose(1, 80), prose(2, 30_000), "é ñ 中文 👍  x", prose(3, 60).upper()]
    rows = [(number, text, "en", "s", 1, "a", "b", 2.0) for number, text in enumerate(texts)]
    rows += [rows[4], (None, prose(4, 70), None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, _id string, id double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
