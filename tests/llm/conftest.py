"""Small made-up collections shared by the operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, blanks, repeats and a long text."""
    rng = random.Random(5)
    long = " ".join(words(rng, 30_000))
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "one", None, "b", 3),
            (5, "ünï 中文 \U0001F600 text here", "xx", None, 9), (5, "ünï 中文 \U0001F600 text here", "xx", None, 9),
            (None, "a row without an id", "en", "a", 19), (6, long, "en", "a", len(long)), (7, "1 2 3 !!!", "en", "b", 9)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
