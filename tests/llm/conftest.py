"""Small made-up documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow north ocean prairie quarry ridge summit tundra".split()
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, blank, repeated and very long texts, and a column that clashes with outputs."""
    long = prose(1, 20_000)
    rows = [
        (1, long, "en", "a", "x"), (2, long + " end", "en", "a", None), (3, None, None, None, None), (4, "", "de", "b", "y"),
        (5, " \t\n ", "de", "b", "y"), (6, "one two", "en", "b", "y"), (7, "One  TWO", "en", "b", "y"), (None, "one two", "en", "b", "y"),
        (8, prose(2, 60), "fr", "c", "z"), (8, prose(2, 60), "fr", "c", "z"), (9, prose(3, 60), "fr", "c", "z"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
