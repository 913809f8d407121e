"""Small made-up corpora for the corpus jobs, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, hash string, row string"


def prose(seed: int, words: int = 60) -> str:
    """Invented words, so that texts share none by chance."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("bdfgklmnprst") + chance.choice("aeiou") for _ in range(chance.randint(1, 4))) for _ in range(words))


def corpus(spark, texts, lang="en", source="a"):
    """Rows numbered from 0, with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, x, lang, source, "x", "y", "z") for i, x in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    long = prose(1, 30_000)
    return [None, "", " \n\t", "a", prose(2), prose(2), long, long, "é" * 70, "?!", prose(3) + "\0x  y \n z", "@" * 50 + "1." * 99]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    docs = corpus(spark, odd_texts)
    nulls = spark.createDataFrame([(None,) * 7, (4, prose(2), None, None, None, None, None)], SCHEMA)
    return docs.unionAll(nulls)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
