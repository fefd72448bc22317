"""Small documents, made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, spans string, id string"


def prose(seed: int, words: int) -> str:
    """Invented sentences: words from a small vocabulary, in lines."""
    draw = random.Random(seed)
    vocabulary = ["the", "of", "and", "river", "stone", "Lantern", "quiet", "über", "naïve", "42", "gate,", "#tag", "moss."]
    return "".join(draw.choice(vocabulary) + (" " if draw.random() < 0.9 else "\n") for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    shared = prose(1, 120)
    return {
        1: shared,
        2: prose(2, 80) + shared + prose(3, 30),
        3: shared,
        4: shared.replace("river", "brook", 1),
        5: None,
        6: "",
        7: " \t\n ",
        8: "One",
        9: "\x00 \x1f  \u0085 end",
        10: prose(4, 40_000),
        11: prose(1, 60) + "MOSS " + prose(5, 50),
        12: "# $ % " * 60,
        13: prose(6, 49),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, "x", "y", "z") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
