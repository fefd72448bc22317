"""Language models: held-out accuracy, probabilities that add up, rejection."""

from __future__ import annotations

import numpy as np
import pytest

from dealscope.llm import jobs, languages


def test_held_out_accuracy(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.fixture(scope="module")
def model(spark):
    """Two invented languages."""
    draw = np.random.RandomState(1)
    make = lambda letters: " ".join("".join(draw.choice(list(letters), draw.randint(1, 7))) for _ in range(80))
    rows = [(name, make(letters)) for name, letters in (("a", "aeioulmn"), ("b", "zxskrtäö")) for _ in range(60)]
    rows += [(None, "x"), ("a", None), ("a", "")]
    return languages.fit(spark.createDataFrame(rows, "lang string, text string"), "lang", "text")


@pytest.mark.parametrize("context", ["a", "lm", "zzz", "aeio", "qqq"])
def test_probabilities_of_continuations_add_up(model, context):
    """After any context, seen or not, the known characters share nearly all probability."""
    total = np.zeros(2)
    for following in " aeioulmnzxskrtäö":
        codes, bounds = languages.letters([context + following.strip()])
        at = -1 if following == " " else -2  # a text ends in a space
        total += np.exp(-languages.character_costs(codes, bounds, model)[at])
    assert ((total > 0.8) & (total < 1.001)).all(), total


def test_odd_texts(spark, model, docs, no_docs):
    found, score, rejected = languages.best_language(["LMN aeiou", "12 !", "", "漢字" * 500, "ä"], model)
    assert found == ["a", "und", "und", found[3], "b"]
    assert rejected.tolist() == [False, True, True, True, False]
    assert score[1] == score[2] == 0
    rows = {row.doc_id: row for row in languages.identify(docs, model).collect()}
    assert {i for i, row in rows.items() if row.language == "und"} == {5, 6, 7, 12}
    kept = languages.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 0
    assert languages.identify(no_docs, model).collect() == []
    empty = languages.fit(no_docs, "lang", "text")
    assert {row.language for row in languages.identify(docs, empty).collect()} == {"und"}


def invented(seed: int, letters: str, words: int) -> str:
    draw = np.random.RandomState(seed)
    return " ".join("".join(draw.choice(list(letters), draw.randint(1, 7))) for _ in range(words))


def test_every_language_has_a_sample(spark):
    """One long text or many copies of one do not keep a language out of the model."""
    rows = [(f"long{i}", invented(i, letters, 12_000)) for i, letters in enumerate(("aeioulmn", "zxskrtäö", "bcdfghjk", "pqvwyüßé"))]
    rows += [("copies", "ж и в о " * 400)] * 50 + [("copies", invented(9, "абвгдежз", 300))]
    model = languages.fit(spark.createDataFrame(rows, "lang string, text string"), "lang", "text", sample_chars=5_000)
    assert model.languages == ["copies", "long0", "long1", "long2", "long3"]
    assert languages.best_language([invented(10, "абвгдежз", 60)], model)[0] == ["copies"]


def test_one_odd_labelled_text_does_not_open_the_model_to_all(spark):
    rows = [("a", invented(i, "aeioulmn", 300)) for i in range(300)] + [("a", "漢字" * 20)] * 3
    model = languages.fit(spark.createDataFrame(rows, "lang string, text string"), "lang", "text")
    usual, unknown = ([invented(1_000 + i, letters, 15) for i in range(100)] for letters in ("aeioulmn", "zxskrtpq"))
    assert languages.best_language(usual, model)[2].mean() < 0.05
    assert languages.best_language(unknown, model)[2].all()
