"""Fingerprints compared with the similarity they estimate."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from dealscope.llm.fingerprints import SAMPLES, compare_with_edits, fingerprints, likeness

from .conftest import prose


def bag(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "") or [""])


def jaccard(left: str | None, right: str | None) -> float:
    a, b = bag(left), bag(right)
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_generalised_jaccard_similarity(spark):
    """Pairs of invented texts at several similarities: few distinct words with unlike counts."""
    pairs = [(i, f"w{i} " * (1 + i % 7) + f"x{i} y{i} y{i}", f"w{i} " * (1 + i % 3) + f"x{i} z{i}") for i in range(700)]
    rows = spark.createDataFrame(pairs, "i int, a string, b string")
    left, right = (fingerprints(rows, ["i"], side).withColumnRenamed("fingerprint", side) for side in "ab")
    near = {row.i: row.near for row in left.join(right, "i").select("i", likeness("a", "b").alias("near")).collect()}
    for shape in range(21):
        same = [i for i in range(700) if i % 21 == shape]
        expected = jaccard(pairs[shape][1], pairs[shape][2])
        error = (expected * (1 - expected) / (len(same) * SAMPLES)) ** 0.5
        assert abs(sum(near[i] for i in same) / len(same) - expected) < 4.5 * error


@pytest.mark.parametrize("groups", [1, 4, 1000])
def test_edited_texts_and_neighbours(spark, groups):
    """Also with nulls, empty texts, repeated rows and ids, and missing ids."""
    texts = {i: prose(i % 9, 10 + i % 50) for i in range(60)} | {60: None, 61: "", 62: "😀é " * 30, 63: prose(3, 30_000)}
    rows = [*texts.items(), (7, "again"), (7, "again"), (None, "no id"), (None, None), (2**40, " \t ")]
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), groups=groups).collect()
    ordered = sorted((i if i is not None else -1, text or "") for i, text in rows)
    expected = Counter()
    for at, (i, text) in enumerate(ordered):
        following, quarter = ordered[(at + 1) % len(ordered)][1], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        expected[i, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((row.doc_id if row.doc_id is not None else -1, row.n_chars, row.edited_sha256) for row in found) == expected
    prints = {row.doc_id: row for row in found if row.doc_id not in (7, None)}
    assert len({row.fingerprint for row in found}) == len({frozenset(bag(text).items()) for _, text in rows})
    assert all(abs(prints[i].near_next - jaccard(texts[i], texts[i + 1])) < 0.3 for i in range(8, 62))
    assert prints[60].fingerprint == prints[61].fingerprint and prints[60].near_edited == prints[60].near_next == 1


def test_no_rows_and_one_row(spark, no_docs):
    assert compare_with_edits(no_docs).collect() == []
    (row,) = compare_with_edits(no_docs.sparkSession.createDataFrame([(5, "a b c d")], "doc_id long, text string")).collect()
    assert (row.near_next, row.n_chars) == (1, 7)
