"""Benchmark passages compared with a search over all windows."""

from __future__ import annotations

import re

import pytest

from dealscope.llm import benchmarks
from tests.llm.conftest import prose


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture
def items(spark, texts):
    rows = [(1, texts[1][:300]), (2, "moss. THE"), (3, None), (4, "... !"), (None, prose(4, 30)), (5, prose(99, 40)), (1, texts[1][:300])]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [16_000_000, 100])
def test_matches_search_over_all_windows(docs, texts, items, monkeypatch, block_bytes):
    """With the benchmark as one block and as many."""
    monkeypatch.setattr(benchmarks, "BLOCK_BYTES", block_bytes)
    windows: dict[tuple, set] = {}
    for item, text in items.collect():
        words = words_of(text)
        length = min(10, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + length]), set()).add(item)
    for row in benchmarks.find_benchmark_passages(docs, items).collect():
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for length in {len(window) for window in windows}:
            for at in range(len(words) - length + 1):
                if (owners := windows.get(tuple(words[at : at + length]))) is not None:
                    hit |= set(range(at, at + length))
                    found |= owners
        assert row.n_words == len(words)
        assert {i for first, last in row.spans for i in range(first, last + 1)} == hit
        assert sorted(row["items"]) == sorted(str(item) for item in found if item is not None)


def test_removal_leaves_no_passage_and_no_other_change(docs, texts, items):
    found = benchmarks.find_benchmark_passages(docs, items)
    cleaned = benchmarks.remove_benchmark_passages(docs, found)
    assert cleaned.columns == docs.columns
    clean = {row.doc_id for row in found.collect() if not row.spans}
    rows = {row.doc_id: row.text for row in cleaned.collect()}
    assert {i: rows[i] for i in clean} == {i: texts[i] for i in clean}
    assert len(words_of(rows[1])) < len(words_of(texts[1]))


@pytest.mark.parametrize("block_bytes", [16_000_000, 100])
def test_rows_that_share_an_id_or_have_none(spark, texts, items, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmarks, "BLOCK_BYTES", block_bytes)
    rows = [(1, texts[1]), (1, "one two"), (1, texts[1]), (None, texts[2]), (None, texts[1]), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmarks.find_benchmark_passages(docs, items)
    assert sorted(row.n_words for row in found.collect()) == sorted(len(words_of(text)) for _, text in rows)
    cleaned = benchmarks.remove_benchmark_passages(docs, found).collect()
    assert len(cleaned) == len(rows) and [row.text for row in cleaned].count(None) == 2
    again = benchmarks.find_benchmark_passages(spark.createDataFrame(cleaned, docs.schema), items)
    assert all(not row.spans for row in again.collect())


def test_no_rows(docs, no_docs, items):
    assert benchmarks.find_benchmark_passages(no_docs, items).collect() == []
    assert all(not row.spans for row in benchmarks.find_benchmark_passages(docs, items.limit(0)).collect())
