"""Repeated passages compared with a search over all windows."""

from __future__ import annotations

import re

import pytest

from dealscope.llm.repeats import remove_repeats


def kept_words(texts: dict, window: int) -> dict[int, list[str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < i:
                gone |= set(range(at, at + window))
        kept[i] = [word for at, word in enumerate(own) if at not in gone]
    return kept


@pytest.mark.parametrize("window", [50, 3, 1])
def test_matches_search_over_all_windows(docs, texts, window):
    rows = remove_repeats(docs, window=window).collect()
    want = kept_words(texts, window)
    assert {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", row.text) for row in rows} == want
    lengths = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts.items()}
    assert {row.doc_id: row.n_words for row in rows} == lengths
    assert all(row.n_removed == row.n_words - len(want[row.doc_id]) for row in rows)
    assert {(row.spans, row.id) for row in rows} == {("y", "z")}


def test_repeated_rows_and_rows_without_id(spark, docs, texts):
    copies = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 3").selectExpr("null", *docs.columns[1:]))
    rows = remove_repeats(copies).collect()
    assert sorted(row.n_removed for row in rows if row.doc_id == 1) == [0, 0]
    assert [row.n_removed for row in rows if row.doc_id is None] == [0]


def test_texts_that_share_an_id_keep_their_own_positions(spark, texts):
    rows = [(1, texts[1]), (2, texts[2]), (2, "short"), (2, texts[1]), (3, texts[13])]
    kept = {(row.doc_id, row.n_words, row.n_removed) for row in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    length = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    shared = length(texts[1])
    assert {(2, 1, 0), (2, shared, shared), (1, shared, 0), (3, length(texts[13]), 0)} < kept and len(kept) == 5


def test_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []
