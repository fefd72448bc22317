"""Quality counts, licence notices and token counts, compared with plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from dealscope.llm import licences, quality, token_counts
from dealscope.llm.licence_texts import LICENCE_TEXTS


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs, repeated = Counter(zip(words, words[1:], words[2:])), set()
    for at in range(len(words) - 2):
        if runs[tuple(words[at : at + 3])] > 1:
            repeated |= {at, at + 1, at + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(docs, texts, no_docs):
    rows = {row.doc_id: row for row in quality.assess(docs).collect()}
    for i, text in texts.items():
        row, want = rows[i], plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or want[4] > 0.5 * want[0])
        assert not (row.kept and row.base_failed)
    assert quality.assess(no_docs).collect() == []


def test_jensen_shannon_distance(spark):
    rows = spark.createDataFrame([([1, 1], [2, 2]), ([3, 0], [0, 5]), ([0, 0], [1, 1])], "p array<long>, q array<long>")
    got = [round(row[0], 6) for row in rows.select(quality.jensen_shannon("p", "q")).collect()]
    assert got == [0, 1, 0]


def test_unusual_text_is_dropped_and_usual_kept(spark, texts):
    usual = [(i, f"{i} " + " ".join(f"word{(i * j) % 97} the" for j in range(1, 100)), "en") for i in range(1, 60)]
    odd = [(99, " ".join(f"@~{j}{j}" for j in range(200)), "en")]
    rows = quality.assess(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string"), most_repeated=1.0)
    assert {row.doc_id for row in rows.collect() if not row.kept} == {99}


def test_licences_in_lines_paragraphs_and_whole_texts(spark, no_docs):
    mit = re.sub(" +", " ", LICENCE_TEXTS["MIT"][2])
    rows = [
        (1, f"Some prose here.\nReleased under the mit license\nmore prose"),
        (2, f"Title\n\n{mit}\n\nAfter it comes other text."),
        (3, mit.replace("free of charge", "at no cost")),
        (4, "A text about a licence that says nothing of the kind, version 2.0."),
        (5, None),
        (6, "word"),
        (7, ""),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.licence) for row in found} == {(1, "MIT"), (2, "MIT"), (3, "MIT")}
    assert [(row.first_word, row.n_words, row.dice) for row in found if row.doc_id == 1] == [(3, 5, 1.0)]
    assert licences.find_licences(no_docs).collect() == []


def test_licences_across_paragraphs_and_within_lines(spark):
    """The surrounding sentences are made up."""
    mit = re.sub("(?m)^ +", "", LICENCE_TEXTS["MIT"][2]).replace("conditions:\n", "conditions:\n\n").replace("Software.\nTHE", "Software.\n\nTHE")
    assert mit.count("\n\n") == 2
    comment = "\n".join(f" * {line}".rstrip() for line in mit.split("\n"))
    around = "Lanterns hung over the quiet river, and moss grew on the stones of the gate.\n\n" * 40
    rows = [
        (1, around + mit + "\n\n" + around),
        (2, f"/*\n{comment}\n */\nint main() {{}}\n" + around),
        (3, "The map of the river, which is released under the MIT License, shows every gate and every stone."),
        (4, "It was once licensed under the Apache License, Version 1.1, and later under another one."),
        (5, "Released under the MIT License. " * 3),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.licence, row.dice) for row in found) == [(i, "MIT", 1.0) for i in (1, 2, 3, 5, 5, 5)]
    assert {row.doc_id: row.first_word for row in found if row.doc_id in (1, 3)} == {1: 15 * 40, 3: 7}


def test_every_licence_text_is_told_from_the_others(spark):
    known = [(name, text) for name, versions in LICENCE_TEXTS.items() for text in versions]
    known += [
        ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
        ("MPL-2.0", "This file is available under the Mozilla Public License 2.0, as is the rest."),
        (None, "Licensed under the GNU General Public License."),
        (None, "Licensed under the Apache License, Version 1.1."),
        (None, "Licensed under the terms that were agreed."),
    ]
    rows = [(i, "Lanterns and moss. " + re.sub("[{}]", "", text) + " Quiet river.") for i, (_, text) in enumerate(known)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.licence) for row in found) == [(i, name) for i, (name, _) in enumerate(known) if name]


@pytest.mark.parametrize("rule", ["majority", "start"])
def test_part_tokens_add_up_to_the_document(docs, texts, no_docs, rule):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("whole", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=token_counts.read_ranks(file), special_tokens={})
    halves = F.array(*[F.struct(F.lit(name).alias("name"), part.alias("text")) for name, part in (
        ("head", F.substring("text", 1, 17)), ("none", F.lit(None).cast("string")), ("tail", F.expr("substring(text, 18)")),
    )])
    rows = token_counts.count_part_tokens(docs.withColumn("parts", halves), file, rule=rule).collect()
    totals = Counter()
    for row in rows:
        totals[row.doc_id] += row.n_tokens
        assert row.name != "none" or row.n_tokens == 0
    assert len(rows) == 3 * len(texts)
    assert totals == {i: len(library.encode_ordinary(text or "")) for i, text in texts.items()}
    assert token_counts.count_part_tokens(no_docs.withColumn("parts", halves), file).collect() == []


def test_long_runs_of_spaces_are_encoded_as_one_piece():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("whole", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=token_counts.read_ranks(file), special_tokens={})
    for space, after in ((" ", "b c"), ("\n", "b"), (" \u3000", ""), ("\t", "\x1cb")):
        text = "a" + space * 100_001 + after
        assert token_counts.encode(encoding, text).tolist() == encoding.encode_ordinary(text)
    assert encoding.decode(token_counts.encode(encoding, "a" + " " * 1_000_000 + "b")) == "a" + " " * 1_000_000 + "b"


def test_tokens_over_many_parts_count_once_each():
    rng = token_counts.np.random.default_rng(5)
    for _ in range(50):
        lengths = rng.integers(1, 9, 40)
        cuts = rng.integers(0, lengths.sum() + 1, 60)
        edges = token_counts.np.sort([0, *cuts, lengths.sum()])
        want, start = [0] * (len(edges) - 1), 0
        for length in lengths:
            inside = [min(b, start + length) - max(a, start) for a, b in zip(edges, edges[1:])]
            want[inside.index(max(inside))] += 1
            start += length
        assert token_counts.tokens_by_part(lengths, edges, "majority").tolist() == want


def test_full_gnu_licences_are_told_apart(spark):
    texts = {name: LICENCE_TEXTS[name][-1] for name in ("GPL-3.0", "AGPL-3.0", "LGPL-2.1")}
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {row.doc_id: row.licence for row in licences.find_licences(rows).collect()} == {name: name for name in texts}


def test_crossing_tokens_follow_the_rule():
    lengths, edges = token_counts.np.array([4, 4, 2]), token_counts.np.array([0, 5, 5, 10])
    assert token_counts.tokens_by_part(lengths, edges, "start").tolist() == [2, 0, 1]
    assert token_counts.tokens_by_part(lengths, edges, "majority").tolist() == [1, 0, 2]
