"""Collocations compared with counts over plain word lists."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dealscope.llm import phrases


def plain_collocations(rows, max_words=3, least=10, top=2000):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, max_words + 1):
                found.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        total = sum(a for phrase, a in found.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
        scored = []
        for phrase, a in candidates.items():
            if any(len(o) > len(phrase) and 100 * b >= 50 * a and inside(phrase, o) for o, b in candidates.items()):
                continue
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def made_up_texts():
    """Invented word salad with tabs, odd bytes, sentence ends and repeated passages."""
    draw = random.Random(11)
    vocabulary = ["The", "river", "new", "york", "city", "é", "\x00", "Ünit", "x", "stone", " "]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", " \t ", ". ", "\n", ","]) for _ in range(n))
    shared = text(150)
    made = [(draw.choice(["en", "de", None]), draw.choice([text(draw.randrange(120)), shared, text(20) + shared])) for _ in range(150)]
    return [*made, ("en", None), ("fr", ""), ("fr", " \t "), ("fr", "..!"), ("en", text(30_000)), (None, "solo")]


@pytest.mark.parametrize(("max_words", "period", "bits"), [(3, 24, 1 << 27), (4, 2, 64)])
def test_equals_plain_counts(spark, made_up_texts, max_words, period, bits):
    """Also with very short chunks, longer phrases and a full table of frequent phrases."""
    docs = spark.createDataFrame([(lang, text, 1, "z") for lang, text in made_up_texts], "lang string, text string, n int, phrase string")
    found = phrases.find_collocations(docs.repartition(3), max_words=max_words, top=60, chunk_period=period, filter_bits=bits)
    expected = plain_collocations(made_up_texts, max_words, top=60)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 60


def test_counts_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 3_000_000_007, 2), ("en", "a", 4_000_000_009, 1), ("en", "b", 5_000_000_021, 1)], "lang string, phrase string, a long, length int")
    row = phrases._scored(counts.where("length = 2"), counts).first()
    assert row.score == 1_000_000 * 3_000_000_007**2 // (4_000_000_009 * 5_000_000_021)


def test_no_rows(no_docs):
    assert phrases.find_collocations(no_docs).collect() == []
