"""Encoding and decoding compared with the tokenizers library."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
import regex
from tokenizers import Tokenizer

from dealscope.llm import bpe


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_equal_the_library(docs, texts, file):
    library = Tokenizer.from_file(file)
    encoded = bpe.encode(docs, file, lexicon_words=8)
    assert "token_ids" in encoded.columns and "n_words" in encoded.columns
    for row in bpe.decode(encoded, file).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_odd_strings_equal_the_library(file):
    """Made-up mixtures of scripts, marks, controls and the strings of special tokens."""
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as text:
        model = bpe.WordBpe(text.read())
    lexicon = bpe.Lexicon.build({word.encode(): model.merge(word) for word in ("a", "the", "there", "here", "é")})
    pieces = ["a", "The", "re", "'s", "'LL", "É", "é", "ΟΔΟΣ ", "İ", "ß", "1", "²", " ", "\n", "\x1c", "\x85", "​"]
    pieces += ["中", "😀", "<|endoftext|>", "<|", "|>", "_", "\x00", "﻿", "가", "x" * 250]
    draw = random.Random(5)
    strings = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(3_000)]
    got = bpe.encode_texts(strings, model, lexicon, {}).to_pylist()
    assert got == [library.encode(text, add_special_tokens=False).ids for text in strings]


def test_every_code_point_is_split_as_in_the_library(file):
    """Each alone and between letters; those unknown to Python apart from the others."""
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as text:
        model = bpe.WordBpe(text.read())
    unknown = re.compile(model.unknown)
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    for group in ([c for c in characters if unknown.match(c)], [c for c in characters if not unknown.match(c)]):
        for at in range(0, len(group), 500):
            text = " ".join(f"{c} a{c}b" for c in group[at : at + 500])
            words = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
            letters = ["".join(model.byte_letters[byte] for byte in word.encode()) for word in model.words(text)]
            assert letters == [word for word, _ in words], hex(ord(group[at]))


def test_looking_for_unknown_characters_takes_little_of_the_time(file):
    with open(file, encoding="utf-8") as text:
        model = bpe.WordBpe(text.read())
    prose = "Ein süßer Brei kocht über, 3 Töpfe sind schon voll. " * 4_000

    def seconds(split) -> float:
        took = []
        for _ in range(5):
            began = time.process_time()
            split()
            took.append(time.process_time() - began)
        return min(took)

    plain = seconds(lambda: regex.compile(model.pattern).findall(bpe._normal(prose)))
    assert seconds(lambda: model.words(prose)) < 2.5 * plain


def test_lexicon_numbers_words_in_order_and_shares_suffixes():
    words = sorted([b"walking", b"talking", b"walk", b"talk", b"a", "ü".encode()])
    lexicon = bpe.Lexicon.build({word: [i] for i, word in enumerate(words)})
    assert lexicon.numbers([*words, b"", b"wal", b"walkings", b"b"]).tolist() == [0, 1, 2, 3, 4, 5, -1, -1, -1, -1]
    # The start, after ü's first byte, and after t or w, then a, l, k, i, n and g.
    assert len(lexicon.final) == 9


def test_no_rows(no_docs, file):
    assert bpe.decode(bpe.encode(no_docs, file), file).collect() == []
