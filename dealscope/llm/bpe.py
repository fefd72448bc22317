"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

A word always splits into the same token ids, so the corpus' most frequent words are
encoded once and compiled into a minimal acyclic transducer: an automaton over UTF-8
bytes in which words share prefixes and suffixes, and whose edges add up to a word's
number, under which its token ids are stored.  The arrays are files that every task
maps into memory.  Any other word is merged exactly, so the lexicon changes the speed
and never the result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from dealscope.llm.words import ALPHANUMERIC, split_words, text_slices
from dealscope.session import materialize, ship_package

LEXICON_WORDS = 131_072
SLICE_IDS = 1_000_000

# Words outside the lexicon whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000

# Words of more bytes are merged from a heap.
LONG_WORD = 200


class WordBpe:
    """A tokenizer file of the kind that lower-cases text, drops white space and marks word ends."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        split, as_bytes = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or as_bytes["add_prefix_space"]:
            raise ValueError("only tokenizer files with NFC, white-space and lower-case normalisation are supported")
        self.pattern = split["pattern"]["Regex"]
        self.vocabulary = spec["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.byte_letters = _byte_letters()
        self.unknown = _unknown_characters()

    def words(self, text: str) -> list[str]:
        """The words and special tokens that a text is encoded by, in order."""
        if not any(token in text for token in self.special):
            return self._plain_words(text)
        found = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            found += [part] if part in self.special else self._plain_words(part)
        return found

    def _plain_words(self, text: str) -> list[str]:
        """The words of a text without special tokens.  Python and the tokenizers library
        may know different versions of Unicode, so the library itself splits the texts with
        characters that Python does not know.  Each distinct character is looked up once."""
        if text.isascii() or not re.search(self.unknown, "".join(set(text))):
            return regex.compile(self.pattern).findall(_normal(text))
        steps = normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
        split = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        return [word for word, _ in split.pre_tokenize_str(steps.normalize_str(text))]

    def merge(self, word: str) -> list[int]:
        """Token ids of one word: the pair merged earliest in training is joined first."""
        if word in self.special:
            return [self.special[word]]
        parts = [self.byte_letters[byte] for byte in word.encode()]
        parts[-1] += self.word_end
        if len(parts) > LONG_WORD:
            return self._ids(self._merge_long(parts))
        never, rank = len(self.ranks), self.ranks.get
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), never)
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), never)
        return self._ids(parts)

    def _ids(self, parts: list[str]) -> list[int]:
        return [self.vocabulary[part] for part in parts]

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same merges from a heap, so that time grows with n log n of the word's length."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(self.ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            other = after[at]
            if not parts[at] or other == end or self.ranks.get((parts[at], parts[other])) != rank:
                continue  # one of the two has been merged since
            parts[at], parts[other] = parts[at] + parts[other], ""
            after[at] = after[other]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (pair := (parts[left], parts[after[left]])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left))
        return [part for part in parts if part]

    def token_texts(self) -> pa.Array:
        """Text of every token id, as decoding shows it."""
        texts = dict(map(reversed, (self.vocabulary | self.special).items()))
        return pa.array([texts.get(i, "") for i in range(max(texts) + 1)])


def _normal(text: str) -> str:
    """NFC and lower case, letter by letter: a final sigma is not treated specially."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _unknown_characters() -> str:
    """A character class of all code points that have no character in Python's tables."""
    known = [unicodedata.category(chr(i)) != "Cn" for i in range(0x110000)]
    edges = np.flatnonzero(np.diff([True, *known, True])).tolist()
    return "[" + "".join(f"\\U{first:08x}-\\U{after - 1:08x}" for first, after in zip(edges[::2], edges[1::2])) + "]"


def _byte_letters() -> list[str]:
    """Printable letter for each byte: Latin-1's visible characters stand for themselves,
    the other bytes, in order, for the characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class Lexicon:
    """Word -> token ids, as a minimal acyclic transducer in numpy arrays.

    ``edges`` holds state * 256 + byte, sorted; ``targets`` the next state and ``skips``
    how many words the lexicon has before those behind the edge, so the skips along a
    word add up to its number.  Word n's ids are ``ids[offsets[n]:offsets[n + 1]]``.
    """

    ARRAYS = ("edges", "targets", "skips", "final", "offsets", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.edges, self.targets, self.skips, self.final, self.offsets, self.ids = (arrays[name] for name in self.ARRAYS)

    @classmethod
    def build(cls, words: dict[bytes, list[int]]) -> Lexicon:
        ordered = sorted(words)
        states = _minimal_automaton(ordered)
        edges, targets, skips = [], [], []
        counts = [0] * len(states)
        for state, (final, moves) in enumerate(states):  # targets come before their sources
            seen = int(final)
            for byte, target in moves:
                edges.append(state * 256 + byte)
                targets.append(target)
                skips.append(seen)
                seen += counts[target]
            counts[state] = seen
        return cls(
            edges=np.array(edges, np.int64),
            targets=np.array(targets, np.int64),
            skips=np.array(skips, np.int64),
            final=np.array([final for final, _ in states], bool),
            offsets=np.cumsum([0, *(len(words[word]) for word in ordered)]),
            ids=np.array([token for word in ordered for token in words[word]], np.int32),
        )

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for those the lexicon lacks; all words step together."""
        lengths = np.array([len(word) for word in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(words), len(self.final) - 1)
        number = np.zeros(len(words), np.int64)
        active, at = np.arange(len(words)), 0
        while len(active) and len(self.edges):
            ended = lengths[active] == at
            active = active[~ended]
            key = state[active] * 256 + text[begins[active] + at]
            place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[place] == key
            state[active[~known]] = -1
            active, place = active[known], place[known]
            number[active] += self.skips[place]
            state[active] = self.targets[place]
            at += 1
        return np.where((state >= 0) & self.final[state], number, -1)

    def share(self, spark) -> list[str]:
        """Send the arrays to every machine as files; returns their names."""
        folder, names = tempfile.mkdtemp(prefix="dealscope-lexicon-"), []
        for array in self.ARRAYS:
            names.append(f"{array}-{uuid.uuid4().hex}.npy")
            np.save(os.path.join(folder, names[-1]), getattr(self, array))
            spark.sparkContext.addFile(os.path.join(folder, names[-1]))
        return names

    @classmethod
    def open(cls, names: list[str]) -> Lexicon:
        """The shared arrays, mapped into memory."""
        return cls(**{array: np.load(SparkFiles.get(name), mmap_mode="r") for array, name in zip(cls.ARRAYS, names)})


def _minimal_automaton(ordered: list[bytes]) -> list[tuple[bool, tuple]]:
    """States (final, moves) of the smallest automaton for sorted words; the last is the start.

    Only the path of the latest word is open.  When the next word leaves it, the states
    behind the fork are finished, and a finished state equal to an earlier one is that one.
    """
    states: dict[tuple[bool, tuple], int] = {}
    path = [[False, []]]
    word = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, moves = path.pop()
            path[-1][1].append((word[len(path) - 1], states.setdefault((final, tuple(moves)), len(states))))

    for following in ordered:
        shared = len(os.path.commonprefix([word, following]))
        close(shared)
        word = following
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
    close(0)
    return [*states, (path[0][0], tuple(path[0][1]))]


def frequent_words(docs: DataFrame, text_column: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, ``limit`` at most, counted over the whole corpus.

    A summary of how many words have which frequency gives the least frequency to ask for,
    so the driver receives these words only.
    """
    rows = docs.select(F.col(text_column).alias("text")).where("text is not null")
    counts = rows.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts.where("n > 1").withColumn("level", F.floor(8 * F.log2("n"))))
    least, total = 0, 0
    for level, words in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += words
        if total > limit:
            least = level + 1
            break
    return [row.word for row in counts.where(F.col("level") >= least).select("word").collect()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            words = split_words(texts, ALPHANUMERIC)
            _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            text = words.data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
            found = pa.array([text[a:b].lower() for a, b in spans], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([found, pa.array(counts)], ["word", "n"])


def encode(docs: DataFrame, tokenizer_file: str, text_column: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with the column ``token_ids`` (array of int) in place of the text.

    Equals the tokenizers library's encoding without added special tokens; the strings of
    special tokens in a text become those tokens.  A null text or one without words has
    no tokens.  ``docs`` must not have a column ``token_ids`` of its own: it is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        model = WordBpe(file.read())
    words = [word for word in frequent_words(docs, text_column, lexicon_words) if model.words(word) == [word]]
    names = Lexicon.build({word.encode(): model.merge(word) for word in words}).share(spark)
    shared = spark.sparkContext.broadcast(model)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, "token_ids")]
    rows = docs.select(*others, F.col(text_column).alias("token_ids"))
    schema = docs.select(*others, F.array(F.lit(0)).alias("token_ids")).schema
    return rows.mapInArrow(lambda batches: _encode(batches, shared.value, Lexicon.open(names)), schema)


def _encode(batches: Iterator[pa.RecordBatch], model: WordBpe, lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    merged: dict[str, list[int]] = {}
    for batch in batches:
        for at, texts in text_slices(batch.column("token_ids")):
            if len(merged) > REMEMBERED_WORDS:
                merged.clear()
            part = batch.slice(at, len(texts))
            column = part.schema.get_field_index("token_ids")
            yield part.set_column(column, "token_ids", encode_texts(texts.to_pylist(), model, lexicon, merged))


def encode_texts(texts: list[str], model: WordBpe, lexicon: Lexicon, merged: dict[str, list[int]]) -> pa.Array:
    """Token ids of each text.  Every distinct word is looked up once; those outside the
    lexicon are merged and added to ``merged``, unless they are there already."""
    words, ends = [], [0]
    for text in texts:
        words += model.words(text)
        ends.append(len(words))
    distinct = {word: i for i, word in enumerate(dict.fromkeys(words))}
    places = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
    number = lexicon.numbers([word.encode() for word in distinct])
    unseen = [word for word, n in zip(distinct, number.tolist()) if n < 0]
    for word in unseen:
        if word not in merged:
            merged[word] = model.merge(word)
    found = [merged[word] for word in unseen]
    ids = np.concatenate([lexicon.ids, np.fromiter(chain.from_iterable(found), np.int32)])
    begin, length = lexicon.offsets[number], np.diff(lexicon.offsets, append=0)[number]
    length[number < 0] = [len(tokens) for tokens in found]
    begin[number < 0] = len(ids) - np.cumsum(length[number < 0][::-1])[::-1]
    sizes = length[places]
    offsets = np.append(0, np.cumsum(sizes))
    chosen = np.arange(offsets[-1]) + np.repeat(begin[places] - offsets[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(offsets[ends].astype(np.int32)), pa.array(ids[chosen]))


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with a column ``decoded``: the texts of ``token_ids`` joined by spaces,
    special tokens included.  No tokens give an empty text, null ids as well."""
    ship_package(tokens.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        texts = tokens.sparkSession.sparkContext.broadcast(WordBpe(file.read()).token_texts())
    rows = tokens.withColumn("decoded", F.lit("").cast("string"))
    return rows.mapInArrow(lambda batches: _decode(batches, texts.value), rows.schema)


def _decode(batches: Iterator[pa.RecordBatch], texts: pa.Array) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch.column("token_ids")), 0).to_numpy()
        total, at = np.append(0, np.cumsum(sizes, dtype=np.int64)), 0
        while at < len(batch):
            until = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_IDS, side="right")) - 1)
            part = batch.slice(at, until - at)
            offsets = pa.array((total[at : until + 1] - total[at]).astype(np.int32))
            words = pa.ListArray.from_arrays(offsets, texts.take(pc.list_flatten(part.column("token_ids"))))
            yield part.set_column(part.schema.get_field_index("decoded"), "decoded", pc.binary_join(words, " "))
            at = until
