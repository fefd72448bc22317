"""Phrase collocations: word sequences far more frequent than their parts suggest.

Texts are cut into chunks by prefix-free parsing: a chunk ends wherever a few consecutive
words have a hash of a certain form, so equal passages are cut alike wherever they occur.
Neighbouring chunks share those few words.  The distinct chunks, each with its frequency,
are a dictionary of the corpus, and phrases are counted inside the dictionary, weighted by
frequency: a passage that occurs a thousand times is read once.  Every chunk owns the
phrases that start before the words it shares with the next one, so none counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.words import covered, split_words, text_slices, window_hashes
from dealscope.session import materialize, ship_package

_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Byte classes for ``split_words``; NUL is a word character there.
_WORDS = np.where(_PIECE_ENDS | np.isin(np.arange(256), list(b" \t")), 0, _LOWER).astype(np.uint8)
_SPACED = np.where(np.arange(256) == 0x20, 0, np.arange(256)).astype(np.uint8)
_WORDS[0] = _SPACED[0] = 0xFF


def find_collocations(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    max_words: int = 3,
    least: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
    chunk_period: int = 24,
    filter_bits: int = 1 << 27,
) -> DataFrame:
    """The ``top`` collocations of every language, best first.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and these
    into words at spaces and tabs.  Candidates are the phrases of 2 to ``max_words`` words
    that occur at least ``least`` times in a language (``a``).  Cut in two, a phrase scores
    1,000,000 a² / (l r), rounded down, with ``l`` and ``r`` the counts of its parts; its
    lowest-scoring cut counts, the earliest of equals.  A candidate is dropped if a longer
    one contains it and has at least ``absorbed_percent`` of its occurrences.  ``n`` is the
    number of words of the language.  Equal scores are ranked by ``a``, then by phrase.

    Null texts have no words; rows without a language form the language ``und``.  Repeated
    rows count each time.  Other columns are ignored.

    The last two settings change speed only: one in ``chunk_period`` word sequences ends a
    chunk, and a table of ``filter_bits`` bits, sent to every task, tells which phrases are
    frequent; phrases that a full table passes wrongly are counted and dropped.
    """
    ship_package(docs.sparkSession)
    overlap = max_words - 1
    rows = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    chunks = rows.mapInArrow(lambda batches: _chunks(batches, overlap, chunk_period), "lang string, chunk string, owned int")
    dictionary = materialize(chunks.groupBy("lang", "chunk", "owned").agg(F.count("*").alias("n")))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("owned") * F.col("n")).alias("n"))
    levels, known = [], None
    for length in range(1, max_words + 1):
        found = dictionary.mapInArrow(
            lambda batches, length=length, known=known: _phrases(batches, length, known), "lang string, phrase string, n long"
        )
        frequent = found.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        levels.append(materialize(frequent.withColumn("length", F.lit(length))))
        if length < max_words:
            known = _frequent_table(levels[-1], length, filter_bits // 64)
    counts = reduce(DataFrame.unionAll, levels)
    candidates = counts.where("length > 1")
    kept = candidates.join(_absorbed(candidates, absorbed_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _scored(kept, counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _part(first: Column, count: Column) -> Column:
    """``count`` words of a phrase from word ``first`` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def _absorbed(candidates: DataFrame, percent: int) -> DataFrame:
    """Phrases inside longer candidates that have at least ``percent`` of their occurrences."""
    inner = F.expr(
        "flatten(transform(sequence(2, greatest(length - 1, 2)), k -> transform(sequence(1, length - k + 1), i -> struct(i, k))))"
    )
    parts = candidates.where("length > 2").withColumn("at", F.explode(inner))
    longest = parts.select("lang", _part(F.col("at.i"), F.col("at.k")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return candidates.join(longest, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * percent).select("lang", "phrase")


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with the counts of their parts and the score of their weakest cut."""
    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", "length", cut)
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("k")), "right": _part(F.col("k") + 1, F.col("length") - F.col("k"))})
    side = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    both = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    exact = lambda column: F.col(column).cast("decimal(38,0)")
    scores = both.withColumns({"above": exact("a") * exact("a") * 1_000_000, "below": exact("l") * exact("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return scores.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _frequent_table(frequent: DataFrame, length: int, slots: int):
    """A bit for the hash of every frequent phrase, as a broadcast table of fixed size."""
    marks = frequent.select("phrase").mapInArrow(lambda batches: _marks(batches, length, slots), "slot int, bit long")
    found = marks.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(slots, np.int64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(table)


def _places(hashes: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and bit number of each hash in the table of frequent phrases."""
    return ((hashes >> np.uint64(6)) % np.uint64(slots)).astype(np.int32), (hashes & np.uint64(63)).astype(np.int64)


def _marks(batches: Iterator[pa.RecordBatch], length: int, slots: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch.column("phrase")):
            words = split_words(texts, _SPACED)
            slot, bit = _places(window_hashes(words.hashes, length)[words.bounds[:-1]], slots)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.left_shift(np.int64(1), bit))], ["slot", "bit"])


def _chunks(batches: Iterator[pa.RecordBatch], overlap: int, period: int) -> Iterator[pa.RecordBatch]:
    """Chunks of the texts, with the number of words at which a phrase they own can start."""
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            words = split_words(pc.replace_substring_regex(texts, "[ \t]+", " "), _WORDS)
            count = len(words.hashes)
            if not count:
                continue
            ends_before = np.append(0, np.cumsum(_PIECE_ENDS[words.data]))
            opens = np.append(True, ends_before[words.starts[1:]] > ends_before[words.ends[:-1]])
            opens[words.bounds[:-1][words.bounds[:-1] < count]] = True
            pieces = np.append(np.flatnonzero(opens), count)
            piece_end = np.repeat(pieces[1:], np.diff(pieces))
            triggers = np.flatnonzero(window_hashes(words.hashes, overlap) % np.uint64(period) == 0)
            opens[triggers[triggers + overlap <= piece_end[triggers]]] = True
            first = np.flatnonzero(opens)
            owned = np.diff(np.append(first, count))
            last = np.minimum(first + owned + overlap, piece_end[first])
            data = _LOWER[words.data].tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[last - 1].tolist())
            chunks = pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string())
            languages = batch.column("lang").take(pa.array(words.text_of(first) + at))
            yield pa.RecordBatch.from_arrays([languages, chunks, pa.array(owned.astype(np.int32))], ["lang", "chunk", "owned"])


def _phrases(batches: Iterator[pa.RecordBatch], length: int, known) -> Iterator[pa.RecordBatch]:
    """Phrases of ``length`` words that chunks own; only those whose parts of one word less
    are in the table ``known``, if given."""
    for batch in batches:
        for at, texts in text_slices(batch.column("chunk")):
            words = split_words(texts, _SPACED)
            owned = batch.column("owned").slice(at, len(texts)).to_numpy()
            begins = covered(len(words.hashes), words.bounds[:-1], owned)
            first = np.intersect1d(np.flatnonzero(begins), words.full_windows(length), assume_unique=True)
            if known is not None:
                slot, bit = _places(window_hashes(words.hashes, length - 1), len(known.value))
                frequent = (known.value[slot] >> bit & 1).astype(bool)
                first = first[frequent[first] & frequent[first + 1]]
            data = words.data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first + length - 1].tolist())
            phrases = pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string())
            owner = pa.array(words.text_of(first) + at)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(owner), phrases, batch.column("n").take(owner)], ["lang", "phrase", "n"])
