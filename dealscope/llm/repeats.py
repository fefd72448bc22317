"""Passages that several documents share: found by hashed word windows and removed.

Every window of ``window`` consecutive words has a Rabin-Karp hash, and Spark counts
in which documents it starts.  To shuffle few windows, the count has two steps.  Each
window is first stood for by the smallest hash among the shorter windows inside it (its
anchor); equal windows have equal anchors, so a window whose anchor occurs in one
document only cannot repeat.  Neighbouring windows mostly share an anchor, which makes
one small row of about fifteen windows.  Only windows with a shared anchor are then
counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.spread import join_totals
from dealscope.llm.words import covered, ragged, split_words, text_slices, window_hashes, without_words
from dealscope.session import materialize, ship_package


_ROW = ["id", "digest"]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Remove from each text the passages that also start in a document with a smaller id.

    A word goes if any window over it equals a window that starts in a document with a
    smaller id; windows are compared as given, not after removals.  Words are runs of
    characters other than ASCII white space.  Returns every row and column of ``docs``
    with the text shortened, plus ``n_words`` (before) and ``n_removed``, which replace
    columns of these names.  Null texts come back empty with no words; texts of fewer
    than ``window`` words and rows without id keep their words.  Rows that repeat an id
    each lose their own passages, whether their texts are equal or not, and never count as
    each other's copies.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (id_column, text_column, "n_words", "n_removed")]
    # One select serves every join below, so Spark shuffles the texts once and reuses that.
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("digest"),  # tells the texts of one id apart
        F.struct(F.lit(True).alias("_row"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("others"),
    )
    starts = _repeated_starts(rows, window)
    schema = T.StructType([*rows.drop("digest").schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cut = rows.join(starts, _ROW, "left").mapInArrow(lambda batches: _cut(batches, window), schema)
    found = {id_column: F.col("id"), text_column: F.col("text")} | {c: F.col(f"others.c{i}") for i, c in enumerate(others)}
    return cut.select(*[found[c].alias(c) for c in docs.columns if c in found], "n_words", "n_removed")


def _repeated_starts(rows: DataFrame, window: int) -> DataFrame:
    """Per text of an id, the word positions at which a window of an earlier document starts."""
    id_type = rows.schema["id"].dataType.simpleString()
    known = rows.select(*_ROW, "text").where(F.col("id").isNotNull())
    anchors = known.mapInArrow(lambda batches: _anchors(batches, window), f"id {id_type}, digest long, anchor long, first int, last int")
    shared = materialize(_in_several(anchors, "anchor").select("anchor"))
    ranges = materialize(
        join_totals(anchors, shared, "anchor").groupBy(*_ROW).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )
    windows = rows.join(ranges, _ROW, "left").mapInArrow(
        lambda batches: _windows(batches, window), f"id {id_type}, digest long, window long, start int"
    )
    repeats = join_totals(windows, _in_several(windows, "window"), "window").where("id > least_id")
    return repeats.groupBy(*_ROW).agg(F.collect_list("start").alias("starts"))


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that several ids have, with the smallest id."""
    return (
        rows.groupBy(key)
        .agg(F.min("id").alias("least_id"), F.max("id").alias("largest_id"))
        .where("least_id < largest_id")
        .drop("largest_id")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    size, least = 1, values
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with their anchor, as positions within the text."""
    length = max(1, window * 2 // 5)
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            windows = words.full_windows(window)
            if not len(windows):
                continue
            anchor = _sliding_minimum(window_hashes(words.hashes, length), window - length + 1)[windows]
            text = words.text_of(windows)
            heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
            tails = np.append(heads[1:], len(windows)) - 1
            owner = text[heads]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name).take(pa.array(owner + at)) for name in _ROW),
                    pa.array(anchor[heads].view(np.int64)),
                    pa.array((windows[heads] - words.bounds[owner]).astype(np.int32)),
                    pa.array((windows[tails] - words.bounds[owner]).astype(np.int32)),
                ],
                [*_ROW, "anchor", "first", "last"],
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hash of each window inside a text's ranges; texts without ranges give nothing."""
    for batch in batches:
        chosen = batch.filter(batch.column("ranges").is_valid())
        for at, texts in text_slices(chosen.column("text")):
            words = split_words(texts)
            owner, ranges = ragged(chosen.column("ranges").slice(at, len(texts)))
            first, last = (ranges.field(i).to_numpy() for i in (0, 1))
            windows = np.flatnonzero(covered(len(words.hashes), words.bounds[owner] + first, last - first + 1))
            text = words.text_of(windows)
            yield pa.RecordBatch.from_arrays(
                [
                    *(chosen.column(name).take(pa.array(text + at)) for name in _ROW),
                    pa.array(window_hashes(words.hashes, window)[windows].view(np.int64)),
                    pa.array((windows - words.bounds[text]).astype(np.int32)),
                ],
                [*_ROW, "window", "start"],
            )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words under the windows at ``starts``."""
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            part = batch.slice(at, len(texts))
            words = split_words(texts)
            owner, starts = ragged(part.column("starts"))
            gone = covered(len(words.hashes), words.bounds[owner] + starts.to_numpy(), window)
            removed = np.append(0, np.cumsum(gone))[words.bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    without_words(words, gone),
                    part.column("others"),
                    pa.array(np.diff(words.bounds)),
                    pa.array(np.diff(removed)),
                ],
                ["id", "text", "others", "n_words", "n_removed"],
            )
