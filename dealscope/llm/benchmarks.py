"""Benchmark passages in training texts: found by hashed word windows, checked, removed.

The benchmark's word windows are hashed into a set that every task gets.  Each training
text is hashed window by window; a window whose hash is in the set is compared word for
word before it counts.  A benchmark of any size works: it is cut into blocks of bounded
size, and the texts are scanned once for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.spread import spare_name
from dealscope.llm.words import ALPHANUMERIC, Words, covered, ragged, split_words, text_slices, window_hashes, without_words
from dealscope.session import ship_package

BLOCK_BYTES = 16_000_000

_SPANS = "array<struct<first:int,last:int>>"


@dataclass
class WindowSet:
    """Benchmark windows of one length: sorted hashes, a coarse filter over their low bits,
    and the items of each window's words."""

    hashes: np.ndarray
    filter: np.ndarray
    items: dict[bytes, list[str]]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """For every row of ``docs``: its id, ``text_hash``, ``n_words``, ``spans`` (first and last
    word of each passage that benchmark windows cover) and ``items`` (ids of those windows'
    items, as strings).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.  An
    item's windows are its runs of ``window`` words; an item of fewer words is one window,
    and one without words has none.  A null text has no words.  Rows that repeat
    an id, and rows without one, each get their own row.  Items without id still count as
    passages but are not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, n_words long, spans {_SPANS}, items array<string>"
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).where(F.col(item_text_column).isNotNull())
    size = items.agg(F.sum(F.octet_length(item_text_column))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    scans = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64(item_text_column), F.lit(blocks)) == block)
        sets = spark.sparkContext.broadcast(window_sets(chosen.collect(), window))
        scan = rows.mapInArrow(lambda batches, sets=sets: _scan(batches, sets.value), schema)
        scans = scan if scans is None else scans.unionAll(scan)
    if blocks > 1:
        merged = scans.groupBy("id", "text_hash").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.count("*").alias("scanned"),  # once per block and equal row
        )
        copies = F.explode(F.sequence(F.lit(1), F.expr(f"scanned div {blocks}"))).alias("copy")
        scans = merged.select("*", copies).drop("scanned", "copy")
    return scans.withColumnRenamed("id", id_column)


def remove_benchmark_passages(
    docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the words in ``spans`` of ``passages`` (from
    ``find_benchmark_passages``); texts without a passage come back unchanged."""
    spans, row, digest = (spare_name(docs, name) for name in ("spans", "row_id", "text_hash"))
    found = passages.where(F.size("spans") > 0).select(F.col(id_column).alias(row), F.col("text_hash").alias(digest), F.col("spans").alias(spans))
    same = F.col(id_column).eqNullSafe(F.col(row)) & (F.xxhash64(text_column) == F.col(digest))
    joined = docs.join(found.dropDuplicates([row, digest]), same, "left").drop(row, digest)
    return joined.mapInArrow(lambda batches: _cut(batches, text_column, spans), joined.schema).drop(spans)


def window_sets(items: list, window: int) -> dict[int, WindowSet]:
    """The windows of (item id, text) rows, by length."""
    found: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
    hashes = defaultdict(list)
    for item, text in items:
        words = split_words(pa.array([text], pa.large_string()), ALPHANUMERIC)
        length = min(window, len(words.hashes))
        if length:
            hashes[length].append(window_hashes(words.hashes, length))
            for at in range(len(words.hashes) - length + 1):
                owners = found[length][_words_at(words, at, length)]
                if item is not None and item not in owners:
                    owners.append(item)
    return {length: _window_set(np.unique(np.concatenate(hashes[length])), dict(windows)) for length, windows in found.items()}


def _window_set(hashes: np.ndarray, items: dict[bytes, list[str]]) -> WindowSet:
    coarse = np.zeros(1 << max(16, (16 * len(hashes)).bit_length()), bool)
    coarse[hashes & np.uint64(len(coarse) - 1)] = True
    return WindowSet(hashes, coarse, items)


def _words_at(words: Words, at: int, length: int) -> bytes:
    spans = zip(words.starts[at : at + length], words.ends[at : at + length])
    return b" ".join(words.data[a:b].tobytes() for a, b in spans).lower()


def _hits(words: Words, sets: dict[int, WindowSet]) -> Iterator[tuple[int, int, list[str]]]:
    """First word, length and items of every benchmark window in the texts."""
    for length, known in sets.items():
        hashes = window_hashes(words.hashes, length)
        at = np.flatnonzero(known.filter[hashes & np.uint64(len(known.filter) - 1)])
        place = np.minimum(np.searchsorted(known.hashes, hashes[at]), len(known.hashes) - 1)
        at = at[known.hashes[place] == hashes[at]]
        at = at[at + length <= words.bounds[words.text_of(at) + 1]]
        for first in at.tolist():
            items = known.items.get(_words_at(words, first, length))
            if items is not None:
                yield first, length, items


def _scan(batches: Iterator[pa.RecordBatch], sets: dict[int, WindowSet]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            words = split_words(texts, ALPHANUMERIC)
            hits = list(_hits(words, sets))
            starts = np.array([hit[0] for hit in hits], np.int64)
            items = defaultdict(dict)
            for text, (_, _, owners) in zip(words.text_of(starts).tolist(), hits):
                items[text].update(dict.fromkeys(owners))
            inside = covered(len(words.hashes), starts, np.array([hit[1] for hit in hits], np.int64))
            owner, first, last = _runs(words, inside)
            spans = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], fields=list(span))
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(at, len(texts)),
                    batch.column("text_hash").slice(at, len(texts)),
                    pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(offsets), spans),
                    pa.array([list(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                ],
                ["id", "text_hash", "n_words", "spans", "items"],
            )


def _runs(words: Words, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last word (within the text) of each run of flagged words."""
    flagged = np.flatnonzero(inside)
    text = words.text_of(flagged)
    new = np.append(True, (np.diff(flagged) > 1) | (np.diff(text) > 0))[: len(flagged)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(flagged))[: len(heads)] - 1
    base = words.bounds[text[heads]]
    return text[heads], flagged[heads] - base, flagged[tails] - base


def _cut(batches: Iterator[pa.RecordBatch], text_column: str, spans: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.schema.get_field_index(text_column)
        for at, texts in text_slices(batch.column(text_column)):
            part = batch.slice(at, len(texts))
            if part.column(spans).null_count < len(part):
                words = split_words(texts, ALPHANUMERIC)
                owner, ranges = ragged(part.column(spans))
                first, last = (ranges.field(i).to_numpy() for i in (0, 1))
                gone = covered(len(words.hashes), words.bounds[owner] + first, last - first + 1)
                shortened = pc.if_else(part.column(spans).is_valid(), without_words(words, gone), part.column(text_column))
                part = part.set_column(column, part.schema.field(column), shortened)
            yield part
