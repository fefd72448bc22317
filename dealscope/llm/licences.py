"""Licence notices in texts, by the Dice coefficient over word pairs.

A notice may stand anywhere: within a line of prose, over several paragraphs or in a comment
block.  So for every place where a passage may end, the start with the highest coefficient is
sought, whatever lines and sentences it crosses.  Few texts have enough of a template's word
pairs, and in those few places have them dense enough; only these are searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.licence_texts import LICENCE_TEXTS
from dealscope.llm.words import ALPHANUMERIC, Words, split_words, text_slices, window_hashes
from dealscope.session import ship_package

_COLUMNS = ["licence", "dice", "first_word", "n_words"]
_FILTER_BITS = np.uint64((1 << 20) - 1)


@dataclass
class Templates:
    """The licence texts' word pairs: sorted hashes of all of them, how often each text has
    each (a column per text), and the numbers of the pairs that a passage must have."""

    names: list[str]
    sizes: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    needed: list[np.ndarray]


def find_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    texts: dict[str, list[str]] = LICENCE_TEXTS,
    least_dice: float = 0.8,
) -> DataFrame:
    """One row per passage that matches a licence: id, ``licence``, ``dice``, ``first_word``
    and ``n_words`` (position and length of the passage in words).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased; word
    pairs count as often as they occur.  Words in braces in ``texts`` name the licence or its
    version, and a passage without them does not match.  Passages do not overlap: the one
    with the highest product of coefficient and shared pairs is taken first, on a tie that of
    the first licence in ``texts``.  Null texts and texts of one word have no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    templates = compile_templates(texts)
    found = rows.mapInArrow(
        lambda batches: _find(batches, templates, least_dice), f"id {kind}, licence string, dice double, first_word long, n_words long"
    )
    return found.withColumnRenamed("id", id_column)


def compile_templates(texts: dict[str, list[str]]) -> Templates:
    named = [(name, text) for name, versions in texts.items() for text in versions]
    pairs = [_pair_hashes(text) for _, text in named]
    hashes = np.unique(np.concatenate(pairs))
    counts = np.stack([np.bincount(np.searchsorted(hashes, own), minlength=len(hashes)) for own in pairs], axis=1)
    needed = [[_pair_hashes(part) for part in re.findall(r"\{(.*?)\}", text, re.DOTALL)] for _, text in named]
    numbers = [np.searchsorted(hashes, np.unique(np.concatenate([hashes[:0], *parts]))) for parts in needed]
    return Templates([name for name, _ in named], np.array([len(own) for own in pairs]), hashes, counts.astype(np.int16), numbers)


def _pair_hashes(text: str) -> np.ndarray:
    return window_hashes(split_words(pa.array([text], pa.large_string()), ALPHANUMERIC).hashes, 2)


def _find(batches: Iterator[pa.RecordBatch], templates: Templates, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            words = split_words(texts, ALPHANUMERIC)
            rows = list(licensed_passages(words, templates, least))
            first = np.array([row[2] for row in rows], np.int64)
            text = words.text_of(first)
            columns = [batch.column("id").take(pa.array(text + at)), *map(pa.array, _by_column(rows, first - words.bounds[text]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", *_COLUMNS])


def _by_column(rows: list[tuple], places: np.ndarray) -> list:
    names, dice = np.array([row[0] for row in rows], object), np.array([row[1] for row in rows], float)
    return [pa.array(names, pa.string()), dice, places, np.array([row[3] for row in rows], np.int64)]


def licensed_passages(words: Words, templates: Templates, least: float) -> Iterator[tuple[str, float, int, int]]:
    """Licence, coefficient, first word and length of every matching passage."""
    at, pair = _known_pairs(words, templates.hashes)
    if not len(at):
        return
    text = words.text_of(at)
    heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    for own, shared in zip(np.split(np.arange(len(at)), heads[1:]), _shared_pairs(text, pair, templates)):
        # 2 * common >= least * (size + other) and common <= size give this bound.
        likely = np.flatnonzero(shared >= least / (2 - least) * templates.sizes)
        found = [
            (-common * dice, template, first, end, dice)
            for template in likely.tolist()
            if np.isin(templates.needed[template], pair[own]).all()
            for common, dice, first, end in _matches(at[own], pair[own], templates, template, least)
        ]
        taken = np.zeros(at[own[-1]] + 2 - at[own[0]], bool)
        for _, template, first, end, dice in sorted(found):
            place = slice(first - at[own[0]], end - at[own[0]])
            if not taken[place].any():
                taken[place] = True
                yield templates.names[template], dice, first, end - first


def _known_pairs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of every word pair within a text that some template has."""
    pairs = window_hashes(words.hashes, 2)
    possible = np.zeros(int(_FILTER_BITS) + 1, bool)
    possible[hashes & _FILTER_BITS] = True
    maybe = possible[pairs & _FILTER_BITS]
    across = words.bounds[1:-1] - 1
    maybe[across[(across >= 0) & (across < len(pairs))]] = False
    at = np.flatnonzero(maybe)
    number = np.minimum(np.searchsorted(hashes, pairs[at]), len(hashes) - 1)
    known = hashes[number] == pairs[at]
    return at[known], number[known]


def _shared_pairs(text: np.ndarray, pair: np.ndarray, templates: Templates) -> np.ndarray:
    """How many pairs each text with known pairs shares with each template, in text order."""
    keys, counts = np.unique(text * len(templates.hashes) + pair, return_counts=True)
    owner, number = np.divmod(keys, len(templates.hashes))
    heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    counts = np.minimum(counts, 32_767).astype(np.int16)
    return np.add.reduceat(np.minimum(counts[:, None], templates.counts[number]), heads, axis=0, dtype=np.int64)


def _matches(at: np.ndarray, pair: np.ndarray, templates: Templates, template: int, least: float) -> Iterator[tuple[int, float, int, int]]:
    """For each end of a passage that matches the template, the start with the highest
    coefficient: shared pairs, coefficient, first word and end word."""
    size, needed, counts = int(templates.sizes[template]), templates.needed[template], templates.counts[:, template].astype(np.int64)
    at, pair = at[counts[pair] > 0], pair[counts[pair] > 0]
    # A match has 2 * common - least * length >= least * size; no sum around other pairs gets there.
    rank = 2 * np.arange(len(at)) - least * at
    best_end = np.maximum.accumulate((rank + 2 - least)[::-1])[::-1]
    dense = best_end - np.minimum.accumulate(rank) >= least * size - 1e-6
    at, pair = at[dense], pair[dense]
    # A pair counts from starts behind the occurrence with which the template's number is used up.
    order = np.argsort(pair, kind="stable")
    back = np.arange(len(pair)) - counts[pair[order]]
    used_up = np.full(len(pair), -1)
    used_up[order] = np.where((back >= 0) & (pair[order][back] == pair[order]), order[back], -1)
    earliest = np.searchsorted(at, at - size * (2 - least) / least)
    common = np.zeros(len(at), np.int64)
    for i, (low, used) in enumerate(zip(earliest.tolist(), used_up.tolist())):
        common[max(low, used + 1) : i + 1] += 1
        dice = 2 * common[low : i + 1] / (at[i] + 1 - at[low : i + 1] + size)
        start = low + int(dice.argmax())
        if dice[start - low] >= least and (not len(needed) or np.isin(needed, pair[start : i + 1]).all()):
            yield int(common[start]), float(dice[start - low]), int(at[start]), int(at[i]) + 2
