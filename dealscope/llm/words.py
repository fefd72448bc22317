"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Separators are ASCII bytes, and every byte of a multi-byte character is 0x80 or
more, so classifying bytes classifies characters exactly.  A text of n bytes needs
about 40 n bytes while it is split; ``text_slices`` keeps small texts together up to
a few MB, and a longer text is handled alone, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_RANDOM = np.random.RandomState(20240229)
_BYTE_CODES = _RANDOM.randint(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def _table(is_word, lower: bool) -> np.ndarray:
    """Byte -> byte as compared (A-Z lower-cased if asked), 0 for separators."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        low = byte + 32 if lower and 0x41 <= byte <= 0x5A else byte
        if is_word(low):
            table[byte] = low
    return table


# Runs of characters other than the ASCII white space characters, as written.
# NUL is a word character there; it is mapped to a byte that UTF-8 never uses.
SPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, lower=False)
SPACED[0] = 0xFF
# Runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
ALPHANUMERIC = _table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80, lower=True)


@dataclass
class Words:
    """Words of a slice of texts: ``hashes[i]`` is word i's 64-bit hash, which covers
    ``data[starts[i]:ends[i]]``; text t holds the words ``bounds[t]:bounds[t + 1]`` and
    the bytes ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The text that each word index belongs to."""
        return np.searchsorted(self.bounds, word, side="right") - 1

    def full_windows(self, k: int) -> np.ndarray:
        """Indexes of the words at which a window of ``k`` words of one text starts."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= k)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``limit`` bytes with their first index; nulls become ''."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = _offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def split_words(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Split a slice from ``text_slices`` into words of the byte class ``table``."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    mapped = table[data]
    inside = mapped != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, _hash_words(mapped[inside], ends - starts), np.searchsorted(starts, offsets))


def _hash_words(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word's bytes, finished with a bit mixer."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _BYTE_BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[letters] * powers[place], begins))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``k`` consecutive values (polynomial modulo 2^64).

    Windows of doubling length are combined: a window of 2m values is its first half
    times base^m plus its second half, so the cost grows with log2(k).
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, size = None, 0, hashes, 1
    while True:
        if k & size:
            part = power[done : done + n]
            total = part.copy() if total is None else total * np.uint64(pow(_WORD_BASE, size, 1 << 64)) + part
            done += size
        if done == k:
            return mix(total)
        power = power[:-size] * np.uint64(pow(_WORD_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def without_words(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the flagged words and the separators that follow them."""
    following = np.append(words.starts[1:], len(words.data))
    text_ends = np.repeat(words.offsets[1:], np.diff(words.bounds))
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[gone]] += 1
    edges[np.minimum(following, text_ends)[gone]] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    offsets = np.append(0, np.cumsum(kept))[words.offsets]
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data[kept]))
    return texts.cast(pa.string())


def covered(total: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Flags of the positions 0..total-1 inside any interval [start, start + length)."""
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + lengths, minlength=total + 1)
    return np.cumsum(edges[:total]) > 0


def ragged(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Owner index and value of every element of a list column (null lists hold none)."""
    return pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64), pc.list_flatten(lists)
