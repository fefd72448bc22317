"""Token counts of a document's parts, from one encoding of the whole document.

Tokens depend on their neighbours, so parts encoded one by one would not add up to the
document.  Here the whole document is encoded once, and each token's place in the text
decides which part it counts for.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import ship_package

# Contractions, then letters, digits or other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space too long for the splitter's own matching.
LONG_SPACE = re.compile(r"(?<![{0}])[{0}]{{100000,}}".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))

RULES = ("majority", "start")


def read_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(tokenizer_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def count_part_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", parts_column: str = "parts", rule: str = "majority") -> DataFrame:
    """One row per part of each document: id, ``part`` (position from 0), ``name`` and ``n_tokens``.

    ``parts_column`` is an array of structs (name, text) whose texts, put together in
    order, are the document.  A token that crosses from one part into another counts for
    the part that holds most of its bytes, the earlier one on a tie; with the rule
    ``start`` it counts for the part that holds its first byte.  Each token counts once, so
    a document's parts add up to its length.  Documents without parts have no rows; null
    and empty parts have no tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_file))
    part = F.transform(parts_column, lambda p: F.struct(p["name"].cast("string").alias("name"), F.coalesce(p["text"], F.lit("")).alias("text")))
    rows = docs.select(F.col(id_column).alias("id"), part.alias("parts")).where(F.size("parts") > 0)
    counts = rows.mapInArrow(lambda batches: _count(batches, ranks.value, rule), f"id {kind}, part int, name string, n_tokens long")
    return counts.withColumnRenamed("id", id_column)


def _count(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], rule: str) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding("parts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    for batch in batches:
        parts = batch.column("parts")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        names, texts = parts.values.field("name"), parts.values.field("text").cast(pa.large_string())
        places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = memoryview(texts.buffers()[2] or b"")
        counts = np.zeros(len(texts), np.int64)
        for first, end in zip(bounds[:-1], bounds[1:]):
            edges = places[first : end + 1]
            tokens = encode(encoding, str(data[edges[0] : edges[-1]], "utf-8"))
            counts[first:end] = tokens_by_part(lengths[tokens], edges - edges[0], rule)
        owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
        place = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        inside = slice(bounds[0], bounds[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner)), pa.array(place.astype(np.int32)), names[inside], pa.array(counts[inside])],
            ["id", "part", "name", "n_tokens"],
        )


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text.  A very long run of white space is merged on its own: all of it is
    one piece for ``SPLIT_PATTERN``, but for the last character before other text."""
    tokens, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens.append(encoding.encode_to_numpy(text[done : run.start()], disallowed_special=()))
        tokens.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        done = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[done:], disallowed_special=())])


def tokens_by_part(lengths: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """Tokens counted for each part, from the tokens' byte lengths and the parts' edges."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    part = np.searchsorted(edges, starts, side="right") - 1
    if rule == "majority":
        last = np.searchsorted(edges, ends, side="left") - 1
        for token in np.flatnonzero(part < last):
            touched = edges[part[token] : last[token] + 2]
            part[token] += np.diff(touched.clip(starts[token], ends[token])).argmax()
    return np.bincount(part, minlength=len(edges) - 1)
