"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has a bit for each bit position set in over half the hashes of the text's
word shingles.  To find all pairs of fingerprints within a few bits without comparing
all pairs, each fingerprint is looked up in several tables, each under another fixed set
of its bits.  The bit sets are built so that any few positions are all left out of at
least one set: every pair within the distance agrees in some table, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components
from dealscope.llm.spread import join_totals
from dealscope.llm.words import text_slices
from dealscope.session import materialize, ship_package

BITS = 64
SEED = 42
BLOCK = 65_536

# A bucket of more distinct fingerprints is linked through common neighbours instead.
PAIRED_BUCKET = 256


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Fingerprint and group of every document: ``id_column``, ``fingerprint`` (a signed
    64-bit integer) and ``component_id``, the smallest id reachable over links between
    fingerprints at most ``max_distance`` (0 to 2) bits apart, its own id included.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A
    text of fewer words than ``shingle`` is one shingle; a null text or one without words
    has fingerprint 0, which links like any other.  Rows that repeat an id give a row
    each.  A row without id belongs to its group but never names it.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = materialize(rows.mapInArrow(lambda batches: _fingerprints(batches, shingle), f"id {id_type}, fingerprint long"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    roots = connected_components(linked_fingerprints(distinct, max_distance), "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = materialize(join_totals(rooted, named, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def cover_masks(max_distance: int) -> list[int]:
    """Bit sets such that any ``max_distance`` positions are all missing from at least one.

    Position i gets a non-zero vector of max_distance + 1 bits.  For each non-zero vector
    v there is a set, of the positions whose vector has an odd overlap with v.  Any
    max_distance vectors leave some v that overlaps each of them evenly.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    return [
        sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors
    ]


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints within the distance.

    Buckets of up to ``PAIRED_BUCKET`` fingerprints are compared pair by pair.  Larger
    ones, where that would take the square of their size, are linked exactly through the
    values one bit away from their members.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = [mask - 2**BITS if mask >> (BITS - 1) else mask for mask in cover_masks(max_distance)]
    tables = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    entries = distinct.select("fingerprint", F.explode(tables).alias("bucket"))
    sizes = materialize(entries.groupBy("bucket").count().where("count > 1"))
    shared = materialize(join_totals(entries, sizes, "bucket"))
    small = shared.where(F.col("count") <= PAIRED_BUCKET)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        small.select("bucket", F.col("fingerprint").alias("a"))
        .join(small.select("bucket", F.col("fingerprint").alias("b")), "bucket")
        .where((F.col("a") < F.col("b")) & (apart <= max_distance))
        .select("a", "b")
    )
    crowded = shared.where(F.col("count") > PAIRED_BUCKET).select("fingerprint").distinct()
    return pairs.union(_neighbour_links(crowded, max_distance))


def _neighbour_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links over the 65 values within one bit of each fingerprint.

    Two fingerprints within two bits share such a value, and all that share one are within
    two bits of each other, so linking them to the smallest loses no connection.  For a
    distance of one bit, the value must itself be one of the fingerprints.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(v - 2**BITS if v >> (BITS - 1) else v) for v in (1 << i for i in range(BITS))])
    near = prints.select("fingerprint", F.explode(flips).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    if max_distance == 1:
        hubs = prints.select(F.col("fingerprint").alias("value"), F.col("fingerprint").alias("hub"))
    else:
        hubs = near.groupBy("value").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return join_totals(near, hubs, "value").where("fingerprint != hub").select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [
            fingerprint(text.as_buffer().to_pybytes(), shingle)
            for _, texts in text_slices(batch.column("text"))
            for text in texts
        ]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: bits set in over half the shingles' XXH64 values."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])
