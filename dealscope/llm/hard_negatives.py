"""Hard negatives: rows of another label that score nearly as high as a positive.

Every vector's angles to a few reference directions are stored.  By the triangle inequality
they bound the angle between any two vectors, and with their lengths the score.  Rows are
kept in the order of their angles, so neighbouring rows form windows with narrow bounds;
only the windows whose bounds reach into the scores an anchor still looks for are scored, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import materialize, ship_package

REFERENCES = 8

# Anchors sent to every task at once; more are searched for in several scans.
BLOCK = 20_000

# Rows of a window, and searches that are compared with it together.
WINDOW, TOGETHER = 2048, 512

# Longer vectors are left out: multiples of their scores might not fit in 64 bits.
LONGEST = 2.0**27

# Rounding errors of angles (an arc cosine near 0 loses half the digits) and of scores.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1.0

_ROW = "id long, label long, norm double, angles array<double>, vector array<int>"


@dataclass
class Searches:
    """Score ranges to search: row i looks for scores ``low[i]`` to ``high[i]`` with the
    anchor ``anchor[i]``, on behalf of ``key[i]``."""

    anchor: np.ndarray
    label: np.ndarray
    norm: np.ndarray
    angles: np.ndarray
    vector: np.ndarray
    key: np.ndarray
    low: np.ndarray
    high: np.ndarray


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    steps: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are rounded down to 1/``steps``; a score is the inner product in such steps.
    An anchor's positives are its best ``positives`` other rows of the same label, and a
    positive's negatives the best ``negatives`` rows of another label that score
    ``low_percent`` to ``high_percent`` of it.  Equal scores are ranked by id.

    Ids and labels are whole numbers.  Rows without id, label or vector, with a null or
    non-finite component, or longer than 2^27 steps take no part.  Of rows that repeat an
    id, the one with the smallest label and vector counts.  Shorter vectors are filled up
    with zeros.  ``is_anchor`` is a condition on ``rows``.
    """
    ship_package(rows.sparkSession)
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    values = F.transform(vector_column, lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("values")
    content = F.struct(F.col(label_column).cast("long").alias("label"), values, F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    valid = rows.where(finite & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    single = valid.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(content).alias("row")).select("id", "row.*")
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    usable = materialize(single.withColumn("norm", length).where(F.col("norm") < LONGEST))
    size = usable.agg(F.max(F.size("values"))).first()[0] or 0
    directions = usable.where("norm > 0").select("values").orderBy(F.xxhash64("values"), "values").limit(REFERENCES).collect()
    references = _matrix(pa.array([row["values"] for row in directions], pa.list_(pa.float64())), size)
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    measured = usable.mapInArrow(lambda batches: _measured(batches, references), f"{_ROW}, is_anchor boolean, nearest int")
    nearest = F.get("angles", "nearest")
    ordered = materialize(measured.repartitionByRange("label", "nearest", nearest, "id").sortWithinPartitions("label", "nearest", nearest, "id"))

    anchors = ordered.where("is_anchor")
    every = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    found = _search(anchors.withColumn("ranges", every), ordered, size, positives, same_label=True)
    pairs = materialize(found.select("anchor", F.col("id").alias("key"), F.col("score").alias("positive_score")))
    share = lambda percent: F.expr(f"(positive_score * {percent} - pmod(positive_score * {percent}, 100)) div 100")
    exact = F.expr(f"pmod(positive_score * {low_percent}, 100) = 0")
    bounds = F.struct("key", (share(low_percent) + F.when(exact, 0).otherwise(1)).alias("low"), share(high_percent).alias("high"))
    ranges = pairs.select(F.col("anchor").alias("id"), bounds.alias("range")).where("range.low <= range.high")
    ranges = ranges.groupBy("id").agg(F.collect_list("range").alias("ranges"))
    hard = _search(anchors.join(ranges, "id"), ordered, size, negatives, same_label=False)
    return hard.join(pairs, ["anchor", "key"]).select(
        F.col("anchor").alias("anchor_id"), F.col("key").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def _search(anchors: DataFrame, rows: DataFrame, size: int, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows for each of the anchors' ``ranges``, with their ``rank``."""
    context = rows.sparkSession.sparkContext
    anchors = materialize(anchors.select("id", "label", "norm", "angles", "vector", "ranges"))
    blocks = anchors.count() // BLOCK + 1
    found = []
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        searches = context.broadcast(_searches(chosen, size))
        scan = rows.drop("is_anchor", "nearest").mapInArrow(
            lambda batches, searches=searches: _best(batches, searches.value, count, same_label), "anchor long, key long, id long, score long"
        )
        found.append(materialize(scan))
        searches.unpersist()
    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of ``size`` numbers, filled up with zeros."""
    matrix = np.zeros((len(lists), size))
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.searchsorted(owner, np.arange(len(lists)))
    matrix[owner, np.arange(len(owner)) - starts[owner]] = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return matrix


def _measured(batches: Iterator[pa.RecordBatch], references: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows with their angles to the reference directions and the number of the nearest."""
    for batch in batches:
        norm = batch.column("norm").to_numpy()
        vector = _matrix(batch.column("values"), references.shape[1])
        angles = np.arccos(np.clip(vector @ references.T / np.maximum(norm, 1)[:, None], -1, 1))
        nearest = angles.argmin(axis=1) if len(references) else np.zeros(len(batch))
        columns = {
            "id": batch.column("id"), "label": batch.column("label"), "norm": batch.column("norm"),
            "angles": pa.array(list(angles), pa.list_(pa.float64())), "vector": pa.array(list(vector.astype(np.int32)), pa.list_(pa.int32())),
            "is_anchor": batch.column("is_anchor"), "nearest": pa.array(nearest.astype(np.int32)),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _searches(anchors: pa.Table, size: int) -> Searches:
    anchors = anchors.combine_chunks()
    column = lambda name: pa.concat_arrays(anchors[name].chunks) if len(anchors) else pa.array([], anchors.schema.field(name).type)
    owner = pc.list_parent_indices(column("ranges")).to_numpy(zero_copy_only=False).astype(np.int64)
    ranges = pc.list_flatten(column("ranges"))
    of = lambda name: column(name).to_numpy(zero_copy_only=False)[owner]
    angles = _matrix(column("angles"), max(pc.max(pc.list_value_length(column("angles"))).as_py() or 0, 0))
    key, low, high = (ranges.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    return Searches(of("id"), of("label"), of("norm"), angles[owner], _matrix(column("vector"), size)[owner], key, low, high)


def score_bounds(searches: Searches, norm: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score that each search can have with any row of a window."""
    if not angles.shape[1]:
        return np.full(len(searches.norm), -SCORE_SLACK), np.full(len(searches.norm), SCORE_SLACK)
    low, high = angles.min(axis=0), angles.max(axis=0)
    least = np.maximum(low - searches.angles, searches.angles - high).max(axis=1) - ANGLE_SLACK
    most = np.minimum(searches.angles + high, 2 * np.pi - searches.angles - low).min(axis=1) + ANGLE_SLACK
    ends = np.array([[norm.min()], [norm.max()]]) * searches.norm
    # A vector of length 0 has no angle; its score of 0 lies between these bounds as well.
    lower = np.minimum((ends * np.cos(np.clip(most, 0, np.pi))).min(axis=0), 0 if not norm.min() else np.inf)
    upper = np.maximum((ends * np.cos(np.clip(least, 0, np.pi))).max(axis=0), 0 if not norm.min() else -np.inf)
    slack = SCORE_SLACK + 1e-9 * ends[1]
    return lower - slack, upper + slack


def _best(batches: Iterator[pa.RecordBatch], searches: Searches, count: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best rows of a partition for every search."""
    none = -(2**62)
    scores = np.full((len(searches.key), count), none)
    ids = np.full((len(searches.key), count), np.iinfo(np.int64).max)
    for batch in batches:
        for at in range(0, len(batch) if len(searches.key) else 0, WINDOW):
            _compare(batch.slice(at, WINDOW), searches, same_label, scores, ids)
    search, place = np.nonzero(scores > none)
    columns = [searches.anchor[search], searches.key[search], ids[search, place], scores[search, place]]
    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["anchor", "key", "id", "score"])


def _compare(window: pa.RecordBatch, searches: Searches, same_label: bool, scores: np.ndarray, ids: np.ndarray) -> None:
    """Score a window for the searches whose ranges it can reach, and keep the best rows."""
    row_id, label, norm = (window.column(name).to_numpy() for name in ("id", "label", "norm"))
    angles = _matrix(window.column("angles"), searches.angles.shape[1])
    lower, upper = score_bounds(searches, norm, angles)
    reached = (lower <= searches.high) & (upper >= np.maximum(searches.low, scores[:, -1]))
    if same_label:
        reached &= np.isin(searches.label, label)
    elif (label == label[0]).all():
        reached &= searches.label != label[0]
    reached = np.flatnonzero(reached)
    if not len(reached):
        return
    vector = _matrix(window.column("vector"), searches.vector.shape[1])
    # Scores below 2^53 are exact in floating point, which is faster.
    kind = np.float64 if searches.norm.max() * norm.max() < 2.0**52 else np.int64
    for at in range(0, len(reached), TOGETHER):
        some = reached[at : at + TOGETHER]
        score = (searches.vector[some].astype(kind) @ vector.astype(kind).T).astype(np.int64)
        last_score, last_id = scores[some, -1:], ids[some, -1:]
        better = (score > last_score) | ((score == last_score) & (row_id < last_id))
        better &= (score >= searches.low[some, None]) & (score <= searches.high[some, None])
        better &= ((searches.label[some, None] == label) == same_label) & (searches.anchor[some, None] != row_id)
        search, place = np.nonzero(better)
        changed = np.unique(search)
        owner = np.append(search, np.repeat(changed, scores.shape[1]))
        all_scores = np.append(score[search, place], scores[some[changed]])
        all_ids = np.append(row_id[place], ids[some[changed]])
        order = np.lexsort((all_ids, -all_scores, owner))
        first = np.searchsorted(owner[order], changed)
        kept = order[first[:, None] + np.arange(scores.shape[1])]
        scores[some[changed]], ids[some[changed]] = all_scores[kept], all_ids[kept]
