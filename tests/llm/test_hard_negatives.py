"""Hard negatives compared with all inner products, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.llm import hard_negatives
from dealscope.llm.hard_negatives import Searches, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, norm string, key string"


def plain_negatives(rows, every=5):
    known = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            steps = [math.floor(256 * float(np.float32(x))) for x in vector]
            known[i] = min(known.get(i, (label, steps)), (label, steps))
    result = []
    for anchor in (i for i in known if i % every == 0):
        label, vector = known[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind == label) for i, (kind, other) in known.items() if i != anchor)
        for score, positive, _ in [row for row in scored if row[2]][:5]:
            fitting = [(i, -s) for s, i, same in scored if not same and 50 * -score <= 100 * -s <= 95 * -score]
            result += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fitting[:3], 1)]
    return sorted(result)


def made_up(count: int, spread: float) -> list:
    draw = random.Random(count)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + draw.gauss(0, spread) for x in draw.choice(centres)], draw.randrange(3)) for i in range(count)]
    return rows + [(1000 + i, rows[0][1], i % 2) for i in range(60)]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_all_products(spark, spread):
    odd = [
        (3, [9.0] * 6, 2), (2000, [0.0] * 6, 1), (2005, None, 1), (2010, [1.0, None], 1), (2015, [float("nan")] * 6, 1), (2020, [1.0] * 6, None),
        (2025, [float("inf")] * 6, 0), (2030, [], 0), (2035, [0.5], 1), (-5, [-1.0] * 6, 0), (None, [1.0] * 6, 0), (2040, [300.0] * 6, 1),
    ]
    rows = made_up(400, spread) + odd
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = plain_negatives(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 300


def test_several_blocks_of_anchors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rows = made_up(120, 0.3)
    found = mine_hard_negatives(spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_bounds_hold_and_exclude_far_windows():
    draw = np.random.default_rng(3)
    references = np.linalg.qr(draw.normal(size=(6, 6)))[0][:4]
    angles = lambda vectors: np.arccos(np.clip(vectors @ references.T / np.linalg.norm(vectors, axis=1, keepdims=True), -1, 1))
    anchors = np.floor(draw.normal(size=(50, 6)) * 256)
    searches = Searches(*[np.zeros(50)] * 2, np.linalg.norm(anchors, axis=1), angles(anchors), anchors, *[np.zeros(50)] * 3)
    narrow = 0
    for _ in range(40):
        window = np.floor(draw.normal(size=6) * 256 + draw.normal(size=(20, 6)) * 5)
        low, high = score_bounds(searches, np.linalg.norm(window, axis=1), angles(window))
        scores = anchors @ window.T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        narrow += (high < 0.5 * searches.norm * np.linalg.norm(window, axis=1).max()).sum()
    assert narrow > 400


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).collect() == []
