"""The history of the report's figures, compared with reports built at single instants."""

from __future__ import annotations

import datetime as dt

import pytest

from dealscope import config, jobs
from dealscope.plans.demographics import FIGURES
from dealscope.plans.history import merge_periods
from tests import brute

NAMES = [name for names in FIGURES.values() for name in names]


def figures(report) -> set[tuple]:
    return {(deal, name, str(row[name])) for deal, row in report.items() for name in NAMES if row[name] is not None}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_history_agrees_with_the_report_at_any_time(spark, request, folder):
    base = request.getfixturevalue(folder)
    deals = [r.asDict() for r in spark.read.parquet(f"{base}/deals.parquet").collect()]
    snapshots = [r.asDict() for r in spark.read.parquet(f"{base}/snapshots.parquet").collect()]
    history = jobs.figure_history(spark, base).collect()
    now = {(r.deal_id, r.field, r.value) for r in history if r.valid_to is None}
    assert now == figures(brute.report(deals, snapshots, config.URL_PATTERNS))

    changes = sorted({r.valid_from for r in history} | {r.valid_to for r in history if r.valid_to})
    for at in changes[:: max(1, len(changes) // 12)]:
        for instant in (at, at - dt.timedelta(microseconds=1)):
            shown = [(r.deal_id, r.field, r.value) for r in history if r.valid_from <= instant and (r.valid_to is None or instant < r.valid_to)]
            known = [s for s in snapshots if s["fetched_at"] <= instant]
            assert len(shown) == len(set(shown))
            assert set(shown) == figures(brute.report(deals, known, config.URL_PATTERNS)), instant

    periods = {(r.deal_id, r.field, r.value, r.valid_from) for r in history}
    assert not [r for r in history if (r.deal_id, r.field, r.value, r.valid_to) in periods]


def test_periods_merge_only_without_a_break(spark):
    day = lambda month, n: dt.datetime(2024, month, n)
    rows = [
        ("a", "x", day(1, 1), day(1, 5)),
        ("a", "x", day(1, 5), day(2, 3)),
        ("a", "x", day(2, 3), day(4, 1)),
        ("a", "y", day(4, 1), day(4, 2)),
        ("a", "x", day(4, 2), day(4, 3)),
        ("a", "x", day(4, 4), day(4, 5)),
        ("b", None, day(1, 1), day(1, 2)),
        ("b", None, day(1, 2), day(1, 3)),
    ]
    periods = spark.createDataFrame(rows, "key string, value string, valid_from timestamp, valid_to timestamp")
    got = sorted(map(tuple, merge_periods(periods, ["key"], "value").collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        ("a", "x", day(1, 1), day(4, 1)),
        ("a", "y", day(4, 1), day(4, 2)),
        ("a", "x", day(4, 2), day(4, 3)),
        ("a", "x", day(4, 4), day(4, 5)),
        ("b", None, day(1, 1), day(1, 3)),
    ]
