"""Valuations, market standing, neighbours and selector health, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
import tempfile

import pytest

from dealscope import jobs
from dealscope.operators.ranks import medians, running_totals
from dealscope.plans import market
from dealscope.plans.demographics import FIGURES
from dealscope.plans.neighbours import EARTH_MILES, nearest_deals
from dealscope.plans.selectors import captures_with_element, holds
from dealscope.sources.tables import SNAPSHOTS_SCHEMA
from tests import world

CELLS = "workbook_id string, sheet string, row_no int, col_no int, value string, value_type string"


def test_totals_and_medians_of_large_groups(spark):
    """One group holds most rows, in many ranges."""
    draw = random.Random(5)
    rows = [(draw.choice("aaaaab"), draw.randrange(400) / 4) for _ in range(3000)] + [("c", 1.5)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(7)
    groups = {name: sorted(v for g, v in rows if g == name) for name in "abc"}
    totals = running_totals(table.groupBy("g", "v").count(), ["g"], "v", "count").collect()
    assert all(row.before == sum(v < row.v for v in groups[row.g]) for row in totals)
    found = {row.g: tuple(row)[1:] for row in medians(table, ["g"], "v").collect()}
    assert found == {g: (len(v), v[0], statistics.median(v), v[-1]) for g, v in groups.items()}


def test_deal_valuation(spark):
    draw = random.Random(2)
    lots = [(draw.choice(["TX", "AL"]), round(10 ** draw.uniform(-1, 2), 1), draw.randrange(1, 900)) for _ in range(200)] + [("TX", 4, 8), ("TX", 16, 8)]
    sheet = [["City", "State", "Lot acres", "Asking price"], *[["Port", *lot] for lot in lots]]
    deals = {"d1": (8, " TX ", 900), "d2": (0.3, "AL", None), "d3": (5, "tx", 10), "d4": ("x", "TX", 10), "d5": (2, None, -1), "d6": (10**6, "TX", 5)}
    cell = lambda book, page, row, col, value: (book, page, row, col, str(value), "text" if isinstance(value, str) else "number")
    cells = [cell("w", "s", r, c, value) for r, row in enumerate(sheet, 1) for c, value in enumerate(row, 1)]
    for book, (acres, state, asking) in deals.items():
        cells += [cell(book, "01. Initial Deal Review", r, 3, v) for r, v in ((8, acres), (10, state), (13, asking), (9, "Port")) if v is not None]
    found = {row.workbook_id: row for row in market.deal_valuation(spark.createDataFrame(cells, CELLS)).collect()}
    assert set(found) == set(deals)
    for book, (acres, state, asking) in deals.items():
        size = acres if not isinstance(acres, str) else None
        prices = [price / a for s, a, price in lots if size and s == (state or "").strip() and size / 2 <= a <= size * 2]
        row = found[book]
        assert (row.lots, row.median) == (len(prices), statistics.median(prices) if prices else None)
        assert row.value == (size * row.median if prices else None)
        assert row.ratio == (asking / row.value if prices and asking else None)
    assert found["d1"].lots > 10


def test_first_number(spark):
    texts = {"$52,300": 52300, "+1.4% since 2020": 1.4, "-0.3%": -0.3, "N/A": None, "": None, "1,2345": 1, "a 12,345,678.50": 12345678.5, "7 of 9": 7}
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", market.first_number(market.F.col("t")).alias("n"))
    assert {row.t: row.n for row in rows.collect()} == texts


def test_market_standing(spark, odd):
    """Every count equals a comparison of all deals of the report."""
    names = [n for chain in FIGURES.values() for n in chain if not n.endswith("_nation")]
    number = re.compile(r"[+-]?(?:[0-9]{1,3}(?:,[0-9]{3})+(?![0-9])|[0-9]+)(?:\.[0-9]+)?")
    values = {}
    for row in jobs.demographics_report(spark, odd).collect():
        for name in names:
            if match := number.search(str(row[name]) if row[name] is not None else ""):
                values.setdefault(name, {})[row.deal_id] = float(match[0].replace(",", ""))
    expected = {
        (deal, name, x, len(found), sum(y < x for y in found.values()), sum(y > x for y in found.values()))
        for name, found in values.items()
        for deal, x in found.items()
    }
    got = [tuple(row) for row in jobs.market_standing(spark, odd).collect()]
    assert set(got) == expected and len(got) == len(expected) > 500


@pytest.mark.parametrize("crowd", [500, 3])
def test_nearest_deals(spark, monkeypatch, crowd):
    """Clusters, shared coordinates, both sides of the 180th meridian, a pole and a lone site."""
    monkeypatch.setattr("dealscope.plans.neighbours.CROWD", crowd)
    draw = random.Random(8)
    spots = [(31.25, -90.5)] * 9 + [(31 + draw.random() / 50, -90 + draw.random() / 50) for _ in range(40)]
    spots += [(10.5, 179.9), (10.5, -179.9), (10.4, 179.95), (90, 0), (90, 77), (-89.5, 10), (-33.25, 151.5), (0, 0)]
    deals = [(i * 7 % 101, f"https://maps.example/@{a:.6f},{b:.6f},17z") for i, (a, b) in enumerate(spots)]
    left_out = [(500, None), (501, "https://maps.example/@x"), (502, "@91.0,5"), (503, "@9,181.5,@1,1"), deals[0]]
    found = nearest_deals(spark.createDataFrame(deals + left_out, "deal_id long, origin_url string")).collect()

    def miles(a, b):
        (p, q), (r, s) = (map(math.radians, map(float, re.search(r"@(.*?),(.*?),", url).groups())) for url in (a, b))
        x = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
        return 2 * EARTH_MILES * math.asin(min(1, x) ** 0.5)

    by_deal = {}
    for row in sorted(found, key=lambda row: row.rank):
        by_deal.setdefault(row.deal_id, []).append((row.rank, row.neighbour_id, round(row.miles, 6)))
    assert set(by_deal) == {i for i, _ in deals}
    for i, url in deals:
        near = sorted((round(miles(url, other), 6), j) for j, other in deals if j != i)[:5]
        assert by_deal[i] == [(rank, j, m) for rank, (m, j) in enumerate(near, 1)]


def test_few_or_no_located_deals(spark):
    table = lambda rows: spark.createDataFrame(rows, "deal_id long, origin_url string")
    assert nearest_deals(table([])).collect() == [] == nearest_deals(table([(1, "@1,1")])).collect()
    assert sorted(row[:3] for row in nearest_deals(table([(1, "@1,1"), (2, "@1,2")])).collect()) == [(1, 1, 2), (2, 1, 1)]


def test_selector_health(spark):
    assert holds("<p>x<table class='a sgmltable'>", "table.sgmltable") and holds("<div id=byPopulation>", "div#byPopulation")
    assert not any(holds(page, "span.obs-value") for page in ("<script><span class='obs-value'></script>", "<!--<span class='obs-value'>-->", "<b class='obs-value'>"))
    sunday = dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.timezone.utc)
    good, bad = "<tr class='summary x'><td>1", "<tr class='summary-x'><td>1"
    pages = [(1, good, 200, 0), (2, bad, 200, 0), (1, good, 200, 0), (3, good, 200, 1), (4, None, 200, 1), (5, good, 404, 1), (6, "<![x[ <p>", 200, 1)]
    rows = [(i, "crime", "k", "u", html, status, sunday + dt.timedelta(minutes=late), sunday) for i, html, status, late in pages]
    found = captures_with_element(spark.createDataFrame(rows, SNAPSHOTS_SCHEMA)).collect()
    assert {tuple(row) for row in found} == {("crime", dt.date(2026, 2, 23), 2, 1), ("crime", dt.date(2026, 3, 2), 2, 1)}


def test_selectors_match_the_pages_that_jobs_read(spark):
    base = world.write_world(spark, tempfile.mkdtemp(prefix="dealscope-world-"))
    assert jobs.selector_health(spark, base).count() > 0
