"""Rows of the section, extraction and error jobs over the pages of tests/world.py,
worked out by hand from the markup."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import extract as ex
from tests import world

REPORT = world.EXPECTED_REPORT
TRADE, MAP, SERIES = "https://trade.example", "https://map.example", "https://econseries.example"


@pytest.fixture(scope="module")
def base(spark):
    return world.write_world(spark, tempfile.mkdtemp(prefix="dealscope-world-"))


EXPECTED = {
    "unemployment_rates": [(1, "3.0%", "4.1%", "3.5%", "3.7%", world.EMPLOYMENT_URL, f"{SERIES}/series/U?obs=latest")],
    "income_housing": [
        (1, "city", "Port Town County, Alpha", 300, None, 30, world.FACTS_URL),
        (1, "county", "Lake County, Alpha", 400, 4000, 40, world.FACTS_URL),
        (1, "nation", "United States", 100, 1000, 10, world.FACTS_URL),
        (1, "state", "Alpha", 200, 2000, 20, world.FACTS_URL),
    ],
    "crime_rates": [(1, "3,410", " 2,000", "2,500", world.CRIME_URL)],
    "extract_chart_series": [
        (
            1003,
            ["- 1 Bedroom Home or Apart...", "- 2 Bedroom Home or Apart...", "- 1 Bedroom Home or Apart...", "Extra"],
            ["100", "200.50", "300"],
        )
    ],
    "conform_columns": [
        (1004, 0, 2019, "1,019", "1.9%"),
        (1004, 1, 2019, "9,999", "9%"),
        (1004, 2, None, "5", "5%"),
        (1004, 3, 2018, "1,018", "1.8%"),
        (1004, 4, 2010, "n/a", "1.0%"),
        (1004, 5, 2000, "7", "7%"),
        (1005, 0, 2010, "20,010", "2.1%"),
        (1005, 1, 1990, "19,990", "0.5%"),
    ],
    "filter_years": [
        (1004, "city_population", 0, 2019, "1,019", "1.9%"),
        (1004, "city_population", 1, 2019, "9,999", "9%"),
        (1004, "city_population", 3, 2018, "1,018", "1.8%"),
        (1004, "city_population", 4, 2010, "n/a", "1.0%"),
        (1005, "county_population", 0, 2010, "20,010", "2.1%"),
        (1005, "county_population", 1, 1990, "19,990", "0.5%"),
    ],
    "lookup_by_label": [
        (1002, "Family Median Income", 1, "$80,000"),
        (1002, "Household Income", 1, "$70,000"),
        (1003, "Home Appr. Last 12 months", 1, "5.0%"),
        (1003, "Vacant For Rent", 1, "2.0%"),
        (1008, "Unemployment rate", 1, "3.0%"),
        (1008, "Unemployment rate", 2, "3.5%"),
        (1008, "Unemployment rate", 3, "3.7%"),
    ],
    "pick_by_position": [
        (1001, "home_price", "$250,000"),
        (1001, "median_age", "38.5"),
        (1001, "population", "12,345"),
        (1001, "population_growth", "+1.0% since 2020"),
        (1001, "unemployment", "4.5%"),
        (1006, "census_total", "1,000"),
        (1007, "census_total", "20,000"),
        (1009, "city_crime", "3,410 (estimate)"),
        (1009, "national_crime", "2,500"),
        (1009, "state_crime", " 2,000"),
    ],
    "first_present": [
        (1028, f"{MAP}/place/p1\t1 Main St, Port Town", "2.5 mi", "primary"),
        (1029, f"{MAP}/place/p3\t1 Main St, Port Town", "7 mi", "alternate"),
        (1030, f"{MAP}/dir/5+Oak+St+Port+Town", "9.9 mi", "primary"),
    ],
    "match_normalized": [(1, "Alpha (1)", f"{SERIES}/region/state/al", 1)],
    "match_contains": [(1, "North Lake County, AL (0)", f"{SERIES}/region/county/9", 0)],
    "pivot_years": [
        (1, "city", None, 1000, None, 1018, 1019, "1.0%", "1.8%", "1.9%"),
        (1, "county", 19990, 20000, 20010, None, None, "2.1%", None, None),
    ],
    "places_cells": [
        (1, "output", row, col, value, "text", None)
        for row, values in (
            (2, ("Train Stations", "Central Station", "2 Rail Rd", "2.5 mi", f"{MAP}/place/p1")),
            (3, ("Train Stations", "East Station", "3 East Rd", "7 mi", f"{MAP}/place/p3")),
        )
        for col, value in enumerate(values, 1)
    ],
    "vendor_errors": [("00734", "Electricians", 1, f"{TRADE}/biz/2", "no_phone"), ("00734", "Electricians", 3, f"{TRADE}/biz/4", "no_phone")],
    "comp_errors": [
        ("comps/a.xlsx", "Lots", 3, f"{MAP}/dir/x#top", "malformed_link"),
        ("comps/a.xlsx", "Lots", 4, "12", "numeric_link"),
        ("comps/a.xlsx", "Lots", 5, f"{MAP}/dir/none", "no_distance"),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows(spark, base, job):
    assert sorted(map(tuple, getattr(jobs, job)(spark, base).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


@pytest.mark.parametrize("job", ["zip_summary", "source_urls"])
def test_columns_shared_with_the_report(spark, base, job):
    row = getattr(jobs, job)(spark, base).first().asDict()
    known = REPORT | {"crime_url": world.CRIME_URL}
    assert row == {name: known[name] for name in row}


def test_metrics_equal_the_report(spark, base):
    names = {"household_income": "income", "home_value": "home_value", "gross_rent": "gross_rent"}
    got = {f"{names[r.metric]}_{r.geo_level}": r.value for r in jobs.lookup_geo_metric(spark, base).collect()}
    want = {key: value for key, value in REPORT.items() if key.rpartition("_")[0] in names.values() and value is not None}
    assert got == want


def test_extracted_elements_links_and_cells(spark, base):
    elements = {tuple(row) for row in jobs.extract_elements(spark, base).collect()}
    assert {(1001, "card_p", 0, 1, " 12,345 "), (1001, "card_p", 2, 1, "38.5"), (1015, "option", 0, 1, "Port Town city, Alpha")} <= elements
    assert len(elements) == 30
    links = [tuple(row) for row in jobs.extract_links(spark, base).where("page_id in (1011, 1018)").orderBy("page_id", "pos").collect()]
    assert links[:3] == [(1011, 0, "Counties", f"{SERIES}/region/state/al/counties"), (1011, 1, "Metros", f"{SERIES}/metros"), (1018, 0, "One", f"{TRADE}/biz/1")]
    cells = [tuple(row) for row in jobs.extract_tables(spark, base).where("page_id = 1000").orderBy("row_pos", "col_pos").collect()]
    assert cells[:2] == [(1000, 0, 0, 0, "State/District", "West Alpha"), (1000, 0, 0, 1, "Postal Code", "WA")]
    assert len(cells) == 6


def test_portfolio_lists_its_outputs(spark, base):
    outputs = {row.output: row.rows for row in jobs.portfolio_run(spark, base).collect()}
    assert outputs["demographics_report"] == 1 and outputs["nearby_places"] == 2
    assert outputs["vendor_directory"] == 3 and outputs["comp_errors"] == 3


def test_missing_pages_names_the_page(spark, monkeypatch):
    kept = [entry for entry in world.PAGES if entry[0] != "crime" and entry[1] != "AL\tlake"]
    monkeypatch.setattr(world, "PAGES", kept)
    folder = world.write_world(spark, tempfile.mkdtemp(prefix="dealscope-world-"))
    got = {tuple(row) for row in jobs.missing_pages(spark, folder).collect()}
    assert got == {(1, "crime", world.CRIME_URL), (1, "geo_suggestions", "AL\tlake")}


def captures(spark, pages):
    rows = spark.createDataFrame(pages, "page_id long, kind string, request_key string, html string")
    day = "timestamp'2024-01-01' + make_dt_interval(cast(page_id as int))"
    return rows.selectExpr("page_id", "kind", "request_key", "request_key url", "html", "200 status", f"{day} fetched_at", f"{day} ingested_at")


def test_only_current_pages_are_parsed(spark, monkeypatch):
    """2,000 captures of 200 pages; a few old ones may pass, their markup being unreadable here."""
    log = captures(spark, [(i, "crime", f"c{i % 200}", "<p>x</p>" if i >= 1800 else "<![x[ <p>") for i in range(2000)])
    parsed = []
    parse = ex.page_facts_of
    monkeypatch.setattr(ex, "page_facts_of", lambda pages: parsed.append(pages) or parse(pages))
    facts = ex.current_facts(log.union(log.where("page_id > 1990")), ["crime"])
    assert 209 <= parsed[0].count() <= 215
    assert sorted(row.page_id for row in facts.where("field = '#page'").collect()) == list(range(1800, 2000))
    assert facts.where("field = '#error'").count() == 0


def test_pages_that_lose_content_are_reported(spark):
    """Made-up markup that the standard parser refuses, and cells over very many columns."""
    wide = "<table class='av-default'><tr><td colspan='{}'>a</td></tr></table>"
    pages = ["<![x[ <p>", wide.format(2000), "<p>fine", wide.format(10**12)]
    log = captures(spark, [(i, "employment", str(i), page) for i, page in enumerate(pages, 1)])
    facts = ex.current_facts(log, ["employment"])
    errors = {row.record_key: row.reason for row in ex.page_errors(facts).collect()}
    assert errors == {"1": "unparsable_page", "4": "table_too_wide"}
    assert facts.where("page_id = 2 and field = 'cell'").count() == 2000


CHARTS = [
    ("categories: ['a [x]', 'b'], data: [{y: 1}, {y: 2},], data: [{y: 8}]", ["a [x]", "b"], ["1", "2"], False),
    ("series: [{data: [[1, {y: 3}]]}, {data: [{y: 8}, {y: 9}]}]", [], [], True),
    ("""metadata: [{y: 5}], 'data': [{'y': 7.50}], "categories": ['q']""", ["q"], ["7.50"], False),
    ("var x = 1;", [], [], False),
    ("categories: ['a', data: [{y: 1}]", [], ["1"], True),
]


def test_charts_are_read_from_the_first_series_or_reported(spark):
    rows = [(i, "zip_housing", "chart", chart[0]) for i, chart in enumerate(CHARTS)]
    facts = spark.createDataFrame(rows, "page_id long, kind string, field string, text string")
    errors = {int(row.record_key) for row in ex.chart_errors(facts).collect()}
    got = [(row.labels, row.amounts, row.page_id in errors) for row in sorted(ex.extract_chart_series(facts).collect())]
    assert got == [chart[1:] for chart in CHARTS]
