"""End-to-end jobs over the small made-up portfolio of tests/world.py, with
expected values worked out by hand from its pages."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import extract as ex
from dealscope.plans import demographics as dm
from tests import world


@pytest.fixture(scope="module")
def base(spark):
    return world.write_world(spark, tempfile.mkdtemp(prefix="dealscope-world-"))


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_resolve_state(spark, base):
    got = {r["deal_id"]: r for r in as_dicts(jobs.resolve_state(spark, base))}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["state_name"] == "Alpha" and got[1]["zip_clean"] == "00734" and got[1]["valid"]
    assert got[2]["state_name"] is None and not got[2]["valid"]
    assert got[3]["county_clean"] == " " and not got[3]["valid"]
    assert not got[4]["valid"]


def test_latest_snapshots_keeps_newest_usable_capture(spark, base):
    got = as_dicts(jobs.latest_snapshots(spark, base))
    keys = [(r["kind"], r["request_key"]) for r in got]
    assert len(keys) == len(set(keys))
    by_key = {(r["kind"], r["request_key"]): r["page_id"] for r in got}
    assert by_key[("zip_overview", "00734")] == 1001
    assert by_key[("employment", world.EMPLOYMENT_URL)] == 1008


def test_demographics_report_values(spark, base):
    got = as_dicts(jobs.demographics_report(spark, base))
    assert len(got) == 1
    assert got[0] == world.EXPECTED_REPORT


def test_report_stream_and_refresh_equal_the_report(spark, base):
    report = jobs.demographics_report(spark, base)
    for other in (jobs.deal_report_stream(spark, base), jobs.report_refresh(spark, base)):
        assert other.columns == report.columns
        assert other.exceptAll(report).count() == 0 and report.exceptAll(other).count() == 0


def test_snapshot_merge_and_stream_equal_latest(spark, base):
    latest = jobs.latest_snapshots(spark, base)
    for other in (jobs.snapshot_merge(spark, base), jobs.snapshot_stream(spark, base)):
        assert other.exceptAll(latest).count() == 0 and latest.exceptAll(other).count() == 0


def test_population_series_first_row_wins_and_census_year(spark, base):
    got = sorted((r["geo_level"], r["year"], r["population"], r["growth_rate"]) for r in as_dicts(jobs.append_census_year(spark, base)))
    assert got == [
        ("city", 2000, 1000, None),
        ("city", 2010, None, "1.0%"),
        ("city", 2018, 1018, "1.8%"),
        ("city", 2019, 1019, "1.9%"),
        ("county", 1990, 19990, "0.5%"),
        ("county", 2000, 20000, None),
        ("county", 2010, 20010, "2.1%"),
    ]


def test_matches_keep_the_first_containing_entry(spark, base):
    walk = as_dicts(jobs.resolve_county_series(spark, base))[0]
    assert walk["state_link"] == "https://econseries.example/region/state/al"
    assert walk["county_label"] == "North Lake County, AL (0)"
    assert walk["series_title"] == "Unemployment Rate in North Lake"
    labels = {r["geo_level"]: r["geo_label"] for r in as_dicts(jobs.match_all_terms(spark, base))}
    assert labels == {"city": "Port Town County, Alpha", "county": "Lake County, Alpha"}


def test_vendor_directory(spark, base):
    got = sorted(tuple(r.values()) for r in as_dicts(jobs.vendor_directory(spark, base)))
    row = ("Electricians", 15, "Bright Co", "(555) 112", "https://trade.example/biz/1")
    assert got == [(d, *row) for d in (1, 2, 3)]
    vendors = as_dicts(jobs.dedupe_vendors(spark, base))
    assert [(v["name"], v["first_link_pos"], v["first_label_pos"]) for v in vendors] == [("Bright Co", 0, 0)]
    phones = sorted((r["page_id"], r["label_pos"], r["value"]) for r in as_dicts(jobs.value_after_label(spark, base)))
    assert [p[1:] for p in phones] == [(0, "(555) 111"), (2, "(555) 112"), (1, "(555) 331")]


def test_nearby_places_and_quarantine_partition_the_links(spark, base):
    places = sorted(tuple(r.values()) for r in as_dicts(jobs.nearby_places(spark, base)))
    assert places == [
        (1, 2, "Train Stations", "Central Station", "2 Rail Rd", "2.5 mi", "https://map.example/place/p1"),
        (1, 3, "Train Stations", "East Station", "3 East Rd", "7 mi", "https://map.example/place/p3"),
    ]
    errors = as_dicts(jobs.quarantine_failures(spark, base))
    assert errors == [{"stage": "places", "record_key": "1\tTrain Stations\t1", "reason": "no_address"}]
    numbered = as_dicts(jobs.number_rows(spark, base))
    assert sorted(r["row_no"] for r in numbered) == [2, 3, 4]
    flat = as_dicts(jobs.flatten_groups(spark, base))
    assert sorted((r["category"], r["pos"], r["name"]) for r in flat) == [
        ("Train Stations", 0, "Central Station"),
        ("Train Stations", 1, "East Station"),
    ]


def test_count_results(spark, base):
    got = {(r["deal_id"], r["category"]): (r["page_found"], r["result_count"]) for r in as_dicts(jobs.count_results(spark, base))}
    assert got[(1, "Electricians")] == (True, 5)
    assert got[(1, "Local surveyors")] == (False, 0)
    assert got[(1, "Train Stations")] == (True, 3)
    assert got[(1, "Parks")] == (False, 0)
    assert got[(4, "Electricians")] == (False, 0)
    assert (2, "Parks") not in got


def test_comp_distances(spark, base):
    cells = {(r["row_no"], r["col_no"]): r for r in as_dicts(jobs.comp_distances(spark, base)) if r["workbook_id"] == "comps/a.xlsx"}
    assert cells[(2, 13)]["value"] == "9.9 mi" and cells[(2, 13)]["value_type"] == "text"
    assert (3, 13) not in cells and (4, 13) not in cells
    assert cells[(5, 13)]["value"] is None and cells[(5, 13)]["value_type"] is None
    assert len(cells) == 8


def test_workbook_sheets(spark, base):
    intake = as_dicts(jobs.deal_intake(spark, base))
    assert [(r["workbook_id"], r["zip"], r["county"], r["state_name"]) for r in intake] == [
        ("deals/a.xlsx", "00734", "Lake", "Alpha")
    ]
    demo = {(r["row_no"], r["col_no"]): (r["value"], r["value_type"], r["hyperlink"]) for r in as_dicts(jobs.demographics_cells(spark, base))}
    assert demo == {
        (12, 4): ("12,345", "text", None),
        (25, 4): ("1000", "number", None),
        (27, 4): (None, "number", None),
        (25, 6): ("Link", "text", world.CITY_CENSUS_URL),
        (14, 8): (None, "text", None),
        (99, 1): ("kept", "text", None),
    }
    vendor = {(r["row_no"], r["col_no"]): (r["value"], r["value_type"], r["hyperlink"]) for r in as_dicts(jobs.vendor_cells(spark, base))}
    assert vendor == {
        (15, 2): ("Bright Co", "text", None),
        (15, 5): ("(555) 112", "text", None),
        (15, 12): ("Site", "text", "https://trade.example/biz/1"),
        (30, 2): ("stays", "text", None),
    }


def test_merge_cells_is_idempotent(spark, base):
    from dealscope.operators.joins import merge_cells

    cells = spark.read.parquet(f"{base}/cells.parquet")
    updates = spark.createDataFrame(
        [("comps/a.xlsx", "Lots", 2, 13, None, None, None), ("new.xlsx", "S", 1, 1, "v", "text", None)],
        cells.schema,
    )
    once = merge_cells(cells, updates)
    twice = merge_cells(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == cells.count() + 1
    assert once.filter((F.col("row_no") == 2) & (F.col("col_no") == 13)).first()["value"] is None


def test_missing_pages(spark, base):
    got = as_dicts(jobs.missing_pages(spark, base))
    assert got == []


def test_page_coverage(spark, base):
    got = {r["kind"]: (r["needed"], r["current"], r["failed"], r["never_captured"]) for r in as_dicts(jobs.page_coverage(spark, base))}
    # Deal 1 is the only valid deal; every report page it requests was captured.
    assert got["zip_overview"] == (1, 1, 0, 0)
    assert got["employment"] == (1, 1, 0, 0)
    # Searches are needed for every deal with a ZIP (and a parcel link for places).
    assert got["vendor_search"] == (2, 1, 0, 1)
    assert got["place_search"] == (2, 1, 0, 1)


REPORT_ERRORS = {
    ("deals", "2", "unknown_state"),
    ("deals", "3", "no_county"),
    ("deals", "4", "unknown_state"),
    *[("figures", f"1\t{name}", "no_value") for name in ("rent_3br", "city_pop_2010", "county_pop_2018", "county_pop_2019", "home_value_city")],
}


def test_report_errors(spark, base):
    errors = [tuple(row) for row in jobs.demographics_errors(spark, base).collect()]
    assert len(errors) == len(REPORT_ERRORS) and set(errors) == REPORT_ERRORS


SITE = "https://econseries.example"
BROKEN = [
    # Each list changes several pages at once: (page kind, its key, new markup or None to
    # leave the page out, figures it takes away, reason).
    [
        ("zip_overview", "00734", None, dm.FIGURES["overview"] + dm.FIGURES["economy"] + dm.FIGURES["housing"], "no_page"),
        ("series_state", f"{SITE}/region/state/al", "<p>no links</p>", ["unemployment_county"], "no_match"),
        ("geo_suggestions", "AL\tlake", "<p>none</p>", dm.FIGURES["county_facts"], "no_match"),
        ("geo_suggestions", "AL\tport town", None, dm.FIGURES["city_facts"], "no_page"),
    ],
    [
        ("zip_housing", world.HOUSING_URL, "<p>moved</p>", dm.FIGURES["housing"], "no_value"),
        ("series_value", f"{SITE}/series/U", None, ["unemployment_county"], "no_page"),
        ("crime", world.CRIME_URL, "<p>moved</p>", dm.FIGURES["crime"], "no_value"),
    ],
]


@pytest.mark.parametrize("changes", BROKEN)
def test_missing_figures_name_the_first_failed_step(spark, monkeypatch, changes):
    """The made-up site with some pages missing or changed."""
    bodies = {change[:2]: change[2] for change in changes}
    pages = [(*page[:3], bodies.get(page[:2], page[3])) for page in world.PAGES]
    monkeypatch.setattr(world, "PAGES", [page for page in pages if page[3] is not None])
    folder = world.write_world(spark, tempfile.mkdtemp(prefix="dealscope-world-"))
    lost = {figure: reason for *_, figures, reason in changes for figure in figures}
    kept = {row for row in REPORT_ERRORS if row[1].partition("\t")[2] not in lost}
    got = {tuple(row) for row in jobs.demographics_errors(spark, folder).collect()}
    assert got == kept | {("figures", f"1\t{figure}", reason) for figure, reason in lost.items()}
