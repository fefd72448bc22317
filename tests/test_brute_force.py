"""The demographics report compared with a plain-Python version built
independently (tests/brute.py) on the odd tables and on sf0.01."""

from __future__ import annotations

import pytest

from dealscope import config, jobs
from dealscope.plans.demographics import FIGURES
from tests import brute


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_report_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    deals = [r.asDict() for r in spark.read.parquet(f"{base}/deals.parquet").collect()]
    snapshots = [r.asDict() for r in spark.read.parquet(f"{base}/snapshots.parquet").collect()]
    expected = brute.report(deals, snapshots, config.URL_PATTERNS)
    got = {r["deal_id"]: r.asDict() for r in jobs.demographics_report(spark, base).collect()}
    assert set(got) == set(expected)
    for deal_id, row in got.items():
        want = expected[deal_id]
        diffs = {k: (v, want.get(k)) for k, v in row.items() if want.get(k) != v}
        assert not diffs, (deal_id, diffs)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_missing_and_changed_figures_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    deals = [r.asDict() for r in spark.read.parquet(f"{base}/deals.parquet").collect()]
    snapshots = [r.asDict() for r in spark.read.parquet(f"{base}/snapshots.parquet").collect()]
    cutoff = jobs.BATCH_CUTOFF.replace(tzinfo=None)
    old = brute.report(deals, [s for s in snapshots if s["ingested_at"] < cutoff], config.URL_PATTERNS)
    new = brute.report(deals, snapshots, config.URL_PATTERNS)
    figures = [name for names in FIGURES.values() for name in names]

    missing = [r.record_key for r in jobs.demographics_errors(spark, base).where("stage = 'figures'").collect()]
    assert sorted(missing) == sorted(f"{deal}\t{name}" for deal, row in new.items() for name in figures if row[name] is None)

    text = lambda row, name: None if row.get(name) is None else str(row[name])
    pairs = [(deal, name, text(old.get(deal, {}), name), text(new.get(deal, {}), name)) for deal in old | new for name in figures]
    changed = [tuple(r) for r in jobs.report_changes(spark, base).collect()]
    assert sorted(changed, key=repr) == sorted((p for p in pairs if p[2] != p[3]), key=repr)
    assert changed


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_vendor_and_places_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)

    def table(name):
        return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]

    deals, snapshots, categories, bands = table("deals"), table("snapshots"), table("categories"), table("bands")
    vendors = sorted(tuple(r) for r in jobs.vendor_directory(spark, base).collect())
    assert vendors == brute.vendor_directory(deals, snapshots, categories, bands)
    places = sorted(tuple(r) for r in jobs.nearby_places(spark, base).collect())
    assert places == brute.nearby_places(deals, snapshots, categories)


@pytest.mark.parametrize("folder", ["odd"])
def test_comps_and_counts_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)

    def table(name):
        return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]

    cells, snapshots = table("cells"), table("snapshots")
    got = {
        (r["workbook_id"], r["sheet"], r["row_no"], r["col_no"]): (r["value"], r["value_type"], r["hyperlink"])
        for r in jobs.comp_distances(spark, base).collect()
    }
    assert got == brute.comp_distances(cells, snapshots)
    counts = {
        (r["deal_id"], r["job"], r["category"]): (r["page_found"], r["result_count"])
        for r in jobs.count_results(spark, base).collect()
    }
    assert counts == brute.count_results(table("deals"), snapshots, table("categories"))


@pytest.mark.parametrize("folder", ["odd"])
def test_links_and_numbering_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)

    def table(name):
        return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]

    snapshots = table("snapshots")
    links = sorted((tuple(r) for r in jobs.follow_links(spark, base).collect()), key=repr)
    assert links == brute.follow_links(snapshots)
    numbered = sorted((tuple(r) for r in jobs.number_rows(spark, base).collect()), key=repr)
    assert numbered == brute.number_rows(table("deals"), snapshots, table("categories"))


@pytest.mark.parametrize("folder", ["odd"])
def test_demographics_cells_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)

    def table(name):
        return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]

    got = {
        (r["workbook_id"], r["row_no"], r["col_no"]): (r["value"], r["value_type"], r["hyperlink"])
        for r in jobs.demographics_cells(spark, base).collect()
    }
    want = brute.demographics_cells(table("cells"), table("snapshots"), table("layout"), config.URL_PATTERNS)
    assert got == want


@pytest.mark.parametrize("folder", ["odd"])
def test_vendor_cells_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)

    def table(name):
        return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]

    got = {
        (r["workbook_id"], r["row_no"], r["col_no"]): (r["value"], r["value_type"], r["hyperlink"])
        for r in jobs.vendor_cells(spark, base).collect()
    }
    assert got == brute.vendor_cells(table("cells"), table("snapshots"), table("categories"), table("bands"))
