"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``deals``, ``snapshots``, ``cells``, ``categories``, ``bands``,
``layout`` as Parquet) and returns its result DataFrame.

These are the entry points a scheduler or notebook calls.  They read the tables
with declared schemas, extract page facts once per job, and hand DataFrames to
the operators in ``dealscope.operators`` and ``dealscope.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import functions as fn
from dealscope.operators import extract as ex
from dealscope.operators import tables as tb
from dealscope.operators.joins import merge_cells as merge_cells_op
from dealscope.operators.pages import TABLE_KINDS
from dealscope.plans import coverage
from dealscope.plans import deals as dl
from dealscope.plans import demographics as dm
from dealscope.plans import market as mk
from dealscope.plans import places as pl
from dealscope.plans import searches as se
from dealscope.plans import vendors as vd
from dealscope.plans import workbooks as wb
from dealscope.plans.history import figure_history as figures_over_time
from dealscope.plans.neighbours import nearest_deals
from dealscope.plans.portfolio import run_portfolio
from dealscope.plans.refresh import changed_figures, changed_pages, refresh_facts, refresh_report
from dealscope.plans.selectors import captures_with_element
from dealscope.session import fresh_dir, materialize, ship_package
from dealscope.sources import snapshots as sn
from dealscope.sources import sinks
from dealscope.sources.workbook_writer import save_workbooks as write_workbooks
from dealscope.sources.workbooks import decode_workbooks
from dealscope.sources.tables import Tables, table_path
from dealscope.streaming.pages import (
    read_reports,
    read_stream_table,
    stream_current_pages,
    stream_deal_reports,
)

# Captures ingested from this instant on form the later batch of the merge jobs.
BATCH_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Page kinds the vendor job reads.
VENDOR_KINDS = ("state_codes", "vendor_search", "vendor_detail")


def _setup(spark: SparkSession, base: str) -> Tables:
    ship_package(spark)
    return Tables(spark, base)


def _facts(t: Tables, kinds) -> DataFrame:
    return ex.current_facts(t.snapshots, kinds)


# Page kinds that lead to a county's unemployment series.
SERIES_KINDS = ("series_states", "series_state", "series_counties", "series_list", "series_value")


def _demographics_inputs(spark: SparkSession, base: str, *kinds: str):
    """The resolved deals and the facts of the page kinds a job reads (all by default)."""
    t = _setup(spark, base)
    facts = _facts(t, ("state_codes", *kinds) if kinds else dm.DEMOGRAPHICS_KINDS)
    return materialize(dl.resolve_state(t.deals, facts)), facts


def _publish(spark: SparkSession, name: str, result: DataFrame, errors: DataFrame | None = None) -> DataFrame:
    """Write a job's result (and its errors table) as Parquet under a fresh work
    folder and return the written result."""
    out = fresh_dir(spark, name)
    sinks.write_report(result, out)
    if errors is not None:
        sinks.write_report(errors, fresh_dir(spark, f"{name}_errors"))
    return spark.read.parquet(out)


# ----------------------------------------------------------------------- deals

def resolve_state(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct deal with its state name, cleaned fields and validity;
    invalid deals are also written to an errors table."""
    t = _setup(spark, base)
    resolved = materialize(dl.resolve_state(t.deals, _facts(t, ["state_codes"])))
    return _publish(spark, "resolved_deals", resolved, dl.deal_errors(resolved))


def clean_county(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct deal's county with the word 'County' removed."""
    t = _setup(spark, base)
    return dl.distinct_deals(t.deals).select("deal_id", "county", fn.clean_county("county").alias("county_clean"))


def source_urls(spark: SparkSession, base: str) -> DataFrame:
    """The seven request addresses of the demographics sections per valid deal."""
    t = _setup(spark, base)
    resolved = dl.resolve_state(t.deals, _facts(t, ["state_codes"]))
    return dl.source_urls(dl.valid_deals(resolved))


def missing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages each valid deal's report needs that have no usable capture."""
    t = _setup(spark, base)
    resolved = dl.resolve_state(t.deals, _facts(t, ["state_codes"]))
    return dm.missing_pages(resolved, ex.current_pages_unparsed(t.snapshots))


# ------------------------------------------------------------------ extraction

def extract_elements(spark: SparkSession, base: str) -> DataFrame:
    """Selected elements of every current page, one row each."""
    t = _setup(spark, base)
    return ex.extract_elements(_facts(t, ["zip_overview", "vendor_detail", "geo_suggestions", "geo_facts"]))


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Result links of every current search and listing page."""
    t = _setup(spark, base)
    kinds = ["vendor_search", "place_search", "series_states", "series_counties", "series_state", "series_list"]
    return ex.extract_links(_facts(t, kinds))


def extract_tables(spark: SparkSession, base: str) -> DataFrame:
    """Body cells of the main data table of every current table page; pages that cannot
    be parsed go to an errors table."""
    t = _setup(spark, base)
    facts = _facts(t, TABLE_KINDS)
    return _publish(spark, "page_tables", ex.extract_tables(facts), ex.page_errors(facts))


def extract_chart_series(spark: SparkSession, base: str) -> DataFrame:
    """Rent chart labels and first-series values of every current housing page;
    scripts whose lists cannot be read go to an errors table."""
    t = _setup(spark, base)
    facts = _facts(t, ["zip_housing"])
    return _publish(spark, "chart_series", ex.extract_chart_series(facts), ex.chart_errors(facts))


def first_present(spark: SparkSession, base: str) -> DataFrame:
    """Travel distance of every current directions page."""
    t = _setup(spark, base)
    return ex.first_present(_facts(t, ["directions"]))


def section_urls(spark: SparkSession, base: str) -> DataFrame:
    """Economy and housing addresses of every current ZIP overview page."""
    t = _setup(spark, base)
    pages = ex.current_pages_unparsed(t.snapshots, ["zip_overview"])
    economy, housing = fn.section_urls(F.col("url"))
    return pages.select("page_id", "url", economy.alias("economy_url"), housing.alias("housing_url"))


# ----------------------------------------------------------- table operators

def conform_columns(spark: SparkSession, base: str) -> DataFrame:
    """Population tables in one shape: year, population, growth rate."""
    t = _setup(spark, base)
    return tb.conform_columns(_facts(t, ["city_population", "county_population"])).drop("kind")


def filter_years(spark: SparkSession, base: str) -> DataFrame:
    """Population rows of the report years."""
    t = _setup(spark, base)
    return tb.filter_years(tb.conform_columns(_facts(t, ["city_population", "county_population"])))


def first_match(spark: SparkSession, base: str) -> DataFrame:
    """The first table row of each report year on every population page."""
    t = _setup(spark, base)
    return tb.first_year_rows(_facts(t, ["city_population", "county_population"]))


def lookup_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Labelled figures of the economy, housing and employment tables."""
    t = _setup(spark, base)
    return tb.lookup_by_label(_facts(t, ["zip_economy", "zip_housing", "employment"]))


def pick_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Overview paragraphs, census totals and crime cells named by position."""
    t = _setup(spark, base)
    return tb.pick_by_position(_facts(t, ["zip_overview", "census_2000", "crime"]))


def parse_amount(spark: SparkSession, base: str) -> DataFrame:
    """Every data table cell with its text read as a whole number."""
    t = _setup(spark, base)
    return tb.parse_amounts(_facts(t, TABLE_KINDS))


def clean_label(spark: SparkSession, base: str) -> DataFrame:
    """Every rent chart label with dashes and dots deleted, trimmed."""
    charts = extract_chart_series(spark, base)
    return charts.select("page_id", F.posexplode("labels").alias("pos", "label")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "label", fn.clean_label("label").alias("cleaned")
    )


def zip_to_map(spark: SparkSession, base: str) -> DataFrame:
    """Every rent chart's cleaned labels paired with its values, last repeat winning."""
    charts = extract_chart_series(spark, base)
    paired = charts.select(
        "page_id", fn.zip_to_map(F.transform("labels", lambda x: fn.clean_label(x)), F.col("amounts")).alias("m")
    )
    return paired.select("page_id", F.explode("m").alias("label", "amount"))


def match_key(spark: SparkSession, base: str) -> DataFrame:
    """Comparison key of every state and county list link."""
    t = _setup(spark, base)
    links = ex.extract_links(_facts(t, ["series_states", "series_counties"]))
    return links.select("page_id", "pos", "text", fn.match_key("text").alias("key"))


def first_token(spark: SparkSession, base: str) -> DataFrame:
    """The city crime figure of every crime page, up to its first space."""
    t = _setup(spark, base)
    cells = _facts(t, ["crime"]).filter((F.col("field") == "crime_td") & (F.col("pos") == 3))
    return cells.select("page_id", "text", fn.first_token("text").alias("token"))


def percent_suffix(spark: SparkSession, base: str) -> DataFrame:
    """The county unemployment figure of every series value page, with '%'."""
    t = _setup(spark, base)
    facts = _facts(t, ["series_value"])
    pages = facts.filter(F.col("field") == "#page").select("page_id")
    values = facts.filter(F.col("field") == "obs_value").select("page_id", F.col("text").alias("value"))
    return pages.join(values, "page_id", "left").select("page_id", "value", fn.percent_suffix("value").alias("rate"))


# ------------------------------------------------------------- demographics

def zip_summary(spark: SparkSession, base: str) -> DataFrame:
    """ZIP-level market figures per valid deal."""
    return dm.zip_summary(*_demographics_inputs(spark, base, "zip_overview", "zip_economy", "zip_housing"))


def city_population(spark: SparkSession, base: str) -> DataFrame:
    """City population and growth per report year per valid deal."""
    return dm.city_population(*_demographics_inputs(spark, base, "city_population", "census_2000"))


def county_population(spark: SparkSession, base: str) -> DataFrame:
    """County population and growth per report year per valid deal."""
    return dm.county_population(*_demographics_inputs(spark, base, "county_population", "census_2000"))


def append_census_year(spark: SparkSession, base: str) -> DataFrame:
    """City and county yearly series with their census year, in one table."""
    return dm.append_census_year(*_demographics_inputs(spark, base, "city_population", "county_population", "census_2000"))


def pivot_years(spark: SparkSession, base: str) -> DataFrame:
    """Population series pivoted to one column per report year."""
    return dm.population_pivot(*_demographics_inputs(spark, base, "city_population", "county_population", "census_2000"))


def match_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Each valid deal's state entry on the series site's state list."""
    return dm.match_normalized(*_demographics_inputs(spark, base, "series_states"))


def match_contains(spark: SparkSession, base: str) -> DataFrame:
    """Each valid deal's county entry on its state's county list."""
    return dm.match_contains(*_demographics_inputs(spark, base, *SERIES_KINDS))


def resolve_county_series(spark: SparkSession, base: str) -> DataFrame:
    """The series-site walk to each valid deal's county unemployment series."""
    return dm.resolve_county_series(*_demographics_inputs(spark, base, *SERIES_KINDS))


def unemployment_rates(spark: SparkSession, base: str) -> DataFrame:
    """City, county, state and national unemployment per valid deal."""
    return dm.unemployment_rates(*_demographics_inputs(spark, base, "employment", *SERIES_KINDS))


def match_all_terms(spark: SparkSession, base: str) -> DataFrame:
    """Matched city and county place labels per valid deal."""
    return dm.match_all_terms(*_demographics_inputs(spark, base, "geo_suggestions"))


def lookup_geo_metric(spark: SparkSession, base: str) -> DataFrame:
    """Income, home value and rent per valid deal, metric and level."""
    return dm.lookup_geo_metric(*_demographics_inputs(spark, base, "geo_suggestions", "geo_facts"))


def income_housing(spark: SparkSession, base: str) -> DataFrame:
    """Income, home value and rent at four levels per valid deal."""
    return dm.income_housing(*_demographics_inputs(spark, base, "geo_suggestions", "geo_facts"))


def crime_rates(spark: SparkSession, base: str) -> DataFrame:
    """City, state and national crime figures per valid deal."""
    return dm.crime_rates(*_demographics_inputs(spark, base, "crime"))


def demographics_report(spark: SparkSession, base: str) -> DataFrame:
    """The wide demographics report, one row per valid deal, written with its errors
    table (invalid deals, missing figures and pages that cannot be parsed)."""
    resolved, facts = _demographics_inputs(spark, base)
    by_place = dm.reported_places(resolved, facts)
    errors = dm.report_errors(resolved, facts, by_place).unionByName(ex.page_errors(facts))
    return _publish(spark, "demographics_report", dm.demographics_report(resolved, facts, by_place=by_place), errors)


def demographics_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every deal the demographics report leaves out and every figure missing from it,
    with the first step that failed."""
    return dm.report_errors(*_demographics_inputs(spark, base))


def report_changes(spark: SparkSession, base: str, since: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Market figures of each deal's report that changed with the captures ingested from
    ``since`` on, old value beside new."""
    t = _setup(spark, base)
    before, after = (ex.current_facts(part, dm.DEMOGRAPHICS_KINDS) for part in sn.split_by_ingestion(t.snapshots, since))
    now = ex.merged_facts(before, after, t.snapshots)
    old, new = (dm.demographics_report(dl.resolve_state(t.deals, facts), facts) for facts in (before, now))
    return changed_figures(old, new)


def figure_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value that each figure of a deal's report has had, and from when to when."""
    t = _setup(spark, base)
    return figures_over_time(t.deals, t.snapshots)


# ------------------------------------------------------------------ vendors


def expand_categories(spark: SparkSession, base: str) -> DataFrame:
    """Every search each deal needs: one per trade and, with a parcel link, one per amenity."""
    t = _setup(spark, base)
    resolved = dl.resolve_state(t.deals, _facts(t, ["state_codes"]))
    return se.expand_categories(resolved, t.categories)


def count_results(spark: SparkSession, base: str) -> DataFrame:
    """Result links per needed search, flagging empty or unsaved searches."""
    t = _setup(spark, base)
    facts = _facts(t, ["state_codes", "vendor_search", "place_search"])
    return se.count_results(dl.resolve_state(t.deals, facts), t.categories, facts)


def follow_links(spark: SparkSession, base: str) -> DataFrame:
    """Every result link of every saved search with the detail page it leads to."""
    t = _setup(spark, base)
    details = ex.current_pages_unparsed(t.snapshots, ["vendor_detail", "place_detail"])
    searches = _facts(t, ["vendor_search", "place_search"])
    return se.follow_search_links(searches.unionByName(details, allowMissingColumns=True))


def value_after_label(spark: SparkSession, base: str) -> DataFrame:
    """Phone candidates: the paragraph after each exact 'Phone number' paragraph."""
    t = _setup(spark, base)
    return vd.value_after_label(_facts(t, ["vendor_detail"]))


def dedupe_vendors(spark: SparkSession, base: str) -> DataFrame:
    """One vendor per ZIP, trade and exact name."""
    t = _setup(spark, base)
    candidates, _ = vd.vendor_candidates(_facts(t, ["vendor_search", "vendor_detail"]))
    return vd.dedupe_vendors(candidates)


def cap_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Each trade's first vendors up to its band's capacity, on sheet rows."""
    t = _setup(spark, base)
    candidates, _ = vd.vendor_candidates(_facts(t, ["vendor_search", "vendor_detail"]))
    return vd.cap_per_category(vd.dedupe_vendors(candidates), t.bands)


def vendor_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every deal's capped vendor directory, written with its errors table."""
    t = _setup(spark, base)
    facts = _facts(t, VENDOR_KINDS)
    directory = vd.vendor_directory(dl.resolve_state(t.deals, facts), facts, t.categories, t.bands)
    return _publish(spark, "vendor_directory", directory, vd.vendor_errors(facts))


def vendor_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every vendor search result of the deals' ZIPs without a detail page, name or phone,
    with the first reason."""
    t = _setup(spark, base)
    facts = _facts(t, VENDOR_KINDS)
    return vd.failed_links(dl.resolve_state(t.deals, facts), facts, t.categories)


# ------------------------------------------------------------------- places

def number_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every deal's place search results numbered as sheet rows from row 2."""
    t = _setup(spark, base)
    return pl.number_rows(t.deals, _facts(t, ["place_search"]), t.categories)


def nearby_places(spark: SparkSession, base: str) -> DataFrame:
    """Amenities near each parcel with name, address and travel distance, written
    with one error row per dropped link."""
    t = _setup(spark, base)
    facts = _facts(t, pl.PLACE_KINDS)
    places = pl.nearby_places(t.deals, facts, t.categories)
    return _publish(spark, "nearby_places", places, pl.quarantine_failures(t.deals, facts, t.categories))


def quarantine_failures(spark: SparkSession, base: str) -> DataFrame:
    """Error rows for place links missing a page, name, address or distance."""
    t = _setup(spark, base)
    return pl.quarantine_failures(t.deals, _facts(t, pl.PLACE_KINDS), t.categories)


def flatten_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each deal's places nested by amenity, flattened back to one row per record."""
    return pl.flatten_groups(nearby_places(spark, base))


def places_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each deal's places as cells of sheet 'output', written as Parquet."""
    return _publish(spark, "places_cells", pl.places_cells(nearby_places(spark, base)))


# --------------------------------------------------------------- workbooks

def deal_inputs(spark: SparkSession, base: str) -> DataFrame:
    """One deal per intake workbook, read from its four address cells."""
    t = _setup(spark, base)
    return wb.deal_inputs(t.cells)


def deal_intake(spark: SparkSession, base: str) -> DataFrame:
    """Validated, cleaned intake deals with state names, written as the new deals
    table; unusable workbooks go to an errors table."""
    t = _setup(spark, base)
    facts = _facts(t, ["state_codes"])
    return _publish(spark, "intake_deals", wb.deal_intake(t.cells, facts), wb.intake_errors(t.cells, facts))


def filter_linked_rows(spark: SparkSession, base: str) -> DataFrame:
    """Comparables rows that carry a map link in column O."""
    t = _setup(spark, base)
    return wb.filter_linked_rows(t.cells)


def repair_map_link(spark: SparkSession, base: str) -> DataFrame:
    """Every comparables text link with its repaired form."""
    t = _setup(spark, base)
    return wb.repaired_links(t.cells)


def comp_distances(spark: SparkSession, base: str) -> DataFrame:
    """All cells with each linked comparables row's distance written to column M,
    as a Parquet cell table, with errors for malformed, numeric and unresolved links."""
    t = _setup(spark, base)
    facts = _facts(t, ["directions"])
    return _publish(spark, "comp_cells", wb.comp_distances(t.cells, facts), wb.comp_errors(t.cells, facts))


def comp_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every comparables row whose map link is malformed or numeric or leads to no distance."""
    t = _setup(spark, base)
    return wb.failed_comps(t.cells, _facts(t, ["directions"]))


def ingest_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """The cells of every uploaded workbook file; unreadable files go to an errors table."""
    ship_package(spark)
    cells, errors = decode_workbooks(spark.read.parquet(table_path(base, "workbook_files")))
    return _publish(spark, "workbook_cells", cells, errors)


def _intake_report(t: Tables):
    facts = _facts(t, dm.DEMOGRAPHICS_KINDS)
    intake = wb.deal_intake(t.cells, facts)
    resolved = dl.resolve_state(wb.intake_as_deals(intake), facts)
    return intake, dm.demographics_report(resolved, facts)


def layout_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each deal's report laid onto the 68 cells of the demographics sheet."""
    t = _setup(spark, base)
    report = dm.demographics_report(*_demographics_inputs(spark, base))
    return wb.layout_cells(report, t.layout)


def merge_cells(spark: SparkSession, base: str) -> DataFrame:
    """The whole cells table after merging the intake workbooks' report cells."""
    t = _setup(spark, base)
    intake, report = _intake_report(t)
    updates = wb.demographics_updates(intake, report, t.layout)
    return merge_cells_op(t.cells, updates)


def demographics_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each intake workbook's demographics sheet after merging its report cells."""
    t = _setup(spark, base)
    intake, report = _intake_report(t)
    updates = wb.demographics_updates(intake, report, t.layout)
    return _publish(spark, "demographics_cells", wb.merged_sheet(t.cells, updates, intake, "02. Demographics"))


def save_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """One ``.xlsx`` file per workbook, with the demographics, vendors and distances the jobs
    found filled in; the cells as read back from the files.  Workbooks beyond the limits of
    the format go to an errors table."""
    t = _setup(spark, base)
    facts = _facts(t, (*dm.DEMOGRAPHICS_KINDS, "vendor_search", "vendor_detail", "directions"))
    intake = materialize(wb.deal_intake(t.cells, facts))
    resolved = materialize(dl.resolve_state(wb.intake_as_deals(intake), facts))
    cells = t.cells
    for updates in (
        wb.demographics_updates(intake, dm.demographics_report(resolved, facts), t.layout),
        wb.vendor_updates(t.cells, intake, vd.vendor_directory(resolved, facts, t.categories, t.bands)),
        wb.comp_updates(t.cells, facts),
    ):
        cells = materialize(merge_cells_op(cells, updates))
    saved, errors = write_workbooks(cells, fresh_dir(spark, "workbooks"))
    return _publish(spark, "saved_cells", saved, errors)


def vendor_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each intake workbook's vendor sheet after writing its vendor directory."""
    t = _setup(spark, base)
    facts = _facts(t, VENDOR_KINDS)
    intake = wb.deal_intake(t.cells, facts)
    resolved = dl.resolve_state(wb.intake_as_deals(intake), facts)
    directory = vd.vendor_directory(resolved, facts, t.categories, t.bands)
    updates = wb.vendor_updates(t.cells, intake, directory)
    return _publish(spark, "vendor_cells", wb.merged_sheet(t.cells, updates, intake, "DEMO"))


# ---------------------------------------------------------------- summaries


def lot_prices(spark: SparkSession, base: str) -> DataFrame:
    """Lowest, median and highest price per acre of the comparables' lots in each city."""
    return mk.lot_prices(_setup(spark, base).cells)


def deal_valuation(spark: SparkSession, base: str) -> DataFrame:
    """What each intake deal's land is worth by the asking prices of similar lots in its state."""
    return mk.deal_valuation(_setup(spark, base).cells)


def market_standing(spark: SparkSession, base: str) -> DataFrame:
    """How many deals have a lower or higher value in each figure of a deal's report."""
    resolved, facts = _demographics_inputs(spark, base)
    return mk.market_standing(resolved, dm.reported_places(resolved, facts))


def nearby_deals(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other parcels of every parcel with coordinates in its map link."""
    return nearest_deals(_setup(spark, base).deals)


def selector_health(spark: SparkSession, base: str) -> DataFrame:
    """Per page kind and week, how many captures still hold the element the jobs read."""
    return captures_with_element(_setup(spark, base).snapshots)


def vendor_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Every contractor near the deals once, by phone number, with trades and deals served."""
    t = _setup(spark, base)
    facts = _facts(t, VENDOR_KINDS)
    return mk.vendor_contacts(dl.resolve_state(t.deals, facts), facts, t.categories)


def nearest_amenities(spark: SparkSession, base: str) -> DataFrame:
    """The nearest place of each amenity, and how many there are, for every parcel."""
    t = _setup(spark, base)
    facts = _facts(t, pl.PLACE_KINDS)
    places = pl.nearby_places(t.deals, facts, t.categories)
    return mk.nearest_amenities(t.deals, facts, t.categories, places)


# ------------------------------------------------------------ capture log


def scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Usable captures of every kind, read with the declared schema, once each."""
    ship_package(spark)
    return sn.scan_pages(spark, table_path(base, "snapshots"))


def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The current page of every (kind, request_key), written as a Parquet table
    partitioned by kind and read back."""
    t = _setup(spark, base)
    out = fresh_dir(spark, "current_pages")
    sn.write_current_pages(sn.latest_pages(t.snapshots), out)
    return sn.read_current_pages(spark, out)


def snapshot_merge(spark: SparkSession, base: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Build the current-page table from captures ingested before ``cutoff``, then
    upsert every later capture into it in place (twice, to show idempotence)."""
    t = _setup(spark, base)
    before, after = sn.split_by_ingestion(t.snapshots, cutoff)
    table = fresh_dir(spark, "current_pages")
    sn.write_current_pages(sn.latest_pages(before), table)
    sn.upsert_current_pages(spark, table, after)
    return sn.upsert_current_pages(spark, table, after)


def write_report(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Write the resolved deal list to a folder, replacing earlier output, and read it back."""
    out = fresh_dir(spark, "resolved_deals")
    resolved = resolve_state(spark, base)
    sinks.write_report(resolved, out, fmt)
    sinks.write_report(resolved, out, fmt)
    return sinks.read_report(spark, out, resolved.schema, fmt)


def report_refresh(spark: SparkSession, base: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Refresh a stored report (built from captures ingested before ``cutoff``) with
    every later capture: merge them into the current-page table, recompute the
    deals whose pages changed, upsert their rows, and return the stored report."""
    t = _setup(spark, base)
    before, after = sn.split_by_ingestion(t.snapshots, cutoff)
    table = fresh_dir(spark, "current_pages")
    sn.write_current_pages(sn.latest_pages(before), table)

    report_dir = fresh_dir(spark, "report")
    stored_facts = ex.current_facts(before, dm.DEMOGRAPHICS_KINDS)
    report = dm.demographics_report(dl.resolve_state(t.deals, stored_facts), stored_facts)
    report.write.mode("overwrite").parquet(report_dir)

    # Keep the old keys and ids before the table is changed in place.
    old = materialize(sn.read_current_pages(spark, table).select("kind", "request_key", "page_id"))
    new = sn.upsert_current_pages(spark, table, after)
    changed = materialize(changed_pages(old, new))
    facts = refresh_facts(stored_facts, new, changed)
    # The refreshed report takes the stored one's place when it is complete.
    sinks.write_report(refresh_report(spark.read.parquet(report_dir), t.deals, facts, changed), report_dir)
    return spark.read.parquet(report_dir)


# --------------------------------------------------------------- streaming

def snapshot_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keep the current-page table up to date from the capture log read as a
    stream, then return it."""
    ship_package(spark)
    table = fresh_dir(spark, "stream_pages")
    stream_current_pages(spark, table_path(base, "snapshots"), table, fresh_dir(spark, "stream_pages_checkpoint"))
    return read_stream_table(spark, table)


def deal_report_stream(spark: SparkSession, base: str) -> DataFrame:
    """Report each deal of the deal register, read as a stream, once; return all
    report rows written."""
    t = _setup(spark, base)
    facts = _facts(t, dm.DEMOGRAPHICS_KINDS)
    # Sections that depend on pages alone are built once for the whole stream.
    sections = {key: materialize(df) for key, df in dm.page_sections(facts).items()}

    def report_of(new_deals: DataFrame) -> DataFrame:
        return dm.demographics_report(dl.resolve_state(new_deals, facts), facts, sections)

    out = fresh_dir(spark, "deal_reports")
    stream_deal_reports(spark, table_path(base, "deals"), out, fresh_dir(spark, "deal_reports_checkpoint"), report_of)
    schema = report_of(t.deals.limit(0)).schema
    return read_reports(spark, out, schema)


def portfolio_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the demographics, vendor, nearby-places and comparables jobs for the
    whole portfolio, write every output and its errors, and list what was written."""
    ship_package(spark)
    return run_portfolio(spark, base, fresh_dir(spark, "portfolio"))


def page_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per page kind the jobs need: how many needed pages are current, failed or
    were never captured."""
    t = _setup(spark, base)
    resolved = dl.resolve_state(t.deals, _facts(t, ["state_codes"]))
    return coverage.page_coverage(resolved, t.categories, t.snapshots)
