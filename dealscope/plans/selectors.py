"""Whether saved pages still hold the elements the jobs read: a site that changes its markup shows here."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators import markup as m
from dealscope.operators.extract import usable_captures
from dealscope.session import ship_package

# The element each page kind is read by: a tag with a class (.) or an id (#).
SELECTORS = {
    "state_codes": "table.sgmltable",
    "zip_overview": "div.card-body",
    "zip_economy": "table#econGrid",
    "zip_housing": "table#houseGrid",
    "city_population": "div#byPopulation",
    "county_population": "div.county-table",
    "census_2000": "table.data_table",
    "employment": "table.av-default",
    "crime": "tr.summary",
    "series_states": "div.states",
    "series_state": "div.region-links",
    "series_counties": "div.counties",
    "series_list": "div.series-title",
    "series_value": "span.obs-value",
    "geo_suggestions": "li.ui-menu-item",
    "geo_facts": "div.geo-box",
    "vendor_search": "a.biz-link",
    "vendor_detail": "h1.biz-name",
    "origin_place": "span.place-address",
    "place_search": "a.result-link",
    "place_detail": "h1.place-title",
    "directions": "#section-directions-trip-0",
}


def holds(html: str, selector: str) -> bool:
    """Whether a page has an element for a selector; a page that cannot be parsed has none."""
    tag, mark, name = selector.partition("#") if "#" in selector else selector.partition(".")
    wanted = m.tag_id(tag or None, name) if mark == "#" else m.tag_class(tag, name)
    try:
        return m.parse(html).find(wanted) is not None
    except (AssertionError, ValueError):
        return False


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = batch.column("kind").to_pylist()
        found = [holds(html.as_py(), SELECTORS[kind]) for html, kind in zip(batch.column("html"), kinds)]
        columns = [batch.column("page_id"), batch.column("kind"), batch.column("week"), pa.array(found, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "kind", "week", "found"])


def captures_with_element(snapshots: DataFrame) -> DataFrame:
    """Per page kind and week (its Monday, in UTC): the usable ``captures``, old ones too,
    and how many were ``found`` to hold the kind's element."""
    ship_package(snapshots.sparkSession)
    day = F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    pages = usable_captures(snapshots, SELECTORS).select("page_id", "kind", monday.alias("week"), "html")
    judged = pages.mapInArrow(_judged, "page_id long, kind string, week date, found boolean").distinct()
    return judged.groupBy("kind", "week").agg(F.count("*").alias("captures"), F.count_if("found").alias("found"))
