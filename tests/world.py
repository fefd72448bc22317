"""A small made-up portfolio: deals, saved pages, categories, bands, layout and cells.

Every page, name and figure here is invented for the tests.  The pages cover
the awkward cases the jobs must handle: repeated labels and years, a longer
name listed first, a late capture that must lose, a failed capture, a chart
with a repeated label, a vendor page with the phone label last, a place
without an address, and an alternate directions layout.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ORIGIN = "https://map.example/place/o1"
OVERVIEW_URL = "https://metrofacts.example/zip-code/al/port-town/00734"
ECONOMY_URL = "https://metrofacts.example/economy/zip-code/al/port-town/00734"
HOUSING_URL = "https://metrofacts.example/housing/zip-code/al/port-town/00734"
CITY_POP_URL = "https://popcount.example/us-cities/Port-Town-AL-population"
COUNTY_POP_URL = "https://popcount.example/us-counties/AL/Lake-county-population"
CITY_CENSUS_URL = "https://census2k.example/city/AL/Port+Town"
COUNTY_CENSUS_URL = "https://census2k.example/county/AL/Lake"
EMPLOYMENT_URL = "https://areascore.example/Port+Town-AL/employment/"
CRIME_URL = "https://areascore.example/Port+Town-AL/crime/"
FACTS_URL = "https://quickstat.example/quickfacts/fact/table/US,AL/"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title></head><body>{body}<footer><p>filler</p></footer></body></html>"


PAGES = [
    # (kind, request_key, url, body)
    (
        "state_codes",
        "https://postalref.example/state-abbreviations",
        None,
        "<table class='sgmltable'><thead><tr><th>State/District</th><th>Postal Code</th></tr></thead>"
        "<tbody><tr><td>West Alpha</td><td>WA</td></tr><tr><td> Alpha </td><td>AL</td></tr>"
        "<tr><td>Alpha Again</td><td>AL</td></tr></tbody></table>",
    ),
    (
        "zip_overview",
        "00734",
        OVERVIEW_URL,
        "<div class='card-body container'><div class='row'>"
        "<div class='col-md-4 px-1'><p>Population<p> 12,345 <p>+1.0% since 2020<p>Unemployment<p>4.5%</div>"
        "<div class='col-md-4 px-1'><p>a<p>b<p>Median Home Price<p> $250,000 </div>"
        "<div class='col-md-4 px-1'><p>Median Age<p>38.5</div></div></div>",
    ),
    (
        "zip_economy",
        ECONOMY_URL,
        ECONOMY_URL,
        "<table id='econGrid'><tr><td>Household Income</td><td>$70,000</td></tr>"
        "<tr><td>Household Income</td><td>$1</td></tr><tr><td>Family Median Income</td><td>$80,000</td></tr></table>",
    ),
    (
        "zip_housing",
        HOUSING_URL,
        HOUSING_URL,
        "<table id='houseGrid'><tr><td>Home Appr. Last 12 months</td><td>5.0%</td></tr>"
        "<tr><td>Vacant For Rent</td><td>2.0%</td></tr></table>"
        "<div class='card'><p>x</p></div><div class='card'><script>new Plot({xAxis: {categories: "
        "['- 1 Bedroom Home or Apart...', '- 2 Bedroom Home or Apart...', '- 1 Bedroom Home or Apart...', 'Extra'],},"
        " series: [{data: [{y: 100}, {y: 200.50}, {y: 300},]}, {data: [{y: 9}]}]});</script></div>",
    ),
    (
        "city_population",
        CITY_POP_URL,
        CITY_POP_URL,
        "<div id='byPopulation'><table><thead><tr><th>Year</th><th>Population</th><th>Annual Growth Rate</th></tr></thead>"
        "<tbody><tr><td>2019</td><td>1,019</td><td> 1.9% </td></tr><tr><td>2019</td><td>9,999</td><td>9%</td></tr>"
        "<tr><td></td><td>5</td><td>5%</td></tr><tr><td>2018</td><td>1,018</td><td>1.8%</td></tr>"
        "<tr><td>2010</td><td>n/a</td><td>1.0%</td></tr><tr><td>2000</td><td>7</td><td>7%</td></tr></tbody></table></div>",
    ),
    (
        "county_population",
        COUNTY_POP_URL,
        COUNTY_POP_URL,
        "<div class='pop-table county-table'><table><thead><tr><th>Year</th><th>Population</th><th>Growth Rate</th></tr></thead>"
        "<tbody><tr><td>2010</td><td>20,010</td><td>2.1%</td></tr><tr><td>1990</td><td>19,990</td><td>0.5%</td></tr>"
        "</tbody></table></div>",
    ),
    (
        "census_2000",
        CITY_CENSUS_URL,
        CITY_CENSUS_URL,
        "<table class='data_table'><tr class='data_head'><td>Area</td><td>M</td><td>F</td><td>Total</td></tr>"
        "<tr class='data_body __total'><td>Port Town</td><td>1</td><td>2</td><td> 1,000 </td></tr></table>",
    ),
    (
        "census_2000",
        COUNTY_CENSUS_URL,
        COUNTY_CENSUS_URL,
        "<table class='data_table'><tr class='data_body __total'><td>Lake</td><td>1</td><td>2</td><td>20,000</td></tr></table>",
    ),
    (
        "employment",
        EMPLOYMENT_URL,
        EMPLOYMENT_URL,
        "<table class='av-default'><tr><td></td><td>Port Town</td><td>Alpha</td><td>National</td></tr>"
        "<tr><td>Unemployment rate</td><td> 3.0% </td><td>3.5%</td><td>3.7%</td></tr>"
        "<tr><td>Unemployment rate</td><td>9%</td><td>9%</td><td>9%</td></tr></table>",
    ),
    (
        "crime",
        CRIME_URL,
        CRIME_URL,
        "<div class='section spaced-out'><div class='twelve columns'><div class='table-overflow-container'>"
        "<table><tr class='summary'><td>Total</td><td>x</td><td>y</td><td>3,410 (estimate)</td><td> 2,000</td>"
        "<td>2,500</td></tr></table></div></div></div>",
    ),
    (
        "series_states",
        "https://econseries.example/region/states",
        "https://econseries.example/region/states",
        "<div class='states'><ul><li><a href='/region/state/wa'>West Alpha (2)</a></li>"
        "<li><a href='/region/state/al'>Alpha (1)</a></li></ul></div>",
    ),
    (
        "series_state",
        "https://econseries.example/region/state/al",
        "https://econseries.example/region/state/al",
        "<div class='region-links'><a href='https://econseries.example/region/state/al/counties'>Counties</a>"
        "<a href='/metros'>Metros</a></div>",
    ),
    (
        "series_counties",
        "https://econseries.example/region/state/al/counties",
        "https://econseries.example/region/state/al/counties",
        "<div class='counties'><ul><li><a href='https://econseries.example/region/county/9'>North Lake County, AL (0)</a>"
        "<li><a href='https://econseries.example/region/county/1'>Lake County, AL (1)</a></ul></div>",
    ),
    (
        "series_list",
        "https://econseries.example/region/county/9",
        "https://econseries.example/region/county/9",
        "<div class='series-title'><a href='https://econseries.example/series/P'>Population in North Lake</a></div>"
        "<div class='series-title'><a href='https://econseries.example/series/U'>Unemployment Rate in North Lake</a></div>",
    ),
    (
        "series_value",
        "https://econseries.example/series/U",
        "https://econseries.example/series/U?obs=latest",
        "<div><span class='obs-value'> 4.1 </span></div>",
    ),
    (
        "geo_suggestions",
        "AL\tport town",
        "https://quickstat.example/search?q=port+town",
        "<ul><li class='ui-menu-item'><div>Port Town County, Alpha</div></li>"
        "<li class='ui-menu-item'><div>Port Town city, Alpha</div></li></ul>",
    ),
    (
        "geo_suggestions",
        "AL\tlake",
        "https://quickstat.example/search?q=lake",
        "<ul><li class='ui-menu-item'><div>Lake city, Alpha</div></li>"
        "<li class='ui-menu-item'><div>Lake  County, Alpha</div></li></ul>",
    ),
    (
        "geo_facts",
        FACTS_URL + "\tport town\tlake",
        FACTS_URL,
        "<table class='type'><tr><th></th><th><div class='geo-box'>United States</div></th>"
        "<th><div class='geo-box'>Alpha</div></th><th><div class='geo-box'>Port Town County, Alpha</div></th>"
        "<th><div class='geo-box'> Lake County, Alpha </div></th></tr></table>"
        "<table class='type'><tbody data-topic='Income &amp; Poverty'><tr><td>a</td><td>1</td></tr>"
        "<tr><td>Median household income</td><td>$100</td><td>$200</td><td>$300</td><td>$400</td></tr></tbody>"
        "<tbody data-topic='Housing'><tr><td>0</td></tr><tr><td>1</td></tr><tr><td>2</td></tr>"
        "<tr><td>Median value</td><td>$1,000</td><td>$2,000</td><td>n/a</td><td>$4,000</td></tr>"
        "<tr><td>4</td></tr><tr><td>5</td></tr>"
        "<tr><td>Median gross rent</td><td>$10</td><td>$20</td><td>$30</td><td>$40</td></tr></tbody></table>",
    ),
    # Vendors: Electricians in 00734.
    (
        "vendor_search",
        "Electricians\t00734",
        "https://trade.example/search?e",
        "<div><a class='biz-link' href='/biz/1'>One</a><a class='biz-link' href='/biz/2'>Two</a>"
        "<a class='biz-link' href='/biz/3'>Three</a><a class='biz-link' href='/biz/4'>Four</a>"
        "<a class='biz-link' href='/biz/1'>One again</a></div>",
    ),
    (
        "vendor_detail",
        "https://trade.example/biz/1",
        "https://trade.example/biz/1",
        "<h1 class='biz-name'>Bright Co</h1><div class='biz-sidebar'><p>Phone number</p><p>(555) 111</p>"
        "<p>Phone number</p><p>(555) 112</p></div>",
    ),
    (
        "vendor_detail",
        "https://trade.example/biz/2",
        "https://trade.example/biz/2",
        "<h1 class='biz-name'>Volt Inc</h1><div class='biz-sidebar'><p>Phone number </p><p>(555) 221</p></div>",
    ),
    (
        "vendor_detail",
        "https://trade.example/biz/3",
        "https://trade.example/biz/3",
        "<h1 class='biz-name'>Bright Co</h1><div class='biz-sidebar'><p>x</p><p>Phone number</p><p>(555) 331</p></div>",
    ),
    (
        "vendor_detail",
        "https://trade.example/biz/4",
        "https://trade.example/biz/4",
        "<h1 class='biz-name'>Last Label</h1><div class='biz-sidebar'><p>(555) 441</p><p>Phone number</p></div>",
    ),
    # Places: one amenity with three results.
    ("origin_place", ORIGIN, ORIGIN, "<span class='place-address'> 1 Main St,  Port Town </span>"),
    (
        "place_search",
        ORIGIN + "\tTrain Stations",
        ORIGIN + "/search",
        "<a class='result-link' href='/place/p1'>p1</a><a class='result-link' href='/place/p2'>p2</a>"
        "<a class='result-link' href='/place/p3'>p3</a>",
    ),
    (
        "place_detail",
        "https://map.example/place/p1",
        "https://map.example/place/p1",
        "<h1 class='place-title'><span>Central Station</span></h1><div class='place-address'>2 Rail Rd</div>",
    ),
    (
        "place_detail",
        "https://map.example/place/p2",
        "https://map.example/place/p2",
        "<h1 class='place-title'><span>No Address Halt</span></h1>",
    ),
    (
        "place_detail",
        "https://map.example/place/p3",
        "https://map.example/place/p3",
        "<h1 class='place-title'><span>East Station</span></h1><div class='place-address'>3 East Rd</div>",
    ),
    (
        "directions",
        "https://map.example/place/p1\t1 Main St, Port Town",
        "https://map.example/dir/1",
        "<div id='section-directions-trip-0'><div><div><div><div>5 min</div><div><div> 2.5 mi </div></div></div></div></div></div>",
    ),
    (
        "directions",
        "https://map.example/place/p3\t1 Main St, Port Town",
        "https://map.example/dir/3",
        "<div id='section-directions-trip-0'><div><div>a</div><div>b</div><div><div><div>x</div><div>7 mi</div></div></div></div></div>",
    ),
    # Comparables: a repaired link's directions page.
    (
        "directions",
        "https://map.example/dir/5+Oak+St+Port+Town",
        "https://map.example/dir/5",
        "<div id='section-directions-trip-0'><div><div><div><div>1</div><div><div>9.9 mi</div></div></div></div></div></div>",
    ),
]

# Expected report values of the one valid deal.
EXPECTED_REPORT = {
    "deal_id": 1,
    "city": "Port Town",
    "state_code": "AL",
    "state_name": "Alpha",
    "zip": "00734",
    "county": "Lake",
    "population": "12,345",
    "population_growth": "+1.0% since 2020",
    "unemployment": "4.5%",
    "median_age": "38.5",
    "household_income": "$70,000",
    "family_income": "$80,000",
    "rent_1br": "300",
    "rent_2br": "200.50",
    "rent_3br": None,
    "home_price": "$250,000",
    "price_increase_1yr": "5.0%",
    "rental_availability": "2.0%",
    "overview_url": OVERVIEW_URL,
    "economy_url": ECONOMY_URL,
    "housing_url": HOUSING_URL,
    "city_pop_2000": 1000,
    "city_pop_2010": None,
    "city_pop_2018": 1018,
    "city_pop_2019": 1019,
    "city_census_url": CITY_CENSUS_URL,
    "city_population_url": CITY_POP_URL,
    "county_pop_1990": 19990,
    "county_pop_2000": 20000,
    "county_pop_2010": 20010,
    "county_pop_2018": None,
    "county_pop_2019": None,
    "county_census_url": COUNTY_CENSUS_URL,
    "county_population_url": COUNTY_POP_URL,
    "unemployment_city": "3.0%",
    "unemployment_county": "4.1%",
    "unemployment_state": "3.5%",
    "unemployment_nation": "3.7%",
    "employment_url": EMPLOYMENT_URL,
    "county_series_url": "https://econseries.example/series/U?obs=latest",
    "income_county": 400,
    "income_city": 300,
    "income_state": 200,
    "income_nation": 100,
    "home_value_county": 4000,
    "home_value_city": None,
    "home_value_state": 2000,
    "home_value_nation": 1000,
    "gross_rent_county": 40,
    "gross_rent_city": 30,
    "gross_rent_state": 20,
    "gross_rent_nation": 10,
    "facts_url": FACTS_URL,
    "crime_city": "3,410",
    "crime_state": " 2,000",
    "crime_nation": "2,500",
}


def snapshots_frame() -> pd.DataFrame:
    rows = []
    for i, (kind, key, url, body) in enumerate(PAGES):
        rows.append(
            dict(
                page_id=1000 + i,
                kind=kind,
                request_key=key,
                url=url or key,
                html=page(body),
                status=200,
                fetched_at=T0 + dt.timedelta(hours=i),
                ingested_at=T0 + dt.timedelta(hours=i),
            )
        )
    # An older capture of the overview arriving late: it must lose.
    rows.append(dict(rows[1], page_id=1, html=page("<div class='card-body container'><div class='row'></div></div>"),
                     fetched_at=T0 - dt.timedelta(days=3), ingested_at=T0 + dt.timedelta(days=40)))
    # A failed newer capture of the employment page: it must never replace.
    rows.append(dict(rows[8], page_id=2, html=None, status=500, fetched_at=T0 + dt.timedelta(days=9)))
    # A repeated delivery.
    rows.append(dict(rows[3]))
    return pd.DataFrame(rows)


def deals_frame() -> pd.DataFrame:
    return pd.DataFrame(
        [
            dict(deal_id=1, city="Port Town", state_code="AL", zip="734", county="Lake County", origin_url=ORIGIN),
            dict(deal_id=1, city="Port Town", state_code="AL", zip="734", county="Lake County", origin_url=ORIGIN),
            dict(deal_id=2, city="Port Town", state_code="al", zip="00734", county="Lake", origin_url=None),
            dict(deal_id=3, city="Port Town", state_code="AL", zip="00734", county=" ", origin_url=None),
            dict(deal_id=4, city=None, state_code="ZZ", zip=None, county=None, origin_url=None),
        ]
    )


def categories_frame() -> pd.DataFrame:
    return pd.DataFrame(
        [
            dict(category="Electricians", job="vendors", category_pos=0),
            dict(category="Local surveyors", job="vendors", category_pos=1),
            dict(category="Train Stations", job="places", category_pos=0),
            dict(category="Parks", job="places", category_pos=1),
        ]
    )


def bands_frame() -> pd.DataFrame:
    return pd.DataFrame([dict(category="Electricians", start_row=15, end_row=16)])


def cells_frame() -> pd.DataFrame:
    def cell(wb, sheet, r, c, v, t="text", h=None):
        return dict(workbook_id=wb, sheet=sheet, row_no=r, col_no=c, value=v, value_type=t, hyperlink=h)

    comps = "comps/a.xlsx"
    intake = "deals/a.xlsx"
    return pd.DataFrame(
        [
            cell(comps, "Lots", 1, 15, "Link"),
            cell(comps, "Lots", 2, 13, "old"),
            cell(comps, "Lots", 2, 15, "https://map.example/dir/5+Oak+St+#12+Port+Town"),
            cell(comps, "Lots", 3, 15, "https://map.example/dir/x#top"),
            cell(comps, "Lots", 4, 15, "12", "number"),
            cell(comps, "Lots", 5, 15, "https://map.example/dir/none"),
            cell(comps, "Lots", 6, 15, ""),
            cell(intake, "01. Initial Deal Review", 9, 3, "Port Town"),
            cell(intake, "01. Initial Deal Review", 10, 3, "AL"),
            cell(intake, "01. Initial Deal Review", 11, 3, "734", "number"),
            cell(intake, "01. Initial Deal Review", 12, 3, "Lake County"),
            cell(intake, "02. Demographics", 12, 4, "old value"),
            cell(intake, "02. Demographics", 99, 1, "kept"),
            cell(intake, "DEMO", 15, 12, "Site", "text", "https://old.example"),
            cell(intake, "DEMO", 30, 2, "stays"),
        ]
    )


def layout_frame() -> pd.DataFrame:
    return pd.DataFrame(
        [
            dict(address="D12", sheet="02. Demographics", row_no=12, col_no=4, field="population", link_label=None),
            dict(address="D25", sheet="02. Demographics", row_no=25, col_no=4, field="city_pop_2000", link_label=None),
            dict(address="D27", sheet="02. Demographics", row_no=27, col_no=4, field="city_pop_2010", link_label=None),
            dict(address="F25", sheet="02. Demographics", row_no=25, col_no=6, field="city_census_url", link_label="Link"),
            dict(address="H14", sheet="02. Demographics", row_no=14, col_no=8, field="rent_3br", link_label=None),
        ]
    )


def write_world(spark, folder: str) -> str:
    """Write the world's tables as Parquet under ``folder`` with the declared schemas."""
    from dealscope.sources.tables import SCHEMAS

    frames = {
        "deals": deals_frame(),
        "snapshots": snapshots_frame(),
        "cells": cells_frame(),
        "categories": categories_frame(),
        "bands": bands_frame(),
        "layout": layout_frame(),
    }
    for name, frame in frames.items():
        spark.createDataFrame(frame, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
