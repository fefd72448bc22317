"""The demographics job: ZIP summary, population series, unemployment, income and
housing, crime, and the wide per-deal report.

Every section is computed once per *place* (a ZIP, a city, a county or a page
address) from the current-page facts, and only then joined to the deals that
share that place.  Deal tables can be large and heavily skewed towards a few
places; the place tables are small.  Adaptive execution turns those joins into
broadcasts when the place side is measured small, and splits skewed deal
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import (
    clean_label,
    clean_text,
    first_token,
    match_key,
    parse_amount,
    percent_suffix,
    section_urls,
    strip,
    zip_to_map,
)
from dealscope.operators.extract import extract_chart_series
from dealscope.operators.pages import FACTS_METRICS
from dealscope.operators.tables import (
    POPULATION_COLUMNS,
    first_year_rows,
    lookup_by_label,
    pick_by_position,
    pivot_years,
)
from dealscope.plans.deals import build_url, deal_errors, join_key, valid_deals, with_source_urls
from dealscope.session import materialize

# Page kinds the demographics job reads.
DEMOGRAPHICS_KINDS = (
    "state_codes",
    "zip_overview",
    "zip_economy",
    "zip_housing",
    "city_population",
    "county_population",
    "census_2000",
    "employment",
    "crime",
    "series_states",
    "series_state",
    "series_counties",
    "series_list",
    "series_value",
    "geo_suggestions",
    "geo_facts",
)


def _pages(facts: DataFrame, kind: str) -> DataFrame:
    """Current pages of a kind: (page_id, request_key, url)."""
    return facts.filter((F.col("kind") == kind) & (F.col("field") == "#page")).select(
        "page_id", "request_key", "url"
    )


def _field(facts: DataFrame, kind: str, field: str) -> DataFrame:
    return facts.filter((F.col("kind") == kind) & (F.col("field") == field))


# --------------------------------------------------------------------------- ZIP summary

ZIP_SUMMARY_COLUMNS = [
    "deal_id",
    "population",
    "population_growth",
    "unemployment",
    "median_age",
    "household_income",
    "family_income",
    "rent_1br",
    "rent_2br",
    "rent_3br",
    "home_price",
    "price_increase_1yr",
    "rental_availability",
    "overview_url",
    "economy_url",
    "housing_url",
]


def zip_pages(facts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The figures of each overview, economy and housing page, keyed by its request key
    (``zip_clean``, ``economy_url`` and ``housing_url``)."""
    picks = pick_by_position(facts.filter(F.col("kind") == "zip_overview"))
    overview_values = picks.groupBy("page_id").agg(
        *[F.max(F.when(F.col("field") == name, F.col("value"))).alias(name) for name in config.OVERVIEW_POSITIONS]
    )
    economy, housing = section_urls(F.col("url"))
    overview = (
        _pages(facts, "zip_overview")
        .join(overview_values, "page_id", "left")
        .select(
            F.col("request_key").alias("zip_clean"),
            *config.OVERVIEW_POSITIONS,
            F.col("url").alias("overview_url"),
            economy.alias("economy_url"),
            housing.alias("housing_url"),
        )
    )

    lookups = lookup_by_label(facts.filter(F.col("kind").isin("zip_economy", "zip_housing")))
    by_label = {
        "household_income": "Household Income",
        "family_income": "Family Median Income",
        "price_increase_1yr": "Home Appr. Last 12 months",
        "rental_availability": "Vacant For Rent",
    }
    table_values = lookups.filter(F.col("col_pos") == 1).groupBy("page_id").agg(
        *[F.max(F.when(F.col("label") == label, F.col("value"))).alias(name) for name, label in by_label.items()]
    )
    charts = extract_chart_series(facts).select(
        "page_id",
        zip_to_map(F.transform("labels", lambda x: clean_label(x)), F.col("amounts")).alias("rents"),
    )
    rents = charts.select(
        "page_id",
        *[F.try_element_at("rents", F.lit(label)).alias(name) for name, label in config.RENT_LABELS.items()],
    )
    economy_pages = (
        _pages(facts, "zip_economy")
        .join(table_values, "page_id", "left")
        .select(F.col("request_key").alias("economy_url"), "household_income", "family_income")
    )
    housing_pages = (
        _pages(facts, "zip_housing")
        .join(table_values, "page_id", "left")
        .join(rents, "page_id", "left")
        .select(
            F.col("request_key").alias("housing_url"),
            "price_increase_1yr",
            "rental_availability",
            *config.RENT_LABELS,
        )
    )
    return overview, economy_pages, housing_pages


def zip_place_summary(facts: DataFrame) -> DataFrame:
    """ZIP-level figures per overview page, keyed by the ZIP (the page's request key)."""
    overview, economy_pages, housing_pages = zip_pages(facts)
    return (
        overview.join(economy_pages, "economy_url", "left")
        .join(housing_pages, "housing_url", "left")
    )


def zip_summary(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Twelve ZIP-level market figures and three source links for every valid deal."""
    places = zip_place_summary(facts)
    deals = valid_deals(resolved).select("deal_id", "zip_clean")
    return deals.join(places, "zip_clean", "left").select(*ZIP_SUMMARY_COLUMNS)


# --------------------------------------------------------------------- population series

def _population_rows(facts: DataFrame, kind: str) -> DataFrame:
    """Report-year rows of a population page kind, keyed by the page's request key."""
    rows = first_year_rows(facts.filter(F.col("kind") == kind)).filter(F.col("year") != config.CENSUS_YEAR)
    keys = _pages(facts, kind).select("page_id", "request_key", "url")
    return rows.join(keys, "page_id").select(
        "request_key",
        "year",
        parse_amount("population").alias("population"),
        strip("growth_rate").alias("growth_rate"),
        F.col("url").alias("source_url"),
    )


def _census_rows(facts: DataFrame) -> DataFrame:
    return _field(facts, "census_2000", "census_total").select(
        "request_key",
        F.lit(config.CENSUS_YEAR).alias("year"),
        parse_amount("text").alias("population"),
        F.lit(None).cast("string").alias("growth_rate"),
        F.col("url").alias("source_url"),
    )


def population_series(resolved: DataFrame, facts: DataFrame, level: str) -> DataFrame:
    """Population and growth rate per report year for the deal's city or county;
    year 2000 comes only from the census page."""
    kind = f"{level}_population"
    deals = with_source_urls(valid_deals(resolved)).select(
        "deal_id", F.col(f"{level}_population_url").alias("table_key"), F.col(f"{level}_census_url").alias("census_key")
    )
    table = deals.join(_population_rows(facts, kind).withColumnRenamed("request_key", "table_key"), "table_key")
    census = deals.join(_census_rows(facts).withColumnRenamed("request_key", "census_key"), "census_key")
    return (
        table.unionByName(census)
        .withColumn("geo_level", F.lit(level))
        .withColumn("year", F.col("year").cast("int"))
        .select(*POPULATION_COLUMNS)
    )


def city_population(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    return population_series(resolved, facts, "city")


def county_population(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    return population_series(resolved, facts, "county")


def append_census_year(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """City and county series, each with its census year, as one long table."""
    return city_population(resolved, facts).unionByName(county_population(resolved, facts))


def population_pivot(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    return pivot_years(append_census_year(resolved, facts))


# -------------------------------------------------------------------- county series walk

def _entries(facts: DataFrame, kind: str) -> DataFrame:
    return _field(facts, kind, "entry")


def _state_entries(places: DataFrame, facts: DataFrame) -> DataFrame:
    """(state_name, entry): per state of the places, the first entry of the series state
    list whose name before its count equals the state name, ignoring case."""
    entries = _entries(facts, "series_states").select(
        match_key("text").alias("key"), F.struct("pos", "text", "href").alias("entry")
    )
    states = places.select("state_name", F.lower("state_name").alias("key")).distinct()
    return states.join(entries, "key").groupBy("state_name").agg(F.min_by("entry", F.col("entry.pos")).alias("entry"))


def match_normalized(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Each valid deal's state entry on the series state list."""
    deals = valid_deals(resolved).select("deal_id", "state_name")
    return deals.join(_state_entries(deals, facts), "state_name").select(
        "deal_id",
        F.col("entry.text").alias("state_entry"),
        F.col("entry.href").alias("state_link"),
        F.col("entry.pos").alias("entry_pos"),
    )


def _first_link(facts: DataFrame, kind: str) -> DataFrame:
    """(request_key, first link href) of pages of a kind."""
    return _field(facts, kind, "link").filter(F.col("pos") == 0).select("request_key", "href")


def _county_walk(places: DataFrame, facts: DataFrame) -> DataFrame:
    """The series walk per (state_name, county_clean) of the places; a step that finds
    nothing leaves its fields and all later ones null."""
    states = _state_entries(places, facts).select("state_name", F.col("entry.href").alias("state_link"))
    walk = places.select("state_name", "county_clean").distinct().join(states, "state_name", "left")
    counties_link = _first_link(facts, "series_state").select(
        F.col("request_key").alias("state_link"), F.col("href").alias("counties_link")
    )
    walk = walk.join(counties_link, "state_link", "left")

    # County list: the first entry containing the county name, ignoring case.
    entries = _entries(facts, "series_counties").select(
        F.col("request_key").alias("counties_link"),
        "pos",
        F.lower("text").alias("lower_text"),
        "text",
        "href",
    )
    county_match = (
        walk.select("counties_link", "county_clean")
        .distinct()
        .join(entries, "counties_link")
        .filter(F.col("lower_text").contains(F.lower("county_clean")))
        .groupBy("counties_link", "county_clean")
        .agg(F.min_by(F.struct("pos", "text", "href"), F.col("pos")).alias("m"))
        .select(
            "counties_link",
            "county_clean",
            F.col("m.text").alias("county_label"),
            F.col("m.href").alias("county_link"),
            F.col("m.pos").alias("county_entry_pos"),
        )
    )
    walk = walk.join(county_match, ["counties_link", "county_clean"], "left")

    titles = (
        _field(facts, "series_list", "title")
        .filter(F.lower("text").contains(config.UNEMPLOYMENT_SERIES_TERM))
        .groupBy(F.col("request_key").alias("county_link"))
        .agg(F.min_by(F.struct("text", "href"), F.col("pos")).alias("t"))
        .select("county_link", F.col("t.text").alias("series_title"), F.col("t.href").alias("series_link"))
    )
    walk = walk.join(titles, "county_link", "left")

    values = _pages(facts, "series_value").join(
        _field(facts, "series_value", "obs_value").select("page_id", F.col("text").alias("obs_value")),
        "page_id",
        "left",
    )
    walk = walk.join(
        values.select(F.col("request_key").alias("series_link"), F.col("url").alias("series_url"), "obs_value"),
        "series_link",
        "left",
    )
    return walk


RESOLVE_SERIES_COLUMNS = [
    "deal_id",
    "state_link",
    "counties_link",
    "county_label",
    "county_link",
    "series_title",
    "series_link",
    "series_url",
]


def _deal_walk(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    deals = valid_deals(resolved).select("deal_id", "state_name", "county_clean")
    return deals.join(_county_walk(deals, facts), ["state_name", "county_clean"], "left")


def resolve_county_series(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """State list → state page → county list → county page → unemployment series, per valid deal."""
    return _deal_walk(resolved, facts).select(*RESOLVE_SERIES_COLUMNS)


def match_contains(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Each valid deal's county entry: the first whose text contains the county name."""
    return (
        _deal_walk(resolved, facts)
        .filter(F.col("county_label").isNotNull())
        .select(
            "deal_id",
            "county_label",
            "county_link",
            F.col("county_entry_pos").alias("entry_pos"),
        )
    )


# ------------------------------------------------------------------------- unemployment

def employment_places(facts: DataFrame) -> DataFrame:
    """City, state and national unemployment rates per employment page, by its address."""
    rates = lookup_by_label(facts.filter(F.col("kind") == "employment"))
    per_page = rates.groupBy("page_id").agg(
        *[
            F.max(F.when(F.col("col_pos") == i, F.col("value"))).alias(name)
            for i, name in ((1, "unemployment_city"), (2, "unemployment_state"), (3, "unemployment_nation"))
        ]
    )
    return _pages(facts, "employment").join(per_page, "page_id", "left").select(
        F.col("request_key").alias("employment_url"),
        "unemployment_city",
        "unemployment_state",
        "unemployment_nation",
        F.col("url").alias("employment_source"),
    )


def unemployment_rates(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """City, county, state and national unemployment rates with their source pages."""
    deals = with_source_urls(valid_deals(resolved)).select("deal_id", "employment_url")
    walk = _deal_walk(resolved, facts).select("deal_id", percent_suffix("obs_value").alias("county_rate"), "series_url")
    return (
        deals.join(employment_places(facts), "employment_url", "left")
        .join(walk, "deal_id", "left")
        .select(
            "deal_id",
            F.col("unemployment_city").alias("city_rate"),
            "county_rate",
            F.col("unemployment_state").alias("state_rate"),
            F.col("unemployment_nation").alias("national_rate"),
            F.col("employment_source").alias("source_url"),
            F.col("series_url").alias("county_url"),
        )
    )


# ------------------------------------------------------------------- income and housing

GEO_PLACE = ["state_code", "state_name", "city", "county_clean"]


def join_on_place(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on place columns where a missing value (a deal without a city) still
    matches its own place.

    The columns are packed into one string key, the JSON of their struct, which
    tells a null apart from any text; the join stays a plain equi-join.
    """
    packed_left = left.withColumn("_place", F.to_json(F.struct(*keys)))
    packed_right = right.withColumn("_place", F.to_json(F.struct(*keys))).drop(*keys)
    return packed_left.join(packed_right, "_place", how).drop("_place")


def _geo_places(resolved: DataFrame) -> DataFrame:
    """Distinct (state code, state name, city, county) of the valid deals: the
    granularity at which place labels and quick facts are read."""
    return valid_deals(resolved).select(*GEO_PLACE).distinct()


def place_suggestions(places: DataFrame, kept=GEO_PLACE) -> DataFrame:
    """(kept columns..., geo_level, request_key, terms) of the two suggestion searches of a place."""
    city = places.select(
        *kept,
        F.lit("city").alias("geo_level"),
        join_key("state_code", F.lower("city")).alias("request_key"),
        F.array("city", "state_name").alias("terms"),
    )
    county = places.select(
        *kept,
        F.lit("county").alias("geo_level"),
        join_key("state_code", F.lower("county_clean")).alias("request_key"),
        F.array("county_clean", F.lit("county"), "state_name").alias("terms"),
    )
    return city.unionByName(county)


def first_options(searches: DataFrame, facts: DataFrame) -> DataFrame:
    """(request_key, terms, page_id, m): the first suggestion (label and pos) of each page
    that contains every term of a search, ignoring case."""
    options = _field(facts, "geo_suggestions", "option").select(
        "request_key", "page_id", "pos", clean_text("text").alias("label")
    )
    return (
        searches.select("request_key", "terms")
        .distinct()
        .join(options, "request_key")
        .filter(F.forall("terms", lambda t: F.lower("label").contains(F.lower(t))))
        .groupBy("request_key", "terms", "page_id")
        .agg(F.min_by(F.struct("label", "pos"), F.col("pos")).alias("m"))
    )


def _place_matches(places: DataFrame, facts: DataFrame) -> DataFrame:
    """Per place and level, the first suggestion containing every term, ignoring case.
    Each level is matched on its own, so a city and county of one name get their own labels."""
    searches = place_suggestions(places)
    matched = first_options(searches, facts)
    return searches.join(matched, ["request_key", "terms"]).select(
        *GEO_PLACE, "geo_level", F.col("m.label").alias("geo_label"), F.col("m.pos").alias("option_pos")
    )


def match_all_terms(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """The matched city and county place labels of every valid deal."""
    matches = _place_matches(_geo_places(resolved), facts)
    deals = valid_deals(resolved).select("deal_id", *GEO_PLACE)
    return join_on_place(deals, matches, GEO_PLACE).select("deal_id", "geo_level", "geo_label", "option_pos")


def facts_page_values(facts: DataFrame) -> DataFrame:
    """Quick-facts values by label, per page and metric: labels pair with values by
    position up to the shorter list and the last repeat of a label wins."""
    labels = _field(facts, "geo_facts", "geo_label").select("page_id", "pos", strip("text").alias("label"))
    values = _field(facts, "geo_facts", "facts_value").select(
        "page_id", F.col("group_pos").alias("metric_pos"), "pos", F.col("text").alias("value")
    )
    metric = F.element_at(F.array(*[F.lit(m) for m in FACTS_METRICS]), F.col("metric_pos") + 1)
    pairs = labels.join(values, ["page_id", "pos"]).filter(F.col("label").isNotNull())
    return (
        pairs.groupBy("page_id", "metric_pos", "label")
        .agg(F.max_by("value", "pos").alias("value"))
        .select("page_id", metric.alias("metric"), "label", "value")
    )


LEVELS = ("county", "city", "state", "nation")

# Names of the quick-facts metrics in the report's columns, before the level.
METRIC_COLUMNS = {"household_income": "income", "home_value": "home_value", "gross_rent": "gross_rent"}


def facts_key():
    """Request key of a place's quick-facts page."""
    return join_key(build_url(config.URL_PATTERNS["facts_url"]), F.lower("city"), F.lower("county_clean"))


def _place_levels(places: DataFrame, facts: DataFrame) -> DataFrame:
    """(place..., geo_level, geo_label, page_id, source_url): the label each level is
    read at, and the place's quick-facts page."""
    matched = _place_matches(places, facts).select(*GEO_PLACE, "geo_level", "geo_label")
    levels = places.select(*GEO_PLACE, F.explode(F.array(*[F.lit(x) for x in LEVELS])).alias("geo_level"))
    label = (
        F.when(F.col("geo_level") == "state", F.col("state_name"))
        .when(F.col("geo_level") == "nation", F.lit(config.NATION_LABEL))
        .otherwise(F.col("geo_label"))
    )
    pages = _pages(facts, "geo_facts").select(
        F.col("request_key").alias("facts_key"), "page_id", F.col("url").alias("source_url")
    )
    with_labels = join_on_place(levels, matched, [*GEO_PLACE, "geo_level"], "left").select(
        *GEO_PLACE, "geo_level", label.alias("geo_label"), facts_key().alias("facts_key")
    )
    return with_labels.join(pages, "facts_key", "left").drop("facts_key")


def _level_values(levels: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Levels joined with the quick-facts values read at their label:
    (place..., geo_level, geo_label, source_url, metric, value)."""
    values = facts_page_values(facts).withColumnRenamed("label", "geo_label")
    return levels.join(values, ["page_id", "geo_label"], how).select(
        *GEO_PLACE, "geo_level", "geo_label", "source_url", "metric", parse_amount("value").alias("value")
    )


def _place_metrics(places: DataFrame, facts: DataFrame) -> DataFrame:
    """(place..., metric, geo_level, value) where the label is known and the value is an integer."""
    return (
        _level_values(_place_levels(places, facts), facts)
        .filter(F.col("value").isNotNull())
        .select(*GEO_PLACE, "metric", "geo_level", "value")
    )


def lookup_geo_metric(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Income, home value and rent per valid deal, metric and level, in long form."""
    metrics = _place_metrics(_geo_places(resolved), facts)
    deals = valid_deals(resolved).select("deal_id", *GEO_PLACE)
    return join_on_place(deals, metrics, GEO_PLACE).select("deal_id", "metric", "geo_level", "value")


INCOME_COLUMNS = [
    "deal_id",
    "geo_level",
    "geo_label",
    "household_income",
    "home_value",
    "gross_rent",
    "source_url",
]


def _place_income(places: DataFrame, facts: DataFrame) -> DataFrame:
    """Four rows per place: label, the three metrics and the facts page address."""
    rows = _level_values(_place_levels(places, facts), facts, "left")
    return rows.groupBy(*GEO_PLACE, "geo_level", "geo_label", "source_url").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in FACTS_METRICS]
    ).select(*GEO_PLACE, "geo_level", "geo_label", *FACTS_METRICS, "source_url")


def income_housing(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Household income, home value and gross rent at four levels per valid deal."""
    per_place = _place_income(_geo_places(resolved), facts)
    deals = valid_deals(resolved).select("deal_id", *GEO_PLACE)
    return join_on_place(deals, per_place, GEO_PLACE).select(*INCOME_COLUMNS)


# ------------------------------------------------------------------------------- crime

def crime_places(facts: DataFrame) -> DataFrame:
    """City (first token), state and national crime figures per crime page, by its address."""
    return _field(facts, "crime", "crime_td").groupBy(F.col("request_key").alias("crime_url")).agg(
        F.max(F.when(F.col("pos") == 3, first_token("text"))).alias("crime_city"),
        F.max(F.when(F.col("pos") == 4, F.col("text"))).alias("crime_state"),
        F.max(F.when(F.col("pos") == 5, F.col("text"))).alias("crime_nation"),
    )


def crime_rates(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """City, state and national crime figures and the page address."""
    deals = with_source_urls(valid_deals(resolved)).select("deal_id", "crime_url")
    return deals.join(crime_places(facts), "crime_url", "left").select(
        "deal_id",
        F.col("crime_city").alias("city_crime"),
        F.col("crime_state").alias("state_crime"),
        F.col("crime_nation").alias("national_crime"),
        F.col("crime_url").alias("source_url"),
    )


# ------------------------------------------------------------------------------ report

REPORT_COLUMNS = [
    "deal_id", "city", "state_code", "state_name", "zip", "county",
    "population", "population_growth", "unemployment", "median_age", "household_income",
    "family_income", "rent_1br", "rent_2br", "rent_3br", "home_price", "price_increase_1yr",
    "rental_availability", "overview_url", "economy_url", "housing_url",
    "city_pop_2000", "city_pop_2010", "city_pop_2018", "city_pop_2019", "city_census_url",
    "city_population_url",
    "county_pop_1990", "county_pop_2000", "county_pop_2010", "county_pop_2018", "county_pop_2019",
    "county_census_url", "county_population_url",
    "unemployment_city", "unemployment_county", "unemployment_state", "unemployment_nation",
    "employment_url", "county_series_url",
    "income_county", "income_city", "income_state", "income_nation",
    "home_value_county", "home_value_city", "home_value_state", "home_value_nation",
    "gross_rent_county", "gross_rent_city", "gross_rent_state", "gross_rent_nation",
    "facts_url", "crime_city", "crime_state", "crime_nation",
]


def population_places(facts: DataFrame, level: str) -> tuple[DataFrame, DataFrame]:
    """Per population page: its report-year populations and address; per census
    page: the year-2000 population and address."""
    years = (2010, 2018, 2019) if level == "city" else (1990, 2010, 2018, 2019)
    rows = _population_rows(facts, f"{level}_population")
    table = rows.groupBy(F.col("request_key").alias(f"{level}_population_url")).agg(
        *[F.max(F.when(F.col("year") == y, F.col("population"))).alias(f"{level}_pop_{y}") for y in years],
        F.max("source_url").alias(f"{level}_population_source"),
    )
    census = (
        _census_rows(facts)
        .groupBy(F.col("request_key").alias(f"{level}_census_url"))
        .agg(
            F.max("population").alias(f"{level}_pop_2000"),
            F.max("source_url").alias(f"{level}_census_source"),
        )
    )
    return table, census


def _income_places_wide(places: DataFrame, facts: DataFrame) -> DataFrame:
    long = _place_income(places, facts)
    aggs = []
    for metric, prefix in METRIC_COLUMNS.items():
        for level in LEVELS:
            aggs.append(F.max(F.when(F.col("geo_level") == level, F.col(metric))).alias(f"{prefix}_{level}"))
    aggs.append(F.max("source_url").alias("facts_source"))
    return long.groupBy(*GEO_PLACE).agg(*aggs)


def page_sections(facts: DataFrame) -> dict[str, DataFrame]:
    """The report sections that depend on pages alone, each keyed by the address
    (or ZIP) a deal requests.  A stream of new deals can build these once and
    reuse them for every micro-batch."""
    city_table, city_census = population_places(facts, "city")
    county_table, county_census = population_places(facts, "county")
    return {
        "zip_clean": zip_place_summary(facts),
        "city_population_url": city_table,
        "city_census_url": city_census,
        "county_population_url": county_table,
        "county_census_url": county_census,
        "employment_url": employment_places(facts),
        "crime_url": crime_places(facts),
    }


# What a deal's report depends on: deals that agree in these columns share all figures.
PLACE = ["zip_clean", *GEO_PLACE]


def place_report(places: DataFrame, facts: DataFrame, sections: dict | None = None) -> DataFrame:
    """The report's columns for each distinct place (rows of ``PLACE``).

    Every section has one row per key (a ZIP, a page address, a county or a city-county
    pair), so the chain of left joins never multiplies rows.
    """
    report = with_source_urls(places)
    for key, section in (sections or page_sections(facts)).items():
        report = report.join(section, key, "left")
    walk = _county_walk(places, facts).select(
        "state_name",
        "county_clean",
        percent_suffix("obs_value").alias("unemployment_county"),
        F.col("series_url").alias("county_series_url"),
    )
    report = report.join(walk, ["state_name", "county_clean"], "left")
    incomes = _income_places_wide(places.select(*GEO_PLACE).distinct(), facts)
    report = join_on_place(report, incomes, GEO_PLACE, "left")
    shown = {
        "city_census_url": "city_census_source",
        "city_population_url": "city_population_source",
        "county_census_url": "county_census_source",
        "county_population_url": "county_population_source",
        "employment_url": "employment_source",
        "facts_url": "facts_source",
    }
    figures = [c for c in REPORT_COLUMNS if c not in ("deal_id", "zip", "county", *PLACE)]
    return report.select(*PLACE, *[F.col(shown.get(c, c)).alias(c) for c in figures])


def reported_places(resolved: DataFrame, facts: DataFrame, sections: dict | None = None) -> DataFrame:
    """The report's columns for each distinct place of the valid deals, kept for several uses."""
    places = materialize(valid_deals(resolved).select(*PLACE).distinct())
    return materialize(place_report(places, facts, sections))


def demographics_report(resolved: DataFrame, facts: DataFrame, sections: dict | None = None, by_place: DataFrame | None = None) -> DataFrame:
    """One wide row per valid deal: forty market values and their source links.

    The figures are put together once per distinct place, and the deals, of which many
    share a place, are joined to them in a single join.  ``sections`` may hold the
    page-only sections built earlier by ``page_sections``, and ``by_place`` the result of
    ``reported_places``.
    """
    deals = valid_deals(resolved).select("deal_id", *PLACE)
    if by_place is None:
        by_place = place_report(materialize(deals.select(*PLACE).distinct()), facts, sections)
    report = join_on_place(deals, by_place, PLACE)
    return report.withColumnsRenamed({"zip_clean": "zip", "county_clean": "county"}).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------- missing pages

def needed_pages(resolved: DataFrame) -> DataFrame:
    """(deal_id, kind, request_key) of every page a valid deal's report requests directly."""
    deals = with_source_urls(valid_deals(resolved))
    needs = [
        ("zip_overview", F.col("zip_clean")),
        ("city_population", F.col("city_population_url")),
        ("county_population", F.col("county_population_url")),
        ("census_2000", F.col("city_census_url")),
        ("census_2000", F.col("county_census_url")),
        ("employment", F.col("employment_url")),
        ("crime", F.col("crime_url")),
        ("geo_suggestions", join_key("state_code", F.lower("city"))),
        ("geo_suggestions", join_key("state_code", F.lower("county_clean"))),
        ("geo_facts", join_key("facts_url", F.lower("city"), F.lower("county_clean"))),
    ]
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("request_key")) for k, v in needs])
    return deals.select("deal_id", F.inline(pairs)).filter(F.col("request_key").isNotNull()).distinct()


def missing_pages(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Every page a valid deal's report needs that has no usable current capture."""
    present = facts.filter(F.col("field") == "#page").select("kind", "request_key")
    return needed_pages(resolved).join(present, ["kind", "request_key"], "left_anti").select(
        "deal_id", "kind", "request_key"
    )


# ------------------------------------------------------------------------- missing figures

# The report's forty figures, by the chain of pages that leads to them.
FIGURES = {
    "overview": ["population", "population_growth", "unemployment", "median_age", "home_price"],
    "economy": ["household_income", "family_income"],
    "housing": ["rent_1br", "rent_2br", "rent_3br", "price_increase_1yr", "rental_availability"],
    "city_census": ["city_pop_2000"],
    "city_population": ["city_pop_2010", "city_pop_2018", "city_pop_2019"],
    "county_census": ["county_pop_2000"],
    "county_population": ["county_pop_1990", "county_pop_2010", "county_pop_2018", "county_pop_2019"],
    "employment": ["unemployment_city", "unemployment_state", "unemployment_nation"],
    "county_series": ["unemployment_county"],
    "city_facts": ["income_city", "home_value_city", "gross_rent_city"],
    "county_facts": ["income_county", "home_value_county", "gross_rent_county"],
    "wider_facts": [f"{m}_{level}" for m in ("income", "home_value", "gross_rent") for level in ("state", "nation")],
    "crime": ["crime_city", "crime_state", "crime_nation"],
}


def _page_chains(places: DataFrame, facts: DataFrame) -> DataFrame:
    """(place columns, chain, step, kind, request_key, unknown): the pages read in turn for
    each chain of ``FIGURES``.  ``unknown`` is why a page's request key may be null."""
    economy, housing = section_urls(F.col("url"))
    overview = _pages(facts, "zip_overview").select(
        F.col("request_key").alias("zip_clean"), economy.alias("economy_url"), housing.alias("housing_url")
    )
    walk = _county_walk(places, facts)
    geo_places = places.select(*GEO_PLACE).distinct()
    matched = _place_matches(geo_places, facts).groupBy(*GEO_PLACE).agg(
        *[F.max(F.when(F.col("geo_level") == x, F.col("geo_label"))).alias(f"{x}_option") for x in ("city", "county")]
    )
    known = with_source_urls(places).join(overview, "zip_clean", "left").join(walk, ["state_name", "county_clean"], "left")
    known = join_on_place(known, matched, GEO_PLACE, "left")

    facts_key = join_key("facts_url", F.lower("city"), F.lower("county_clean"))
    search = {"city": join_key("state_code", F.lower("city")), "county": join_key("state_code", F.lower("county_clean"))}

    def facts_at(level):
        unmatched = F.col(f"{level}_option").isNull()
        page = F.when(~unmatched, facts_key)
        return [("geo_suggestions", search[level]), ("geo_facts", page, F.when(unmatched, "no_match").otherwise("no_page"))]

    first = ("zip_overview", F.col("zip_clean"))
    links = {"series_state": "state_link", "series_counties": "counties_link", "series_list": "county_link", "series_value": "series_link"}
    chains = {
        "overview": [first],
        "economy": [first, ("zip_economy", F.col("economy_url"))],
        "housing": [first, ("zip_housing", F.col("housing_url"))],
        "city_census": [("census_2000", F.col("city_census_url"))],
        "city_population": [("city_population", F.col("city_population_url"))],
        "county_census": [("census_2000", F.col("county_census_url"))],
        "county_population": [("county_population", F.col("county_population_url"))],
        "employment": [("employment", F.col("employment_url"))],
        "county_series": [
            ("series_states", F.lit(config.SERIES_STATES_URL)),
            *[(kind, F.col(link), F.lit("no_match")) for kind, link in links.items()],
        ],
        "city_facts": facts_at("city"),
        "county_facts": facts_at("county"),
        "wider_facts": [("geo_facts", facts_key)],
        "crime": [("crime", F.col("crime_url"))],
    }
    steps = [
        F.struct(
            F.lit(chain).alias("chain"),
            F.lit(i).alias("step"),
            F.lit(kind).alias("kind"),
            key.alias("request_key"),
            (unknown[0] if unknown else F.lit("no_page")).alias("unknown"),
        )
        for chain, pages in chains.items()
        for i, (kind, key, *unknown) in enumerate(pages)
    ]
    return known.select(*PLACE, F.inline(F.array(*steps)))


def missing_figures(resolved: DataFrame, facts: DataFrame, by_place: DataFrame | None = None) -> DataFrame:
    """(deal_id, figure, reason) for every null among the forty figures of each valid deal.

    The reason is that of the first step that fails on the way to the figure: ``no_page``
    if a page has no current capture or its address cannot be formed, ``no_match`` if a
    list has no entry for the place or no link to follow, and ``no_value`` if the figure's
    own page is there but does not show it, or not readably.  ``by_place`` may hold the
    result of ``reported_places``.
    """
    deals = valid_deals(resolved).select("deal_id", *PLACE)
    by_place = reported_places(resolved, facts) if by_place is None else by_place
    place = F.to_json(F.struct(*PLACE)).alias("place")
    saved = facts.filter(F.col("field") == "#page").select("kind", "request_key", F.lit(True).alias("saved"))
    broken = (
        _page_chains(by_place.select(*PLACE), facts)
        .join(saved, ["kind", "request_key"], "left")
        .filter(F.col("saved").isNull())
        .withColumn("reason", F.when(F.col("request_key").isNull(), F.col("unknown")).otherwise("no_page"))
        .groupBy(place, "chain")
        .agg(F.min_by("reason", "step").alias("reason"))
    )
    figures = [
        F.when(F.col(name).isNull(), F.struct(F.lit(chain).alias("chain"), F.lit(name).alias("figure")))
        for chain, names in FIGURES.items()
        for name in names
    ]
    absent = by_place.select(place, F.inline(F.array_compact(F.array(*figures))))
    reason = F.coalesce("reason", F.lit("no_value")).alias("reason")
    found = absent.join(broken, ["place", "chain"], "left").groupBy("place").agg(F.collect_list(F.struct("figure", reason)).alias("found"))
    return deals.select("deal_id", place).join(found, "place").select("deal_id", F.inline("found"))


def report_errors(resolved: DataFrame, facts: DataFrame, by_place: DataFrame | None = None) -> DataFrame:
    """Every deal the report leaves out and every figure missing from it, with the reason."""
    figures = missing_figures(resolved, facts, by_place).select(
        F.lit("figures").alias("stage"),
        F.concat_ws(config.KEY_SEP, F.col("deal_id").cast("string"), "figure").alias("record_key"),
        "reason",
    )
    return deal_errors(resolved).unionByName(figures)
