"""How each deal's market figures developed: every value its report ever showed, and when.

The report is not rebuilt for every instant.  Each step on the way to a figure (a state's
name, a link on a list page, a value on a page) becomes a table of periods, one row for as
long as the step gave the same answer.  Steps are joined on their keys for the time both
hold.  As captures that change nothing vanish before each join, a page that every run
captures costs no more than its changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import match_key, parse_amount, percent_suffix
from dealscope.operators.extract import page_facts_of, usable_captures
from dealscope.plans import demographics as dm
from dealscope.plans.deals import cleaned_deals, has_county, state_names, with_source_urls
from dealscope.session import materialize
from dealscope.sources.snapshots import PAGE_KEY, single_deliveries

PERIOD = ["valid_from", "valid_to"]
DEAL_PLACE = ["city", "state_code", "zip_clean", "county_clean"]

# Chains of figures read on a page that the place's own fields lead to, and that page's key.
DIRECT_CHAINS = {
    "overview": "zip_clean",
    "city_census": "city_census_url",
    "city_population": "city_population_url",
    "county_census": "county_census_url",
    "county_population": "county_population_url",
    "employment": "employment_url",
    "crime": "crime_url",
}


def _forever():
    return F.lit("9999-12-31").cast("timestamp")


def page_periods(captures: DataFrame) -> DataFrame:
    """(kind, request_key, page_id, valid_from, valid_to): when each capture was the current one.

    Of captures fetched together the larger page_id counts.  Captures are put in order month
    by month, so that no task sorts all captures of a page that every run saves.
    """
    current = captures.groupBy(*PAGE_KEY, "fetched_at").agg(F.max("page_id").alias("page_id"))
    current = current.withColumn("month", F.date_trunc("month", "fetched_at"))
    within = Window.partitionBy(*PAGE_KEY, "month").orderBy("fetched_at")
    months = current.groupBy(*PAGE_KEY, "month").agg(F.min("fetched_at").alias("first"))
    later = F.lead("first").over(Window.partitionBy(*PAGE_KEY).orderBy("month"))
    end = F.coalesce(F.col("following"), F.col("later"), _forever())
    return (
        current.withColumn("following", F.lead("fetched_at").over(within))
        .join(months.select(*PAGE_KEY, "month", later.alias("later")), [*PAGE_KEY, "month"])
        .select(*PAGE_KEY, "page_id", F.col("fetched_at").alias("valid_from"), end.alias("valid_to"))
    )


def merge_periods(periods: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row (keys, value, period) for each unbroken time in which a key has one value.

    ``periods`` has at most one row per key at any time.  Each month is merged first, and
    then what is left of the months.
    """
    monthly = periods.withColumn("month", F.date_trunc("month", "valid_from"))
    return _merge(_merge(monthly, [*keys, "month"], value), keys, value)


def _merge(periods: DataFrame, keys: list[str], value: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("valid_from")
    goes_on = F.lag("valid_to").over(order).eqNullSafe(F.col("valid_from")) & F.lag(value).over(order).eqNullSafe(F.col(value))
    return (
        periods.select(*keys, value, *PERIOD, F.when(goes_on, 0).otherwise(1).alias("starts"))
        .withColumn("run", F.sum("starts").over(order))
        .groupBy(*keys, value, "run")
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
        .drop("run")
    )


def join_periods(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of two tables that agree in ``on``, for the time in which both hold."""
    other = right.withColumnsRenamed({"valid_from": "other_from", "valid_to": "other_to"})
    both = left.join(other, on).where("valid_from < other_to and other_from < valid_to")
    period = {"valid_from": F.greatest("valid_from", "other_from"), "valid_to": F.least("valid_to", "other_to")}
    return both.withColumns(period).drop("other_from", "other_to")


class PageHistory:
    """The facts of every capture, and when each was its page's current one."""

    def __init__(self, snapshots: DataFrame):
        captures = usable_captures(snapshots, dm.DEMOGRAPHICS_KINDS)
        self.facts = materialize(page_facts_of(single_deliveries(captures)).drop("fetched_at"))
        self.pages = materialize(page_periods(captures))

    def field(self, kind: str, field: str) -> DataFrame:
        return self.facts.where((F.col("kind") == kind) & (F.col("field") == field))

    def held(self, found: DataFrame, keys: list[str], value: str) -> DataFrame:
        """Periods of what was found on single captures (``page_id``, keys, value).

        They are written as a table, which keeps the plans of the later steps small.
        """
        pages = self.pages.select("page_id", "request_key", *PERIOD)
        found = found.select("page_id", *[k for k in keys if k != "request_key"], value)
        return materialize(merge_periods(found.join(pages, "page_id"), keys, value))


def _direct_figures(places: DataFrame, history: PageHistory) -> DataFrame:
    """Figures on pages that a place's fields, or the links of its overview page, lead to."""
    # With captures in place of request keys, the report's own sections read each of them.
    facts = history.facts.withColumn("request_key", F.col("page_id").cast("string"))
    overview, economy, housing = dm.zip_pages(facts)
    tables = {"overview": overview, "economy": economy, "housing": housing, "employment": dm.employment_places(facts), "crime": dm.crime_places(facts)}
    for level in ("city", "county"):
        tables[f"{level}_population"], tables[f"{level}_census"] = dm.population_places(facts, level)
    page_key = DIRECT_CHAINS | {"economy": "economy_url", "housing": "housing_url"}

    parts = []
    for chain, table in tables.items():
        values = [F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")) for name in dm.FIGURES[chain]]
        rows = table.select(F.lit(chain).alias("chain"), F.col(page_key[chain]).cast("long").alias("page_id"), F.inline(F.array(*values)))
        parts.append(history.held(rows.where("value is not null"), ["chain", "request_key", "field"], "value"))
    figures = reduce(DataFrame.unionByName, parts)

    direct = [F.struct(F.lit(chain).alias("chain"), F.col(key).alias("request_key")) for chain, key in DIRECT_CHAINS.items()]
    read = with_source_urls(places).select("place", *PERIOD, F.inline(F.array(*direct)))
    links = [F.struct(F.lit(chain).alias("chain"), F.col(f"{chain}_url").alias("link")) for chain in ("economy", "housing")]
    sections = overview.select(F.col("zip_clean").cast("long").alias("page_id"), F.inline(F.array(*links)))
    linked = history.held(sections, ["request_key", "chain"], "link").withColumnRenamed("request_key", "zip_clean")
    followed = join_periods(places.select("place", "zip_clean", *PERIOD), linked, ["zip_clean"])
    read = read.unionByName(followed.select("place", "chain", F.col("link").alias("request_key"), *PERIOD))
    return join_periods(read, figures, ["chain", "request_key"]).select("place", "field", "value", *PERIOD)


def _county_unemployment(places: DataFrame, history: PageHistory) -> DataFrame:
    """The county's unemployment rate, along the links of the series site."""

    def follow(walk, found, *on):
        steps = history.held(found, ["request_key", *on], "link")
        return join_periods(walk, steps, ["request_key", *on]).drop("request_key").withColumnRenamed("link", "request_key")

    first_link = F.min_by("href", "pos").alias("link")
    states = history.field("series_states", "entry").groupBy("page_id", match_key("text").alias("state")).agg(first_link)
    walk = join_periods(
        places.select("place", "county_clean", F.lower("state_name").alias("state"), *PERIOD), history.held(states, ["state"], "link"), ["state"]
    ).select("place", "county_clean", F.col("link").alias("request_key"), *PERIOD)
    walk = follow(walk, history.field("series_state", "link").where("pos = 0").select("page_id", F.col("href").alias("link")))
    counties = (
        walk.select("request_key", "county_clean")
        .distinct()
        .join(history.field("series_counties", "entry"), "request_key")
        .where(F.lower("text").contains(F.lower("county_clean")))
    )
    walk = follow(walk, counties.groupBy("page_id", "county_clean").agg(first_link), "county_clean")
    titles = history.field("series_list", "title").where(F.lower("text").contains(config.UNEMPLOYMENT_SERIES_TERM))
    walk = follow(walk, titles.groupBy("page_id").agg(first_link))
    rates = history.field("series_value", "obs_value").select("page_id", percent_suffix("text").alias("value"))
    found = join_periods(walk, history.held(rates, ["request_key"], "value"), ["request_key"])
    return found.select("place", F.lit("unemployment_county").alias("field"), "value", *PERIOD)


def _quick_facts(places: DataFrame, history: PageHistory) -> DataFrame:
    """Income, home value and rent, read at the labels of the place's four levels."""
    keyed = places.withColumn("facts_key", dm.facts_key())
    searches = dm.place_suggestions(keyed, ["place", "facts_key", *PERIOD])
    options = dm.first_options(searches, history.facts).select("page_id", "terms", F.col("m.label").alias("geo_label"))
    matched = join_periods(searches, history.held(options, ["request_key", "terms"], "geo_label"), ["request_key", "terms"])
    wider = F.array(
        F.struct(F.lit("state").alias("geo_level"), F.col("state_name").alias("geo_label")),
        F.struct(F.lit("nation").alias("geo_level"), F.lit(config.NATION_LABEL).alias("geo_label")),
    )
    columns = ["place", F.col("facts_key").alias("request_key"), *PERIOD]
    labels = matched.select(*columns, "geo_level", "geo_label").unionByName(keyed.select(*columns, F.inline(wider)))

    shown = dm.facts_page_values(history.facts).withColumn("value", parse_amount("value").cast("string")).where("value is not null")
    values = history.held(shown.withColumnRenamed("label", "geo_label"), ["request_key", "geo_label", "metric"], "value")
    names = F.create_map(*[F.lit(name) for pair in dm.METRIC_COLUMNS.items() for name in pair])
    field = F.concat_ws("_", names[F.col("metric")], "geo_level").alias("field")
    return join_periods(labels, values, ["request_key", "geo_label"]).select("place", field, "value", *PERIOD)


def figure_history(deals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(deal_id, field, value, valid_from, valid_to): every value that each figure of a deal's
    report has had, by the times at which the pages were fetched.

    ``valid_to`` is null while the value holds.  A deal has figures only while its state is
    known.  A value that returns starts a new period.
    """
    history = PageHistory(snapshots)
    listed = state_names(history.facts).groupBy("page_id", "state_code").agg(F.min_by("state_name", "pos").alias("state_name"))
    states = history.held(listed, ["state_code"], "state_name").where("state_name is not null")
    known = cleaned_deals(deals).where(has_county()).withColumn("place", F.to_json(F.struct(*DEAL_PLACE)))
    places = materialize(known.select("place", *DEAL_PLACE).distinct().join(states, "state_code"))
    figures = (
        _direct_figures(places, history)
        .unionByName(_county_unemployment(places, history))
        .unionByName(_quick_facts(places, history))
        .where("value is not null")
    )
    periods = merge_periods(materialize(figures), ["place", "field"], "value")
    end = F.when(F.col("valid_to") < _forever(), F.col("valid_to")).alias("valid_to")
    return known.select("deal_id", "place").join(periods, "place").select("deal_id", "field", "value", "valid_from", end)
