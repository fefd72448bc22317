"""Table-shaping operators over extracted facts: conforming, filtering, first
matches, label lookups, positional picks, pivots and unions.

Each takes and returns a DataFrame.  Winners are chosen by explicit positions
(``min_by``/``max_by`` over a position), never by arrival order, so results do
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import parse_amount, strip
from dealscope.operators.extract import extract_tables


def _kind_cells(facts: DataFrame, kinds) -> DataFrame:
    return facts.filter((F.col("field") == "cell") & F.col("kind").isin(list(kinds)))


def conform_columns(
    facts: DataFrame,
    kinds=("city_population", "county_population"),
    renames: dict | None = None,
) -> DataFrame:
    """One row per population table body row: year as an integer, population and
    growth rate texts.  'Annual Growth Rate' counts as 'Growth Rate'; a header the
    table lacks gives null; other columns are dropped."""
    renames = renames if renames is not None else {"Annual Growth Rate": "Growth Rate"}
    header = F.col("label")
    for old, new in renames.items():
        header = F.when(header == old, F.lit(new)).otherwise(header)
    cells = _kind_cells(facts, kinds).withColumn("header", header)

    def under(name):
        return F.min_by(F.when(F.col("header") == name, F.col("text")), F.when(F.col("header") == name, F.col("col_pos")))

    rows = cells.groupBy("page_id", "kind", F.col("pos").alias("row_pos")).agg(
        under("Year").alias("year_text"),
        under("Population").alias("population"),
        under("Growth Rate").alias("growth_rate"),
    )
    year = F.when(
        strip("year_text").rlike(r"^[+-]?[0-9]+\z"), strip("year_text").try_cast("int")
    )
    return rows.select("page_id", "kind", "row_pos", year.alias("year"), "population", "growth_rate")


def filter_years(conformed: DataFrame, city_years=config.CITY_YEARS, county_years=config.COUNTY_YEARS) -> DataFrame:
    """Keep the report years: city pages 2010, 2018, 2019; county pages also 1990."""
    keep = (
        (F.col("kind") == "city_population") & F.col("year").isin(list(city_years))
    ) | ((F.col("kind") == "county_population") & F.col("year").isin(list(county_years)))
    return conformed.filter(keep).select(
        "page_id", "kind", "row_pos", "year", "population", "growth_rate"
    )


def first_match(df: DataFrame, keys, order: str, columns) -> DataFrame:
    """Keep the row with the smallest ``order`` for each key."""
    best = F.min_by(F.struct(order, *columns), F.col(order))
    return df.groupBy(*keys).agg(best.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *columns]])


def first_year_rows(facts: DataFrame) -> DataFrame:
    """The first table row of each report year on every population page."""
    kept = filter_years(conform_columns(facts))
    return first_match(kept, ["page_id", "year"], "row_pos", ["kind", "population", "growth_rate"]).select(
        "page_id", "kind", "year", "row_pos", "population", "growth_rate"
    )


def lookup_by_label(facts: DataFrame, lookups: dict | None = None) -> DataFrame:
    """For each page and label, the first body row whose column 0 equals the label
    exactly; one row per wanted column that exists: (page_id, label, col_pos, value)."""
    lookups = lookups or config.TABLE_LOOKUPS
    cells = _kind_cells(facts, lookups.keys()).select("page_id", "kind", "pos", "col_pos", "text")
    wanted = None
    for kind, (labels, _) in lookups.items():
        cond = (F.col("kind") == kind) & F.col("text").isin(list(labels))
        wanted = cond if wanted is None else wanted | cond
    label_rows = (
        cells.filter((F.col("col_pos") == 0) & wanted)
        .groupBy("page_id", F.col("text").alias("label"))
        .agg(F.min("pos").alias("pos"))
    )
    col_cond = None
    for kind, (_, columns) in lookups.items():
        cond = (F.col("kind") == kind) & F.col("col_pos").isin(list(columns))
        col_cond = cond if col_cond is None else col_cond | cond
    values = cells.filter(col_cond)
    return label_rows.join(values, ["page_id", "pos"]).select(
        "page_id", "label", "col_pos", F.col("text").alias("value")
    )


def pick_by_position(facts: DataFrame) -> DataFrame:
    """Name page values by position: overview card paragraphs (trimmed), the
    census total (trimmed) and the crime cells (raw).  (page_id, field, value)."""
    overview = None
    for name, (card, paragraph) in config.OVERVIEW_POSITIONS.items():
        at = (F.col("group_pos") == card) & (F.col("pos") == paragraph)
        overview = F.when(at, F.lit(name)) if overview is None else overview.when(at, F.lit(name))
    cards = (
        facts.filter((F.col("kind") == "zip_overview") & (F.col("field") == "card_p"))
        .select("page_id", overview.alias("field"), strip("text").alias("value"))
        .filter(F.col("field").isNotNull())
    )
    census = facts.filter(F.col("field") == "census_total").select(
        "page_id", F.lit("census_total").alias("field"), strip("text").alias("value")
    )
    crime_name = (
        F.when(F.col("pos") == 3, F.lit("city_crime"))
        .when(F.col("pos") == 4, F.lit("state_crime"))
        .when(F.col("pos") == 5, F.lit("national_crime"))
    )
    crime = facts.filter(F.col("field") == "crime_td").select(
        "page_id", crime_name.alias("field"), F.col("text").alias("value")
    )
    return cards.unionByName(census).unionByName(crime)


def parse_amounts(facts: DataFrame) -> DataFrame:
    """Every data table cell with its text read as a whole number (or null)."""
    return extract_tables(facts).select(
        "page_id", "table_pos", "row_pos", "col_pos", "text", parse_amount("text").alias("amount")
    )


POPULATION_COLUMNS = ["deal_id", "geo_level", "year", "population", "growth_rate", "source_url"]


def pivot_years(series: DataFrame, years=config.REPORT_YEARS, growth_years=(2010, 2018, 2019)) -> DataFrame:
    """One row per deal and level with one population column per report year and
    one growth-rate column per table year; a year without a row gives null."""
    aggs = [F.max(F.when(F.col("year") == y, F.col("population"))).alias(f"pop_{y}") for y in years]
    aggs += [
        F.max(F.when(F.col("year") == y, F.col("growth_rate"))).alias(f"growth_{y}") for y in growth_years
    ]
    return series.groupBy("deal_id", "geo_level").agg(*aggs)


def number_rows(df: DataFrame, keys, order, start: int = 1, name: str = "row_no") -> DataFrame:
    """Number the rows of each key group from ``start`` without gaps, by ``order``.

    The window is partitioned by ``keys``, so each group is numbered by one task;
    groups are bounded by what one key holds (a deal's search results here).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + (start - 1)).cast("int"))


def quarantine_failures(df: DataFrame, checks, stage: str, record_key) -> tuple[DataFrame, DataFrame]:
    """Split records into the complete ones and an errors table without stopping the batch.

    ``checks`` is an ordered list of ``(reason, failed_condition)``; a record is
    set aside with the first reason whose condition holds.  Returns
    ``(kept, errors)`` where errors are ``(stage, record_key, reason)``; the two
    never overlap and together cover every record.
    """
    reason = None
    for why, failed in checks:
        reason = F.when(failed, F.lit(why)) if reason is None else reason.when(failed, F.lit(why))
    marked = df.withColumn("_reason", reason)
    kept = marked.filter(F.col("_reason").isNull()).drop("_reason")
    errors = marked.filter(F.col("_reason").isNotNull()).select(
        F.lit(stage).alias("stage"), record_key.alias("record_key"), F.col("_reason").alias("reason")
    )
    return kept, errors
