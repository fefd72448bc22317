"""The deal list every report starts from: distinct deals, state names, cleaned fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import clean_county, strip, zip_clean

RESOLVED_COLUMNS = [
    "deal_id",
    "city",
    "state_code",
    "state_name",
    "zip_clean",
    "county_clean",
    "origin_url",
    "valid",
]


def distinct_deals(deals: DataFrame) -> DataFrame:
    """One row per deal_id; rows repeating a deal_id are identical copies, so
    removing repeated rows leaves one per deal."""
    return deals.distinct()


def cleaned_deals(deals: DataFrame) -> DataFrame:
    """Every distinct deal with its cleaned ZIP and county."""
    return distinct_deals(deals).select(
        "deal_id", "city", "state_code", zip_clean("zip").alias("zip_clean"), clean_county("county").alias("county_clean"), "origin_url"
    )


def has_county() -> Column:
    """Whether a cleaned deal has a county."""
    return F.col("county_clean").isNotNull() & (strip("county_clean") != "")


def state_names(facts: DataFrame) -> DataFrame:
    """(page_id, pos, state_code, state_name) of every row of the state-codes pages."""
    cells = facts.filter((F.col("kind") == "state_codes") & (F.col("field") == "cell"))
    rows = cells.groupBy("page_id", "pos").agg(
        F.max(F.when(F.col("label") == "Postal Code", F.col("text"))).alias("state_code"),
        F.max(F.when(F.col("label") == "State/District", F.col("text"))).alias("state_name"),
    )
    return rows.filter(F.col("state_code").isNotNull())


def state_list(facts: DataFrame) -> DataFrame:
    """(state_code, state_name) from the current state-codes page: the first row,
    in document order, of each postal code.  Bounded by one page's table."""
    return state_names(facts).groupBy("state_code").agg(F.min_by("state_name", F.struct("pos", "page_id")).alias("state_name"))


def resolve_state(deals: DataFrame, facts: DataFrame) -> DataFrame:
    """Every distinct deal with its state name, cleaned ZIP and county, and validity.

    The state name is matched case-sensitively on the code as written; a deal is
    valid when it has a state name and a non-empty cleaned county.
    """
    # The state list comes from one page, so its size is bounded by that page.
    states = F.broadcast(state_list(facts))
    resolved = cleaned_deals(deals).join(states, "state_code", "left")
    valid = F.col("state_name").isNotNull() & has_county()
    return resolved.withColumn("valid", F.coalesce(valid, F.lit(False))).select(*RESOLVED_COLUMNS)


def invalid_reason() -> Column:
    """Why a deal is not valid: its state is unknown, else it has no county."""
    return F.when(F.col("state_name").isNull(), "unknown_state").otherwise("no_county")


def deal_errors(resolved: DataFrame) -> DataFrame:
    """Quarantine rows (stage, record_key, reason) for deals the reports cannot use."""
    return resolved.filter(~F.col("valid")).select(
        F.lit("deals").alias("stage"),
        F.col("deal_id").cast("string").alias("record_key"),
        invalid_reason().alias("reason"),
    )


def valid_deals(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("valid"))


_TOKEN = re.compile(r"\{(city-|city\+|county-|county\+|ST)\}")


def build_url(pattern: str, city="city", county="county_clean", state_code="state_code") -> Column:
    """A request address from a pattern of ``config.URL_PATTERNS``."""
    sources = {
        "city-": F.replace(F.col(city), F.lit(" "), F.lit("-")),
        "city+": F.replace(F.col(city), F.lit(" "), F.lit("+")),
        "county-": F.replace(F.col(county), F.lit(" "), F.lit("-")),
        "county+": F.replace(F.col(county), F.lit(" "), F.lit("+")),
        "ST": F.col(state_code),
    }
    parts: list[Column] = []
    last = 0
    for match in _TOKEN.finditer(pattern):
        if match.start() > last:
            parts.append(F.lit(pattern[last : match.start()]))
        parts.append(sources[match.group(1)])
        last = match.end()
    if last < len(pattern):
        parts.append(F.lit(pattern[last:]))
    return F.concat(*parts)


SOURCE_URL_COLUMNS = list(config.URL_PATTERNS)


def source_urls(valid: DataFrame, patterns: dict | None = None) -> DataFrame:
    """The seven request addresses of the demographics sections for every valid deal."""
    patterns = patterns or config.URL_PATTERNS
    return valid.select("deal_id", *[build_url(p).alias(name) for name, p in patterns.items()])


def with_source_urls(valid: DataFrame) -> DataFrame:
    """Valid deals with their request addresses added as columns."""
    return valid.select("*", *[build_url(p).alias(n) for n, p in config.URL_PATTERNS.items()])


def join_key(*cols) -> Column:
    """Form inputs joined with a tab, as in a request key; null when any input is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(config.KEY_SEP))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)
