"""Incremental refresh of the stored demographics report after a batch of captures.

Only the pages whose current capture changed are parsed again, and only deals
that read such a page are recomputed; every other stored row is kept as it is.  The result equals a full rebuild over all
captures, and refreshing again with the same batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions import section_urls
from dealscope.operators.extract import facts_of_current
from dealscope.plans import demographics as dm
from dealscope.plans.deals import resolve_state, valid_deals
from dealscope.session import materialize

# Pages every report reads, whatever the deal.
SHARED_KINDS = ("state_codes", "series_states")


def changed_pages(old: DataFrame, new: DataFrame) -> DataFrame:
    """(kind, request_key) whose current capture differs between two current-page tables."""
    old_ids = old.select("kind", "request_key", F.col("page_id").alias("old_id"))
    new_ids = new.select("kind", "request_key", F.col("page_id").alias("new_id"))
    return (
        new_ids.join(old_ids, ["kind", "request_key"], "full")
        .filter(~F.col("old_id").eqNullSafe(F.col("new_id")))
        .select("kind", "request_key")
    )


def report_dependencies(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """(deal_id, kind, request_key) of every page a valid deal's report reads
    directly, through the overview address, or along the series walk."""
    direct = dm.needed_pages(resolved)
    overview = facts.filter((F.col("kind") == "zip_overview") & (F.col("field") == "#page"))
    economy, housing = section_urls(F.col("url"))
    sections = overview.select(
        F.col("request_key").alias("zip_clean"),
        F.inline(
            F.array(
                F.struct(F.lit("zip_economy").alias("kind"), economy.alias("request_key")),
                F.struct(F.lit("zip_housing").alias("kind"), housing.alias("request_key")),
            )
        ),
    )
    via_overview = valid_deals(resolved).select("deal_id", "zip_clean").join(sections, "zip_clean").select(
        "deal_id", "kind", "request_key"
    )
    walk = dm.resolve_county_series(resolved, facts)
    via_walk = walk.select(
        "deal_id",
        F.inline(
            F.array(
                F.struct(F.lit("series_state").alias("kind"), F.col("state_link").alias("request_key")),
                F.struct(F.lit("series_counties").alias("kind"), F.col("counties_link").alias("request_key")),
                F.struct(F.lit("series_list").alias("kind"), F.col("county_link").alias("request_key")),
                F.struct(F.lit("series_value").alias("kind"), F.col("series_link").alias("request_key")),
            )
        ),
    )
    return direct.unionByName(via_overview).unionByName(via_walk).filter(F.col("request_key").isNotNull())


def affected_deals(deals: DataFrame, facts: DataFrame, changed: DataFrame) -> DataFrame:
    """Distinct deal ids whose report reads a changed page (all deals when a page
    every report reads has changed)."""
    resolved = resolve_state(deals, facts)
    deps = report_dependencies(resolved, facts)
    hit = deps.join(changed, ["kind", "request_key"], "left_semi").select("deal_id")
    # One number to the driver: whether a page shared by every report changed.
    if changed.filter(F.col("kind").isin(*SHARED_KINDS)).limit(1).count() > 0:
        return resolved.select("deal_id")
    return hit.distinct()


def refresh_facts(stored_facts: DataFrame, new_current: DataFrame, changed: DataFrame) -> DataFrame:
    """Current-page facts after a batch: the stored facts of unchanged pages plus
    the facts of the changed pages, which are the only pages parsed again."""
    changed_pages_now = new_current.join(changed, ["kind", "request_key"], "left_semi")
    fresh = facts_of_current(changed_pages_now, dm.DEMOGRAPHICS_KINDS)
    kept = stored_facts.join(changed, ["kind", "request_key"], "left_anti")
    return materialize(kept.unionByName(fresh))


def refresh_report(stored_report: DataFrame, deals: DataFrame, facts: DataFrame, changed: DataFrame) -> DataFrame:
    """The stored report after the batch: the deals that read a changed page are
    recomputed from the refreshed facts and upserted; all other rows are kept."""
    affected = affected_deals(deals, facts, changed)
    fresh_deals = deals.join(affected, "deal_id", "left_semi")
    recomputed = dm.demographics_report(resolve_state(fresh_deals, facts), facts)
    kept = stored_report.join(affected, "deal_id", "left_anti")
    return kept.unionByName(recomputed).select(*dm.REPORT_COLUMNS)


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """(deal_id, field, old_value, new_value) of the figures in which two reports differ.

    A figure that is null, or whose deal is missing, in one report only has changed too.
    """
    values = lambda report, side: report.select(
        "deal_id", F.struct(*[F.col(c).cast("string").alias(c) for names in dm.FIGURES.values() for c in names]).alias(side)
    )
    both = values(old, "old").join(values(new, "new"), "deal_id", "full")
    fields = [
        F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for names in dm.FIGURES.values()
        for c in names
    ]
    return both.select("deal_id", F.inline(F.array(*fields))).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
