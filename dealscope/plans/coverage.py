"""Crawl coverage: for every page kind the jobs need, how many needed pages have a
usable current capture, how many were captured but always failed, and how many
were never captured.  This is the health check to run before a report run and
the input to the next crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.plans import demographics as dm
from dealscope.plans.searches import expand_categories

COVERAGE_COLUMNS = ["kind", "needed", "current", "failed", "never_captured"]


def needed_requests(resolved: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (kind, request_key) the demographics, vendor and places jobs request
    directly for these deals."""
    report = dm.needed_pages(resolved).select("kind", "request_key")
    searches = expand_categories(resolved, categories).select("kind", "request_key")
    return report.unionByName(searches).filter(F.col("request_key").isNotNull()).distinct()


def capture_status(snapshots: DataFrame) -> DataFrame:
    """Per (kind, request_key): whether any capture is usable.  Combined map-side,
    so a page captured by every run stays cheap."""
    usable = (F.col("status") == 200) & F.col("html").isNotNull()
    return snapshots.groupBy("kind", "request_key").agg(F.max(usable).alias("usable"))


def page_coverage(resolved: DataFrame, categories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per page kind: needed pages, and how many are current, failed or never captured."""
    needed = needed_requests(resolved, categories)
    status = needed.join(capture_status(snapshots), ["kind", "request_key"], "left")
    return (
        status.groupBy("kind")
        .agg(
            F.count("*").alias("needed"),
            F.count(F.when(F.col("usable"), 1)).alias("current"),
            F.count(F.when(~F.col("usable"), 1)).alias("failed"),
            F.count(F.when(F.col("usable").isNull(), 1)).alias("never_captured"),
        )
        .select(*COVERAGE_COLUMNS)
    )
