"""Streaming jobs over arriving data.

``stream_current_pages`` keeps the current-page table up to date as captures
arrive.  The state per (kind, request_key) is the stored table itself, not the
stream's state store: pages are large, and the table is what readers use.  Each
micro-batch is merged with an upsert that is idempotent, so a batch replayed
after a failure changes nothing, and the stream's checkpoint records which
input files were applied.  No capture is dropped as late: a late capture wins
whenever its fetched_at is the latest.

``stream_deal_reports`` reports each newly seen deal once.  The deals already
reported are the ones in earlier batch folders; each micro-batch's report rows
are written to their own batch folder with overwrite, so a replayed batch
replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.sources.snapshots import CURRENT_COLUMNS, PAGE_KEY, latest_pages
from dealscope.sources.tables import DEALS_SCHEMA, SNAPSHOTS_SCHEMA


def _source(spark: SparkSession, reader, path: str, max_files_per_trigger: int | None):
    """A file stream over ``path``: a folder of files, or a single file (read as its
    folder filtered to that file name)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def stream_current_pages(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every capture file under ``source`` to the current-page table at
    ``table`` and stop when no input is left.

    Each micro-batch N writes, to ``table/batch=N``, only its winning captures
    that beat the stored current page of their key (compared on the key columns
    alone, without reading stored markup).  Readers take the latest version per
    key over all complete batches.  A replayed batch rewrites its own folder
    from the same inputs and the same earlier batches, so nothing is applied
    twice.
    """
    captures = _source(spark, spark.readStream.schema(SNAPSHOTS_SCHEMA), source, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        winners = latest_pages(batch)
        folders = [_batch_folder(table, g) for g in _generations(spark, table) if g < batch_id]
        if folders:
            stored = (
                spark.read.parquet(*folders)
                .groupBy(*PAGE_KEY)
                .agg(F.max(F.struct("fetched_at", "page_id")).alias("stored"))
            )
            newer = F.col("stored").isNull() | (F.struct("fetched_at", "page_id") > F.col("stored"))
            winners = winners.join(stored, PAGE_KEY, "left").filter(newer).select(*CURRENT_COLUMNS)
        winners.select(*CURRENT_COLUMNS).write.mode("overwrite").parquet(_batch_folder(table, batch_id))

    query = (
        captures.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _generations(spark: SparkSession, table: str) -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-page table kept by ``stream_current_pages``: the latest version
    of each key over all complete batches."""
    folders = [_batch_folder(table, g) for g in _generations(spark, table)]
    if not folders:
        empty = spark.createDataFrame([], SNAPSHOTS_SCHEMA)
        return latest_pages(empty)
    return latest_pages(spark.read.parquet(*folders).select(*CURRENT_COLUMNS))


def stream_deal_reports(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    report_of_deals,
    max_files_per_trigger: int | None = None,
) -> None:
    """Report each deal under ``source`` once, when first seen, appending its row
    to ``output``; ``report_of_deals`` maps a DataFrame of new deals to their
    report rows.  Invalid deals add nothing.

    Each micro-batch removes repeated rows with a map-side-combined ``distinct``
    (so a deal whose copies are a large share of the input never lands whole on
    one task), drops the deals earlier batches already reported, and writes its
    rows to its own batch folder; a replayed batch sees the same earlier batches
    and rewrites the same folder.
    """
    deals = _source(spark, spark.readStream.schema(DEALS_SCHEMA), source, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct()
        earlier = [_batch_folder(output, g) for g in _generations(spark, output) if g < batch_id]
        if earlier:
            seen = spark.read.parquet(*earlier).select("deal_id")
            new = new.join(seen, "deal_id", "left_anti")
        report_of_deals(new).write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    query = (
        deals.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_reports(spark: SparkSession, output: str, schema) -> DataFrame:
    """All report rows written by ``stream_deal_reports`` (complete batches only)."""
    folders = [_batch_folder(output, g) for g in _generations(spark, output)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


