"""Declared schemas of the input tables and readers that never infer them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEALS_SCHEMA = T.StructType(
    [
        T.StructField("deal_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("origin_url", T.StringType()),
    ]
)

SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("hyperlink", T.StringType()),
    ]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("category_pos", T.IntegerType()),
    ]
)

BANDS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("start_row", T.IntegerType()),
        T.StructField("end_row", T.IntegerType()),
    ]
)

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("link_label", T.StringType()),
    ]
)

ERRORS_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

SCHEMAS = {
    "deals": DEALS_SCHEMA,
    "snapshots": SNAPSHOTS_SCHEMA,
    "cells": CELLS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "bands": BANDS_SCHEMA,
    "layout": LAYOUT_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """A table is ``{base}/{name}.parquet`` (a file or a folder of files)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The input tables of one portfolio folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
