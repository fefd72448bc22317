"""Writers and readers for result and cell tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keep edge spaces, and tell nulls (\\N) from empty texts ("").
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table to ``path`` as Parquet or CSV (with a header line),
    replacing earlier output as a whole.

    The table is written to a new folder beside ``path`` and takes its place when it is
    complete, so a failed job leaves the earlier output as it was.  That output is kept
    beside the new one, as ``<path>-replaced-<id>``; removing it is up to the caller.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format: {fmt}")
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    new = f"{path}-new-{run}"
    options = CSV_OPTIONS | {"emptyValue": '""', "quoteAll": "false"} if fmt == "csv" else {}
    df.write.options(**options).format(fmt).save(new)
    spark = df.sparkSession
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(to_path(path)) and not files.rename(to_path(path), to_path(f"{path}-replaced-{run}")):
        raise OSError(f"cannot replace {path}; the new output is in {new}")
    if not files.rename(to_path(new), to_path(path)):
        raise OSError(f"cannot move the new output from {new} to {path}")


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A table written by ``write_report``.  In CSV, a text that is exactly ``\\N`` reads as null."""
    options = CSV_OPTIONS | {"multiLine": "true"} if fmt == "csv" else {}
    return spark.read.schema(schema).options(**options).format(fmt).load(path)
