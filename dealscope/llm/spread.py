"""Spark helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per value of the integer column ``key``.

    A table grouped by ``key`` is already partitioned by it, and Spark would then
    join in place, with every row of a hot key in one task.  Joining on the key's
    complement makes it shuffle both sides for the join, and adaptive execution may
    split the hot partitions of such a join.
    """
    side = totals.withColumn("_complement", F.bitwise_not(key)).drop(key)
    return rows.withColumn("_complement", F.bitwise_not(key)).join(side, "_complement", how).drop("_complement")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
