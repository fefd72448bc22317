"""Running totals and medians of groups of any size: no group has to fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import materialize


def running_totals(counts: DataFrame, group: list[str], value: str, amount: str) -> DataFrame:
    """``counts`` with ``before``: the sum of ``amount`` over the group's smaller values.

    ``counts`` has one row per group and value, without nulls.  The rows are sorted into
    ranges; totals run within each range and, over one row per range, across them.
    """
    ranges = materialize(counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()))
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, keys, order: F.coalesce(F.sum(column).over(earlier(order).partitionBy(*keys)), F.lit(0))
    sums = ranges.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
    offsets = sums.select(*group, "_range", total("_sum", group, "_range").alias("_offset"))
    inside = ranges.withColumn("_inside", total(amount, [*group, "_range"], value))
    return inside.join(offsets, [*group, "_range"]).select(*counts.columns, (F.col("_offset") + F.col("_inside")).alias("before"))


def medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: the number of rows ``n``, and the ``low``, ``median`` and ``high`` value.
    For an even number of rows the median is the mean of the middle two."""
    counts = running_totals(rows.groupBy(*group, value).agg(F.count("*").alias("n")), group, value, "n")
    ends = counts.groupBy(*group).agg(F.sum("n").alias("_rows"), F.min(value).alias("low"), F.max(value).alias("high"))
    holds = lambda place: F.expr(f"int({place} >= before and {place} < before + n)")
    middle = counts.join(ends, group).withColumn("_middle", holds("(_rows - 1) div 2") + holds("_rows div 2")).where("_middle > 0")
    return middle.groupBy(*group).agg(
        F.first("_rows").alias("n"), F.first("low").alias("low"), (F.sum(F.col(value) * F.col("_middle")) / 2).alias("median"), F.first("high").alias("high")
    )
