"""Join-shaped operators: configuration joins, following result links, expanding
searches per category, and merging cell updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["workbook_id", "sheet", "row_no", "col_no"]
CELL_COLUMNS = [*CELL_KEY, "value", "value_type", "hyperlink"]

# 64-bit slots in a table of ids: it goes to every task, so its size is fixed.
ID_SLOTS = 1 << 21


def possible_rows(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``ids``, and without a shuffle.

    The ids are marked as single bits in a table of at most ``ID_SLOTS`` rows, which Spark
    can broadcast however many ids there are.  No wanted row is lost; rows of other ids
    pass where bits coincide, the more so the fuller the table, so callers that must be
    exact join the remaining rows with ``ids``.
    """
    return _marked(rows, ids, key).where("_marked").select(*rows.columns)


def certain_others(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows that ``possible_rows`` leaves out: their ``key`` is certainly not among ``ids``."""
    return _marked(rows, ids, key).where("not _marked").select(*rows.columns)


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    digest = F.xxhash64(key)
    slot = F.pmod(digest, F.lit(ID_SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(digest, 58).cast("int"))
    table = ids.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    near = rows.withColumn("_slot", slot).join(F.broadcast(table), "_slot", "left")
    return near.withColumn("_marked", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))


def follow_links(links: DataFrame, pages: DataFrame, link_col: str = "href", on_kind: bool = False) -> DataFrame:
    """Attach to each link the current page whose request key equals it (left join),
    keeping every link; with ``on_kind`` the page's kind must also equal the
    link's ``kind`` column."""
    keys = ["kind", link_col] if on_kind else [link_col]
    detail = pages.select(
        *(["kind"] if on_kind else []),
        F.col("request_key").alias(link_col),
        F.col("page_id").alias("detail_page_id"),
        F.col("url").alias("detail_url"),
    )
    return links.join(detail, keys, "left")


def merge_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite or insert the addressed cells and keep every other cell.

    An update always wins at its address, even when its value, type or link is
    null.  Cell rows repeating an address are copies and count once, and the
    updates hold one row per address, so the result never repeats an address;
    merging the same updates twice changes nothing.  The anti join shuffles on
    the full cell address, so a workbook holding a large share of all cells
    still spreads over many tasks.
    """
    base = cells.select(*CELL_COLUMNS).distinct()
    changes = updates.select(*CELL_COLUMNS).distinct()
    kept = base.join(changes.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.unionByName(changes)


def join_config(
    large: DataFrame, small: DataFrame, on: list[str], salt_by: str, how: str = "inner", buckets: int = 64
) -> DataFrame:
    """Join a large table to a configuration table on a key with few distinct values.

    A plain shuffle join would send every large row with the same key to one task, so the
    large side is spread over ``buckets`` salts (a hash of ``salt_by``, stable across
    retries) and the configuration rows are repeated once per salt.  Spark broadcasts the
    configuration side instead where it measures it to be small.
    """
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_large.join(salted_small, [*on, "_salt"], how).drop("_salt")
