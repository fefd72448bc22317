"""Workbook cell jobs: intake deals, comparables distances, and laying reports,
vendors and places out as cells merged over existing workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope import config
from dealscope.functions import clean_county, repair_map_link, strip, zip_clean
from dealscope.operators.extract import first_present
from dealscope.operators.joins import CELL_COLUMNS, join_config, merge_cells
from dealscope.plans.deals import invalid_reason, state_list

# ------------------------------------------------------------------------ intake


def deal_inputs(cells: DataFrame) -> DataFrame:
    """One deal per workbook with an intake sheet: C9 city, C10 state code,
    C11 ZIP, C12 county, as stored; a missing cell gives null."""
    sheet = cells.filter(F.col("sheet") == config.INTAKE_SHEET)
    aggs = [
        F.max(F.when((F.col("row_no") == r) & (F.col("col_no") == c), F.col("value"))).alias(name)
        for name, (r, c) in config.INTAKE_CELLS.items()
    ]
    return sheet.groupBy("workbook_id").agg(*aggs).select("workbook_id", *config.INTAKE_CELLS)


def intake_resolved(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Intake deals with cleaned fields, state name, validity and a deal id.

    The deal id is the 64-bit xxHash of the workbook path, so the same path always
    gets the same id across runs.
    """
    states = F.broadcast(state_list(facts))  # one page's table: bounded
    inputs = deal_inputs(cells)
    resolved = inputs.join(states, "state_code", "left").select(
        "workbook_id",
        F.xxhash64("workbook_id").alias("deal_id"),
        "city",
        "state_code",
        "state_name",
        zip_clean("zip").alias("zip"),
        clean_county("county").alias("county"),
    )
    valid = F.col("state_name").isNotNull() & F.col("county").isNotNull() & (strip("county") != "")
    return resolved.withColumn("valid", F.coalesce(valid, F.lit(False)))


INTAKE_COLUMNS = ["workbook_id", "deal_id", "city", "state_code", "state_name", "zip", "county"]


def deal_intake(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Validated, cleaned intake deals; invalid workbooks are left out (see intake_errors)."""
    return intake_resolved(cells, facts).filter(F.col("valid")).select(*INTAKE_COLUMNS)


def intake_errors(cells: DataFrame, facts: DataFrame) -> DataFrame:
    return intake_resolved(cells, facts).filter(~F.col("valid")).select(
        F.lit("intake").alias("stage"), F.col("workbook_id").alias("record_key"), invalid_reason().alias("reason")
    )


def intake_as_deals(intake: DataFrame) -> DataFrame:
    """Intake rows in the shape of the deal register, for the report jobs."""
    return intake.select(
        "deal_id", "city", "state_code", "zip", "county", F.lit(None).cast("string").alias("origin_url")
    )


# ------------------------------------------------------------------- comparables

def filter_linked_rows(cells: DataFrame) -> DataFrame:
    """Rows below the header whose link cell (column O) holds a non-empty value."""
    return cells.filter(
        (F.col("col_no") == config.COMP_LINK_COL)
        & (F.col("row_no") > 1)
        & F.col("value").isNotNull()
        & (F.col("value") != "")
    ).select(
        "workbook_id", "sheet", "row_no", F.col("value").alias("link"), F.col("value_type").alias("link_type")
    ).distinct()


def repaired_links(cells: DataFrame) -> DataFrame:
    """Text links of the linked rows with their repaired form (null when it cannot be repaired)."""
    return (
        filter_linked_rows(cells)
        .filter(F.col("link_type") == "text")
        .select("workbook_id", "sheet", "row_no", "link", repair_map_link("link").alias("repaired"))
    )


def _comp_lookups(cells: DataFrame, facts: DataFrame) -> DataFrame:
    linked = filter_linked_rows(cells)
    numeric = F.col("link_type").isin("number", "boolean")
    lookup = F.when(~numeric, repair_map_link("link"))
    distances = first_present(facts.filter(F.col("kind") == "directions")).select(
        F.col("request_key").alias("lookup"), F.lit(True).alias("has_page"), "distance", "source"
    )
    rows = linked.withColumn("numeric", numeric).withColumn("lookup", lookup)
    return rows.join(distances, "lookup", "left")


def comp_updates(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Column M cells to write: the distance text, or a null cell when the lookup failed."""
    rows = _comp_lookups(cells, facts).filter(~F.col("numeric") & F.col("lookup").isNotNull())
    found = F.col("source").isNotNull()
    return rows.select(
        "workbook_id",
        "sheet",
        "row_no",
        F.lit(config.COMP_DISTANCE_COL).alias("col_no"),
        F.when(found, F.col("distance")).alias("value"),
        F.when(found, F.lit("text")).alias("value_type"),
        F.lit(None).cast("string").alias("hyperlink"),
    )


def failed_comps(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Linked rows without a distance: (workbook_id, sheet, row_no, link, reason)."""
    rows = _comp_lookups(cells, facts)
    reason = (
        F.when(F.col("numeric"), F.lit("numeric_link"))
        .when(F.col("lookup").isNull(), F.lit("malformed_link"))
        .when(F.col("source").isNull(), F.lit("no_distance"))
    )
    failed = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return failed.select("workbook_id", "sheet", "row_no", "link", "reason")


def comp_errors(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Malformed links, numeric links and missing distances, as rows of an errors table."""
    return failed_comps(cells, facts).select(
        F.lit("comps").alias("stage"),
        F.concat_ws(config.KEY_SEP, "workbook_id", "sheet", F.col("row_no").cast("string")).alias("record_key"),
        "reason",
    )


def comp_distances(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Every input cell, with each linked row's column M set to its distance."""
    return merge_cells(cells, comp_updates(cells, facts))


# ------------------------------------------------------------------- layouts


def layout_cells(report: DataFrame, layout: DataFrame) -> DataFrame:
    """The 68 cells of each report row: value cells hold the field as text
    (integers in plain digits, type 'number'), link cells hold the label and the
    URL field as hyperlink."""
    fields = [f for f in report.schema.fields if f.name != "deal_id"]
    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field"),
                F.col(f.name).cast("string").alias("text"),
                F.lit(isinstance(f.dataType, (T.LongType, T.IntegerType))).alias("is_int"),
            )
            for f in fields
        ]
    )
    long = report.select("deal_id", F.inline(pairs))
    spots = layout.select("sheet", "row_no", "col_no", "field", "link_label")
    joined = join_config(long, spots, ["field"], salt_by="deal_id")
    is_link = F.col("link_label").isNotNull()
    return joined.select(
        "deal_id",
        "sheet",
        "row_no",
        "col_no",
        F.when(is_link, F.col("link_label")).otherwise(F.col("text")).alias("value"),
        F.when(is_link, F.lit("text")).when(F.col("is_int"), F.lit("number")).otherwise(F.lit("text")).alias(
            "value_type"
        ),
        F.when(is_link, F.col("text")).alias("hyperlink"),
    )


def sheet_cells(cells: DataFrame, sheet: str) -> DataFrame:
    return cells.filter(F.col("sheet") == sheet).select(*CELL_COLUMNS)


def demographics_updates(intake: DataFrame, report: DataFrame, layout: DataFrame) -> DataFrame:
    """Layout cells of each intake workbook's report row, addressed by workbook."""
    laid = layout_cells(report, layout)
    return laid.join(intake.select("deal_id", "workbook_id"), "deal_id").select(*CELL_COLUMNS)


def merged_sheet(cells: DataFrame, updates: DataFrame, intake: DataFrame, sheet: str) -> DataFrame:
    """Every cell of ``sheet`` of each intake workbook after merging the updates."""
    current = sheet_cells(cells, sheet).join(intake.select("workbook_id"), "workbook_id", "left_semi")
    return merge_cells(current, updates.filter(F.col("sheet") == sheet))


def vendor_updates(cells: DataFrame, intake: DataFrame, directory: DataFrame) -> DataFrame:
    """Name and phone cells and the link cell of each vendor row on the vendor sheet."""
    rows = directory.join(intake.select("deal_id", "workbook_id"), "deal_id")
    existing = sheet_cells(cells, config.VENDOR_SHEET).filter(F.col("col_no") == config.VENDOR_LINK_COL).select(
        "workbook_id", "row_no", F.col("value").alias("old_value"), F.col("value_type").alias("old_type")
    ).distinct()
    text_cells = rows.select(
        "workbook_id",
        "row_no",
        F.inline(
            F.array(
                F.struct(F.lit(config.VENDOR_NAME_COL).alias("col_no"), F.col("name").alias("value")),
                F.struct(F.lit(config.VENDOR_PHONE_COL).alias("col_no"), F.col("phone").alias("value")),
            )
        ),
    ).select(
        "workbook_id",
        F.lit(config.VENDOR_SHEET).alias("sheet"),
        "row_no",
        F.col("col_no").cast("int").alias("col_no"),
        "value",
        F.lit("text").alias("value_type"),
        F.lit(None).cast("string").alias("hyperlink"),
    )
    link_cells = rows.join(existing, ["workbook_id", "row_no"], "left").select(
        "workbook_id",
        F.lit(config.VENDOR_SHEET).alias("sheet"),
        "row_no",
        F.lit(config.VENDOR_LINK_COL).alias("col_no"),
        F.col("old_value").alias("value"),
        F.when(F.col("old_type").isNotNull(), F.col("old_type")).otherwise(F.lit("text")).alias("value_type"),
        F.col("link").alias("hyperlink"),
    )
    return text_cells.unionByName(link_cells)
