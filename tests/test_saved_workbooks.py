"""Workbooks written as files and read back."""

from __future__ import annotations

import os

from dealscope import jobs
from dealscope.sources.tables import CELLS_SCHEMA
from dealscope.sources.workbook_writer import save_workbooks

# Value, type, and type as read back.
VALUES = [
    ("12.50", "number", "number"), ("-007", "number", "number"), ("1.5E-3", "number", "number"), ("NaN", "number", "text"), ("Infinity", "number", "text"),
    ("TRUE", "boolean", "boolean"), ("yes", "boolean", "text"), ("FALSE", "text", "text"), ('=A1&"<b>"\r\n', "formula", "formula"), ("A1", "formula", "text"),
    ("=", "formula", "text"), ("=x", "text", "text"), ("007", "text", "text"), ("", "text", "text"), (" a\r\nb\tc\r ", "text", "text"),
    ("\x00\x07_x0007_￿_x005f_", "text", "text"), ("<é😀&\">", "text", "text"), ("x" * 32_767, "text", "text"), ("=\x01", "formula", "text"),
]


def test_values_come_back_exactly(spark, tmp_path):
    link = "https://a.example/?q=a b&c=\"<é>\"\n"
    rows = [("comps/ä b.xlsx", "S & 'T'", i * 3 + 1, i % 40 + 1, value, kind, link if i % 3 == 0 else "") for i, (value, kind, _) in enumerate(VALUES)]
    rows += [("comps/ä b.xlsx", "Last", 1_048_576, 16_384, None, "text", link), ("comps/ä b.xlsx", "Last", 1, 1, None, "text", ""), ("b", "S", 1, 1, "1", "number", None)]
    limits = {
        "row_out_of_range": ("S", 1_048_577, 1, "x", None), "column_out_of_range": ("S", 1, 0, "x", None), "text_too_long": ("S", 1, 1, "x" * 32_768, None),
        "bad_sheet_name": ("a/b", 1, 1, "x", None), "repeated_sheet_name": ("s", 1, 1, "x", None), "bad_link": ("S", 1, 1, "x", "\x01"),
    }
    for reason, (sheet, row, col, value, to) in limits.items():
        rows += [(reason, sheet, row, col, value, "text", to), (reason, "S", 5, 5, "fine", "text", None)]
    cells, errors = save_workbooks(spark.createDataFrame(rows, CELLS_SCHEMA).repartition(3), str(tmp_path / "out"))
    kinds = {(value, kind): back for value, kind, back in VALUES} | {("1", "number"): "number", (None, "text"): None}
    expected = {(*row[:5], kinds[row[4], row[5]], row[6] or None) for row in rows if row[0] not in limits and (row[4] is not None or row[6])}
    assert {tuple(row) for row in cells.collect()} == expected
    assert {(row.record_key, row.reason) for row in errors.collect()} == {(reason, reason) for reason in limits}
    assert sum(name.endswith(".xlsx") and name[0] != "." for name in os.listdir(tmp_path / "out")) == 2


def test_finished_workbooks_hold_what_the_jobs_found(spark, odd):
    """Sheets that one job fills come back as that job gives them; all other cells are kept."""
    saved = {tuple(row) for row in jobs.save_workbooks(spark, odd).collect()}
    filled = lambda rows: {(*row[:5], row[5] if row[4] is not None else None, row[6] or None) for row in rows if row[4] is not None or row[6]}
    for job in (jobs.demographics_cells, jobs.vendor_cells):
        cells = filled(tuple(row) for row in job(spark, odd).collect())
        assert cells and cells <= saved
    distances = filled(tuple(row) for row in jobs.comp_distances(spark, odd).collect() if row.workbook_id.startswith("comps/"))
    assert distances == {row for row in saved if row[0].startswith("comps/")}
