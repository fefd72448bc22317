"""Cell rows out as spreadsheet files: one ``.xlsx`` file per workbook.

Each workbook's cells come to one task in the order of the file and are written as a
stream, so a workbook of any size needs little memory.  Values read back exactly as they
were: characters that XML cannot hold are escaped the way spreadsheets do.
"""

from __future__ import annotations

import hashlib
import re
import zipfile
from collections.abc import Iterator
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import materialize, ship_package
from dealscope.sources.workbooks import ESCAPED, MAIN_NS, PACKAGE_NS, REL_NS, column_name, decode_workbooks

# Limits of the file format.
LAST_ROW, LAST_COLUMN, LONGEST_TEXT, LONGEST_SHEET_NAME = 1_048_576, 16_384, 32_767, 31

_NOT_IN_XML = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"
_TO_ESCAPE = re.compile(f"{ESCAPED.pattern}|{_NOT_IN_XML}|\r")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_LINE_BREAKS = {"\n": "&#10;", "\r": "&#13;", "\t": "&#9;"}

_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET = "application/vnd.openxmlformats-officedocument.spreadsheetml"


def workbook_problems(cells: DataFrame) -> DataFrame:
    """``workbook_id`` and ``reason`` of every workbook that the file format cannot hold."""
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False))) > 0
    name = F.length("sheet")
    reasons = {
        "row_out_of_range": count(~F.col("row_no").between(1, LAST_ROW)),
        "column_out_of_range": count(~F.col("col_no").between(1, LAST_COLUMN)),
        "text_too_long": count(F.length("value") > LONGEST_TEXT),
        "bad_sheet_name": count(~name.between(1, LONGEST_SHEET_NAME) | F.col("sheet").rlike(f"[\\[\\]:*?/\\\\]|{_NOT_IN_XML}")),
        "repeated_sheet_name": F.count_distinct(F.lower("sheet")) < F.count_distinct("sheet"),
        "bad_link": count(F.col("hyperlink").rlike(_NOT_IN_XML)),
    }
    first = F.coalesce(*[F.when(failed, reason) for reason, failed in reasons.items()])
    return cells.groupBy("workbook_id").agg(first.alias("reason")).where("reason is not null")


def save_workbooks(cells: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write one file per workbook into ``folder``; return the cells read back from the
    files, and an error row for each workbook that could not be saved.

    Plain numbers, TRUE and FALSE, and formulas keep their type; other values become text.
    Cells with neither a value nor a link are left out.
    """
    spark = cells.sparkSession
    ship_package(spark)
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    problems = materialize(workbook_problems(cells))
    filled = cells.where("value is not null or hyperlink != ''").join(problems, "workbook_id", "left_anti")
    order = ["workbook_id", "sheet", "row_no", "col_no"]
    sorted_cells = filled.repartition("workbook_id").sortWithinPartitions(*order).select(*order, "value", "value_type", "hyperlink")
    saved = materialize(sorted_cells.mapInArrow(lambda batches: _write_files(batches, folder), "workbook_id string, file string"))
    files = spark.read.format("binaryFile").load(folder).select(F.regexp_extract("path", "[^/]+$", 0).alias("file"), "content")
    read, unreadable = decode_workbooks(files.join(saved, "file").select("workbook_id", "content"), exact=True)
    errors = problems.select(F.lit("workbooks").alias("stage"), F.col("workbook_id").alias("record_key"), "reason")
    return read.withColumn("value_type", F.when(F.col("value").isNotNull(), F.col("value_type"))), errors.unionByName(unreadable)


def file_name(workbook_id: str) -> str:
    """A short, safe file name that tells the workbook and is never shared by two.  It begins
    with a letter or digit, as Spark skips files that begin with an underscore."""
    stem = re.sub(r"[^A-Za-z0-9]+", "-", workbook_id.rpartition("/")[2].removesuffix(".xlsx"))[:60].strip("-")
    return f"{stem or 'workbook'}-{hashlib.sha1(workbook_id.encode()).hexdigest()[:16]}.xlsx"


def _write_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
    book = None
    for batch in batches:
        saved = []
        for workbook_id, *cell in zip(*(column.to_pylist() for column in batch.columns)):
            if book is None or book.workbook_id != workbook_id:
                if book is not None:
                    saved.append(book.close())
                book = WorkbookFile(store, path, workbook_id)
            book.add(*cell)
        yield _names(saved)
    yield _names([book.close()] if book is not None else [])


def _names(saved: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in saved], pa.string()) for i in (0, 1)], ["workbook_id", "file"])


class WorkbookFile:
    """A workbook written sheet by sheet and row by row.  It gets its name when complete, so
    a task that is run again replaces its own file."""

    def __init__(self, store: fs.FileSystem, folder: str, workbook_id: str) -> None:
        self.store, self.workbook_id, self.name = store, workbook_id, file_name(workbook_id)
        self.path = f"{folder}/{self.name}"
        self.own = f"{folder}/.{self.name}-{TaskContext.get().taskAttemptId()}"
        self.stream = store.open_output_stream(self.own, compression=None)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)
        self.sheets: list[str] = []
        self.part = None

    def add(self, sheet: str, row: int, col: int, value: str | None, value_type: str | None, link: str | None) -> None:
        if self.part is None or self.sheets[-1] != sheet:
            self._end_sheet()
            self.sheets.append(sheet)
            self.part = self.zip.open(f"xl/worksheets/sheet{len(self.sheets)}.xml", "w", force_zip64=True)
            self.part.write(f'{_HEAD}<worksheet xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheetData>'.encode())
            self.row, self.links = 0, []
        if row != self.row:
            self.part.write(("</row>" * (self.row > 0) + f'<row r="{row}">').encode())
            self.row = row
        address = f"{column_name(col)}{row}"
        self.part.write(cell_xml(address, value, value_type).encode())
        if link:
            self.links.append((address, link))

    def _end_sheet(self) -> None:
        if self.part is None:
            return
        links = "".join(f'<hyperlink ref="{address}" r:id="l{i}"/>' for i, (address, _) in enumerate(self.links))
        self.part.write(f"</row></sheetData>{f'<hyperlinks>{links}</hyperlinks>' if links else ''}</worksheet>".encode())
        self.part.close()
        if self.links:
            targets = (f'<Relationship Id="l{i}" Type="{REL_NS}/hyperlink" TargetMode="External" Target={quoteattr(link, _LINE_BREAKS)}/>' for i, (_, link) in enumerate(self.links))
            self.zip.writestr(f"xl/worksheets/_rels/sheet{len(self.sheets)}.xml.rels", _relationships(targets))

    def close(self) -> tuple[str, str]:
        """Finish the file and return the workbook's id and file name."""
        self._end_sheet()
        numbers = range(1, len(self.sheets) + 1)
        sheets = "".join(f'<sheet name={quoteattr(name, _LINE_BREAKS)} sheetId="{i}" r:id="s{i}"/>' for i, name in zip(numbers, self.sheets))
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_SPREADSHEET}.worksheet+xml"/>' for i in numbers)
        types = (
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET}.sheet.main+xml"/>{parts}'
        )
        self.zip.writestr("xl/workbook.xml", f'{_HEAD}<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheets}</sheets></workbook>')
        self.zip.writestr("xl/_rels/workbook.xml.rels", _relationships(f'<Relationship Id="s{i}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers))
        self.zip.writestr("_rels/.rels", _relationships(['<Relationship Id="b" Type="' + REL_NS + '/officeDocument" Target="xl/workbook.xml"/>']))
        self.zip.writestr("[Content_Types].xml", f'{_HEAD}<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">{types}</Types>')
        self.zip.close()
        self.stream.close()
        self.store.move(self.own, self.path)
        return self.workbook_id, self.name


def _relationships(items) -> str:
    return f'{_HEAD}<Relationships xmlns="{PACKAGE_NS}">{"".join(items)}</Relationships>'


def cell_xml(address: str, value: str | None, value_type: str | None) -> str:
    """A cell element that reads back as the value, with its type where the format has it."""
    if value is None:
        return f'<c r="{address}"/>'
    if value_type == "number" and _NUMBER.fullmatch(value):
        return f'<c r="{address}"><v>{value}</v></c>'
    if value_type == "boolean" and value in ("TRUE", "FALSE"):
        return f'<c r="{address}" t="b"><v>{int(value == "TRUE")}</v></c>'
    if value_type == "formula" and value.startswith("=") and len(value) > 1 and not re.search(_NOT_IN_XML, value):
        return f'<c r="{address}"><f>{escape(value[1:], {chr(13): "&#13;"})}</f></c>'
    text = _TO_ESCAPE.sub(lambda found: "_x005F_" + found[0][1:] if len(found[0]) > 1 else f"_x{ord(found[0]):04X}_", value)
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
