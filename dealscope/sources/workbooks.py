"""Workbook files in, cell rows out.

``decode_workbooks`` takes a table of ``.xlsx`` files (or ``workbook_files`` reads a
folder of them) and decodes each file inside a task (``zipfile`` and ``xml.etree`` from
the standard library) into the cells table: one row per cell of every sheet that has a
value, formula or hyperlink.  A workbook is one file, so one task decodes it; the files
spread over the cluster.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.session import materialize, ship_package
from dealscope.sources.tables import CELLS_SCHEMA

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
NS = {"m": MAIN_NS, "r": REL_NS, "rel": PACKAGE_NS}
R_ID = f"{{{REL_NS}}}id"

# How texts hold characters that XML cannot: _x0007_ stands for U+0007.
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")

_REF = re.compile(r"([A-Z]+)([0-9]+)")


def split_ref(ref: str) -> tuple[int, int]:
    """'B12' -> (row 12, column 2)."""
    match = _REF.fullmatch(ref)
    if not match:
        raise ValueError(f"bad cell reference: {ref}")
    col = 0
    for ch in match.group(1):
        col = col * 26 + (ord(ch) - 64)
    return int(match.group(2)), col


def _rels(zf: zipfile.ZipFile, name: str) -> dict[str, str]:
    if name not in zf.namelist():
        return {}
    root = ET.fromstring(zf.read(name))
    return {r.get("Id"): r.get("Target") for r in root.findall("rel:Relationship", NS)}


def _text_of(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))
    half = lambda code: 0xD800 <= code < 0xE000  # half of a character beyond U+FFFF: left as it is
    return ESCAPED.sub(lambda found: found[0] if half(int(found[1], 16)) else chr(int(found[1], 16)), text)


# A quoted text or sheet name, or a cell reference that is no part of a longer name.
_FORMULA_PARTS = re.compile(r"""("[^"]*"|'[^']*')|(?<![\w.$])(\$?)([A-Z]{1,3})(\$?)([0-9]+)(?![\w(.])""")


def column_name(number: int) -> str:
    name = ""
    while number:
        number, letter = divmod(number - 1, 26)
        name = chr(65 + letter) + name
    return name


def shift_formula(formula: str, rows: int, cols: int) -> str:
    """The formula as copied ``rows`` down and ``cols`` to the right: references move,
    except for the parts fixed with ``$``."""

    def moved(match: re.Match) -> str:
        quoted, fixed_col, col, fixed_row, row = match.groups()
        if quoted:
            return quoted
        if not fixed_col:
            col = column_name(split_ref(col + "1")[1] + cols)
        return f"{fixed_col}{col}{fixed_row}{row if fixed_row else int(row) + rows}"

    return _FORMULA_PARTS.sub(moved, formula)


def _elements(zf: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """Elements of one name in a sheet, read as a stream: finished rows are let go."""
    with zf.open(part) as stream:
        for _, element in ET.iterparse(stream):
            if element.tag == f"{{{NS['m']}}}{name}":
                yield element
            if element.tag == f"{{{NS['m']}}}row":
                element.clear()


class SheetLinks:
    """The external links of a sheet, found by the address of a cell.

    Files list their cells row by row, so only the links of the current row are looked at.
    """

    def __init__(self, elements: Iterator[ET.Element], targets: dict[str, str]) -> None:
        self.links = []
        for link in elements:
            target = targets.get(link.get(R_ID))
            if target is not None:
                ends = [split_ref(ref) for ref in link.get("ref").split(":")]
                self.links.append((ends[0][0], ends[-1][0], ends[0][1], ends[-1][1], target))
        self.by_row = sorted(range(len(self.links)), key=lambda i: self.links[i][0])
        self.used: set[int] = set()
        self._restart()

    def _restart(self) -> None:
        self.row, self.coming, self.open, self.columns, self.wide = 0, 0, [], {}, []

    def _go_to(self, row: int) -> None:
        if row < self.row:
            self._restart()
        self.row = row
        while self.coming < len(self.by_row) and self.links[self.by_row[self.coming]][0] <= row:
            self.open.append(self.by_row[self.coming])
            self.coming += 1
        self.open = [i for i in self.open if self.links[i][1] >= row]
        self.columns, self.wide = {}, []
        for i in self.open:
            _, _, first, last, _ = self.links[i]
            if first == last:
                self.columns.setdefault(first, []).append(i)
            else:
                self.wide.append(i)

    def over(self, row: int, col: int) -> str | None:
        """Target of the last link set on a cell."""
        if row != self.row:
            self._go_to(row)
        found = self.columns.get(col, []) + [i for i in self.wide if self.links[i][2] <= col <= self.links[i][3]]
        self.used.update(found)
        return self.links[max(found)][4] if found else None

    def unused(self) -> list[tuple[int, int, int, int, str]]:
        """Links over no cell that was asked for."""
        return sorted(link for i, link in enumerate(self.links) if i not in self.used)


def _value(cell, shared: list[str], formulas: dict[str, tuple[int, int, str]], exact: bool = False) -> tuple[str | None, str]:
    """Value and value type of a cell; the first cell of a shared formula defines it.
    Numbers are written without exponent, unless ``exact``."""
    kind, formula, value = cell.get("t", "n"), cell.find("m:f", NS), cell.find("m:v", NS)
    text = value.text or "" if value is not None else None
    if formula is not None:
        row_no, col_no = split_ref(cell.get("r"))
        group = formula.get("si") if formula.get("t") == "shared" else None
        if formula.text and group is not None:
            formulas[group] = (row_no, col_no, formula.text)
        if formula.text:
            return "=" + formula.text, "formula"
        if group in formulas:
            first_row, first_col, pattern = formulas[group]
            return "=" + shift_formula(pattern, row_no - first_row, col_no - first_col), "formula"
        return text, "formula"
    if kind == "inlineStr":
        node = cell.find("m:is", NS)
        return (_text_of(node) if node is not None else None), "text"
    if kind == "n" and text:
        return (format(Decimal(text), "f") if "E" in text.upper() and not exact else text), "number"
    if text is None or kind == "n":
        return None, "number" if kind == "n" else "text"
    if kind == "b":
        return ("TRUE" if text == "1" else "FALSE"), "boolean"
    return (shared[int(text)] if kind == "s" else text), "text"


def decode_workbook(content: bytes, exact: bool = False) -> Iterator[tuple]:
    """Cells of every sheet as ``(sheet, row_no, col_no, value, value_type, hyperlink)``.

    A link set on a range belongs to each of its cells that the file stores, or to its
    first cell if there is none.  Styled cells without content are left out.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.findall("m:si", NS)]
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    book_rels = _rels(zf, "xl/_rels/workbook.xml.rels")
    for sheet in book.findall("m:sheets/m:sheet", NS):
        part = posixpath.normpath(posixpath.join("/xl", book_rels[sheet.get(R_ID)])).lstrip("/")
        folder, _, file_name = part.rpartition("/")
        links = SheetLinks(_elements(zf, part, "hyperlink"), _rels(zf, f"{folder}/_rels/{file_name}.rels"))
        formulas: dict[str, tuple[int, int, str]] = {}
        for cell in _elements(zf, part, "c"):
            row_no, col_no = split_ref(cell.get("r"))
            link = links.over(row_no, col_no)
            value, value_type = _value(cell, shared, formulas, exact)
            if value is not None or link is not None:
                yield sheet.get("name"), row_no, col_no, value, value_type, link
        for first_row, _, first_col, _, target in links.unused():
            yield sheet.get("name"), first_row, first_col, None, "text", target


_ARROW_CELLS = pa.schema(
    [
        ("workbook_id", pa.string()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("col_no", pa.int32()),
        ("value", pa.string()),
        ("value_type", pa.string()),
        ("hyperlink", pa.string()),
        ("problem", pa.string()),
    ]
)


def _decode_batches(batches: Iterator[pa.RecordBatch], exact: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, content in zip(batch.column("workbook_id"), batch.column("content")):
            name = workbook_id.as_py()
            try:
                rows = [(name, *cell, None) for cell in decode_workbook(content.as_py(), exact)]
            except (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, LookupError, ValueError, ArithmeticError) as error:
                rows = [(name, *[None] * 6, type(error).__name__)]
            columns = zip(*rows) if rows else [[]] * len(_ARROW_CELLS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_CELLS)], schema=_ARROW_CELLS)


def decode_workbooks(files: DataFrame, exact: bool = False) -> tuple[DataFrame, DataFrame]:
    """The cells table of all files (``workbook_id``, ``content``), and an error row for
    each file that cannot be read as a workbook, from which no cell is taken.  With
    ``exact``, numbers with an exponent stay as they are written."""
    ship_package(files.sparkSession)
    schema = T.StructType([*CELLS_SCHEMA.fields, T.StructField("problem", T.StringType())])
    decoded = materialize(files.select("workbook_id", "content").mapInArrow(lambda batches: _decode_batches(batches, exact), schema))
    errors = decoded.where("problem is not null").select(
        F.lit("workbooks").alias("stage"), F.col("workbook_id").alias("record_key"), F.lit("unreadable_file").alias("reason")
    )
    return decoded.where("problem is null").drop("problem"), errors


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """``workbook_id`` (path relative to ``folder``) and ``content`` of every ``.xlsx`` file."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    relative = F.expr(f"substring(path, {len(base) + 2})")
    return files.select(F.url_decode(relative).alias("workbook_id"), "content")
