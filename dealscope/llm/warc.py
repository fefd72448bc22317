"""WARC archives of web pages: written with revisit records, and read past damage.

Archives are ordinary ``.warc.gz`` files with one compressed member per record, one file
per Spark task.  The reader checks every record; after a failed check it searches for the
next member or version line that begins a record, goes on there, and reports the bytes in
between as a gap.  Files are opened through Arrow's file systems, so the folder may be a
shared mount or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.session import ship_package

CHUNK = 1 << 20
BATCH_BYTES = 4_000_000

RECORD_SCHEMA = (
    "file string, position long, length long, record_type string, record_id string, target_uri string, "
    "date string, refers_to string, payload_digest string, payload binary, damage string"
)
_COLUMNS = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.\d\r\n[A-Za-z-]+:")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r\n[A-Za-z-]+:")


def write_archives(records: DataFrame, folder: str) -> int:
    """Write one record per row into ``folder`` and return their number.

    ``records`` has the string columns record_id, target_uri, date (ISO 8601) and
    refers_to, and the binary column payload.  A row with ``refers_to`` becomes a revisit
    record of that record, with the payload's digest but not its bytes; other rows become
    response records.  A null payload is an empty one, a null URI is left out.  A task that
    is run again replaces its own file.
    """
    ship_package(records.sparkSession)
    columns = records.select("record_id", "target_uri", "date", "refers_to", "payload")
    written = columns.mapInArrow(lambda batches: _write_file(batches, folder), "records long")
    return written.agg(F.sum("records")).first()[0] or 0


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _write_file(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    context, count = TaskContext.get(), 0
    store, path = _open(folder)
    name = f"{path}/pages-{context.partitionId():06d}.warc.gz"
    own = f"{path}/.{context.taskAttemptId()}.unfinished"
    store.create_dir(path)
    with store.open_output_stream(own, compression=None) as out:
        for batch in batches:
            for row in batch.to_pylist():
                packer = zlib.compressobj(wbits=31)
                out.write(packer.compress(record_bytes(row)) + packer.flush())
                count += 1
    store.move(own, name)
    yield pa.RecordBatch.from_pydict({"records": [count]})


def record_bytes(row: dict) -> bytes:
    """One WARC record, uncompressed."""
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
    block = http if row["refers_to"] else http + payload
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"] and f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {re.sub(r'[\x00-\x1f]', ' ', value)}\r\n" for name, value in headers.items() if value]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode() + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ``.warc`` and ``.warc.gz`` files under ``folder``, and every gap.

    A record has its type, headers, payload (without HTTP headers) and the SHA-1 digest in
    hexadecimal: of the payload, or for revisits the one they state.  A gap has null record
    columns and says in ``damage`` which check failed.  ``position`` and ``length`` are the
    bytes of the file.  A task holds one record at a time, and archives are read as a
    stream.  A folder without archives gives no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}").load(folder).select("path", "length")
    return files.mapInArrow(_read_files, RECORD_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            store, name = _open(path)
            with store.open_input_file(name) as file:
                for row in read_records(file, length):
                    rows.append({**dict.fromkeys(_COLUMNS), **row, "file": path})
                    size += len(row.get("payload") or b"") + 1_000
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
    yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [part.split() for part in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kinds[kind]) for name, kind in fields], _COLUMNS)


@dataclass
class Damage(Exception):
    """A failed check; ``framed`` if the record's end was still found."""

    reason: str
    framed: bool = False


class _Plain:
    """Bytes of an uncompressed archive from a position on."""

    def __init__(self, file, position: int, size: int):
        self.file, self.position, self.size = file, position, size
        self.buffer = b""

    def _more(self) -> bytes:
        self.file.seek(self.position)
        data = self.file.read(min(CHUNK, self.size - self.position))
        self.position += len(data)
        return data

    def fill(self, count: int) -> None:
        parts, length = [self.buffer], len(self.buffer)
        while length < count and (data := self._more()):
            parts.append(data)
            length += len(data)
        self.buffer = b"".join(parts)

    def take(self, count: int) -> bytes:
        self.fill(count)
        data, self.buffer = self.buffer[:count], self.buffer[count:]
        return data

    def ended(self) -> bool:
        self.fill(1)
        return not self.buffer

    def end(self) -> int:
        """Position in the file behind what has been taken."""
        return self.position - len(self.buffer)

    def has(self, data: bytes, at: int) -> bool:
        """Whether ``data`` comes ``at`` bytes on; what lies before it is not loaded."""
        self.file.seek(min(self.end() + at, self.size))
        return self.file.read(len(data)) == data


class _Member(_Plain):
    """Decompressed bytes of one gzip member."""

    def __init__(self, file, position: int, size: int):
        super().__init__(file, position, size)
        self.unpacker = zlib.decompressobj(wbits=31)

    def _more(self) -> bytes:
        while not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or super()._more()
            if not packed:
                raise Damage("compressed member is cut off")
            try:
                data = self.unpacker.decompress(packed, CHUNK)
            except zlib.error as error:
                raise Damage("compressed member is damaged") from error
            if data:
                return data
        return b""

    def ended(self) -> bool:
        """Whether nothing but blank lines is left."""
        while not super().ended() and self.buffer[:1] in b"\r\n":
            self.buffer = self.buffer.lstrip(b"\r\n")
        return not self.buffer

    def has(self, data: bytes, at: int) -> bool:
        self.fill(at + len(data))
        return self.buffer[at : at + len(data)] == data

    def skip(self) -> None:
        """Drop the first byte and all others before the next version line, if any."""
        self.buffer, length = self.buffer[1:], -1
        while not (start := _VERSION.search(self.buffer)) and len(self.buffer) > length:
            self.buffer = self.buffer[-64:]
            length = len(self.buffer)
            self.fill(length + 1)
        self.buffer = self.buffer[start.start() :] if start else b""

    def end(self) -> int:
        return self.position - len(self.unpacker.unused_data) - len(self.unpacker.unconsumed_tail)


def read_records(file, size: int) -> Iterator[dict]:
    """Records and gaps of an open archive of ``size`` bytes, in order."""
    position = 0
    while position < size:
        file.seek(position)
        packed = file.read(2) == b"\x1f\x8b"
        source = (_Member if packed else _Plain)(file, position, size)
        begin, ended = position, False
        try:
            while not ended:
                try:
                    row = _parse(source)
                except Damage as damage:
                    if not damage.framed:
                        if not packed:
                            raise
                        source.skip()
                    row = {"damage": damage.reason}
                # A member's check sum comes after its last record.
                ended = source.ended() if packed else True
                yield row | {"position": begin, "length": source.end() - begin}
                begin = source.end()
            position = begin
        except Damage as damage:
            position = _next_start(file, max(begin, position + 1), size)
            yield {"position": begin, "length": position - begin, "damage": damage.reason}


def _parse(source: _Plain) -> dict:
    """Take one record; one whose end is not found is left in ``source``."""
    head = b""
    while b"\r\n\r\n" not in head:
        source.fill(len(head) + 1)
        if len(source.buffer) == len(head):
            raise Damage("record header is cut off")
        head = source.buffer
        if not re.match(rb"WARC/1\.\d\r\n", head[:10]) and len(head) >= 10:
            raise Damage("no version line")
    head = head[: head.index(b"\r\n\r\n") + 4]
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"\d{1,18}", length, re.ASCII):
        raise Damage("no content length")
    end = len(head) + int(length)
    if not source.has(b"\r\n\r\n", end):
        raise Damage("record does not end where its length says")
    block = source.take(end + 4)[len(head) : -4]
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    kind, stated = headers.get("warc-type"), _hex_digest(headers.get("warc-payload-digest", ""))
    digest = stated if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    if stated and stated != digest:
        raise Damage("payload digest differs", framed=True)
    return {
        "record_type": kind,
        "record_id": _bare(headers.get("warc-record-id")),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": _bare(headers.get("warc-refers-to")),
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }


def _bare(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")


def _hex_digest(stated: str) -> str | None:
    """A SHA-1 digest given in base 32 or hexadecimal; None for other kinds."""
    kind, _, value = stated.partition(":")
    if kind.lower() != "sha1":
        return None
    if re.fullmatch("[0-9a-fA-F]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", value) else None


def _next_start(file, position: int, size: int) -> int:
    """Position of the next gzip member or version line that begins a record, else ``size``."""
    while position < size:
        file.seek(position)
        data = file.read(CHUNK + 64)
        for match in _START.finditer(data):
            if match.start() >= CHUNK:
                break
            at = position + match.start()
            if match[0][:1] == b"W" or _begins_record(file, at, size):
                return at
        position += CHUNK
    return size


def _begins_record(file, position: int, size: int) -> bool:
    try:
        return _Member(file, position, size).take(7) == b"WARC/1."
    except Damage:
        return False
