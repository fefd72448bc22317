"""Archives: round trips, repeated pages, and reading past deliberately damaged bytes."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from dealscope.llm import jobs, warc

PAYLOADS = [b"", b"WARC/1.1\r\nnot a record", b"\r\n\r\n" * 50, *(bytes([65 + i]) * 700 for i in range(8))]


def record(number: int, payload: bytes) -> bytes:
    row = {"record_id": f"urn:page:{number}", "target_uri": "http://a.example/\r\nx", "date": "2024-01-01T00:00:00Z"}
    return warc.record_bytes(row | {"refers_to": None, "payload": payload})


def read(data: bytes) -> list[dict]:
    return list(warc.read_records(io.BytesIO(data), len(data)))


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_damage_costs_one_record(pack):
    parts = [pack(record(i, payload)) for i, payload in enumerate(PAYLOADS)]
    whole = b"".join(parts)
    assert [row["payload"] for row in read(whole)] == PAYLOADS
    start = sum(map(len, parts[:5]))
    broken = bytearray(whole)
    broken[start + len(parts[5]) - 12 : start + len(parts[5]) - 2] = b"\x00" * 10
    for data, lost in ((bytes(broken), 5), (whole[: start + 3] + whole[start + 40 :], 5), (whole[:-9], len(parts) - 1)):
        rows = read(data)
        gaps = [row for row in rows if "damage" in row]
        assert [row["payload"] for row in rows if "damage" not in row] == PAYLOADS[:lost] + PAYLOADS[lost + 1 :]
        assert len(gaps) == 1 and gaps[0]["position"] == sum(map(len, parts[:lost]))
        assert sum(row["length"] for row in rows) == len(data)


def test_archive_compressed_as_one_member_and_leading_junk():
    plain = b"".join(record(i, payload) for i, payload in enumerate(PAYLOADS))
    assert [row["payload"] for row in read(gzip.compress(plain))] == PAYLOADS
    rows = read(b"junk" * 99 + plain)
    assert rows[0]["length"] == 396 and rows[0]["damage"] == "no version line"
    assert len(rows) == len(PAYLOADS) + 1


def test_wrong_digest_is_a_gap_of_one_record():
    good = record(1, b"text one")
    rows = read(good.replace(b"text one", b"text two") + record(2, b"WARC/1.1\r\nA: b"))
    assert [row.get("damage") for row in rows] == ["payload digest differs", None]


class CountingFile(io.BytesIO):
    largest = 0

    def read(self, size=-1):
        data = super().read(size)
        self.largest = max(self.largest, len(data))
        return data


@pytest.mark.parametrize("digits", ["7", "99999999999"])
def test_a_wrong_length_loads_no_more_than_a_chunk(digits):
    """The lengths are made up for the test: one within the archive, one far beyond its end."""
    parts = [record(i, b"x" * 900_000) for i in range(12)]
    parts[0] = parts[0].replace(b"Content-Length: ", b"Content-Length: " + digits.encode(), 1)
    data = b"".join(parts)
    file = CountingFile(data)
    rows = list(warc.read_records(file, len(data)))
    assert rows[0]["damage"] == "record does not end where its length says" and rows[0]["length"] == len(parts[0])
    assert [row["record_id"] for row in rows[1:]] == [f"urn:page:{i}" for i in range(1, 12)]
    assert file.largest <= warc.CHUNK + 64


def test_damage_within_a_member_costs_one_record():
    """The damage is made for the test: a changed payload, a wrong length, a missing version line."""
    parts = [record(i, payload) for i, payload in enumerate(PAYLOADS)]
    for old, new in ((b"CCC", b"xCC"), (b"Content-Length: ", b"Content-Length: 9"), (b"WARC/1.1", b"WARC-1.1")):
        broken = parts[:5] + [parts[5].replace(old, new, 1)] + parts[6:]
        rows = read(gzip.compress(b"".join(broken)) + gzip.compress(parts[0]))
        assert [row.get("payload") for row in rows] == PAYLOADS[:5] + [None] + PAYLOADS[6:] + PAYLOADS[:1]


@pytest.mark.parametrize(("extra", "gaps"), [(b"\r\n", 0), (b"\r\n\r\n", 0), (b"more", 1)])
def test_bytes_behind_a_record_do_not_cost_the_next_member(extra, gaps):
    data = b"".join(gzip.compress(record(i, payload) + extra) for i, payload in enumerate(PAYLOADS))
    rows = read(data)
    assert [row["payload"] for row in rows if "damage" not in row] == PAYLOADS
    assert len(rows) == len(PAYLOADS) * (1 + gaps) and sum(row["length"] for row in rows) == len(data)


def test_repeated_pages_are_stored_once(spark, tmp_path):
    same, short = "ü" * 600, "s" * 999
    pages = [(1, "http://a.example", same), (2, None, same), (9, "http://b.example", same), (3, "u", short), (4, "u", short), (5, "u", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = {row.page_id: row for row in jobs.archived_pages(spark, str(tmp_path)).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {page: row.refers_to for page, row in rows.items()} == {1: 9, 2: 9, 9: None, 3: None, 4: None, 5: None}
    assert {page for page, row in rows.items() if row.record_type == "revisit"} == {1, 2}


def test_no_archives(spark, tmp_path):
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
