"""Dated URL lists compared with reference SQL."""

from __future__ import annotations

from datetime import datetime
from importlib import resources

import duckdb

from dealscope.llm.url_lists import judge_captures


def day(number: int | None) -> datetime | None:
    return number and datetime(2024, 1, number)


CAPTURES = [
    (1, "http://Shop.A.example/x?y", day(5)),
    (2, "https://shop.a.example:80/", day(10)),
    (3, "https://a.example./", day(20)),
    (4, "https://b.example/#top", day(1)),
    (5, None, day(5)),
    (6, "not a url", day(5)),
    (7, "https://a.example/", None),
    (8, "http://xa.example/", day(20)),
    (9, "http://b.example/a|b", day(1)),
    (10, "http://b.example/a b?{c}=100%", day(1)),
    (11, "HTTPS://my_shop.b.example/", day(1)),
    (12, "http://name:word@b.example:80/", day(1)),
    (13, "//b.example\\@c.example/", day(1)),
    (14, "http://www.c.test/", day(1)),
    (15, "http://test/", day(1)),
    (16, "http://[::1]:80/b.example", day(1)),
    (17, "http://axb.test2/", day(1)),
]
ENTRIES = [
    ("spam", "a.example", "block", day(2)),
    ("spam", "shop.a.example", "allow", day(7)),
    ("spam", "shop.a.example", "remove", day(10)),
    ("spam", "a.example", "remove", day(15)),
    ("adult", "A.example.", "allow", day(15)),
    ("adult", "b.example", "block", day(1)),
    ("adult", "b.example", "allow", day(1)),
    ("adult", "b.example", "allow", day(1)),
    ("adult", "test", "block", day(1)),
    ("adult", "a_b.test2", "block", day(1)),
    (None, "b.example", "block", day(1)),
    ("adult", None, "block", day(1)),
    ("adult", "b.example", "unknown", day(1)),
    ("adult", "b.example", "remove", None),
]


def test_matches_reference_sql(spark):
    captures = spark.createDataFrame(CAPTURES, "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame(ENTRIES, "list_name string, domain string, action string, listed_at timestamp")
    got = {row.page_id: tuple(row) for row in judge_captures(captures, entries).collect()}
    assert {page for page, row in got.items() if row[1]} == {1, 2, 4, *range(9, 16)}
    con = duckdb.connect()
    con.register("captures", captures.toPandas())
    con.register("entries", entries.toPandas())
    want = con.execute(resources.files("dealscope.llm").joinpath("judged_captures.sql").read_text()).fetchall()
    assert got == {row[0]: row for row in want}
    assert not any(row.blocked for row in judge_captures(captures, entries.limit(0)).collect())
    assert judge_captures(captures.limit(0), entries).collect() == []
