"""Portfolio summaries on small tables and on the pages of tests/world.py."""

from __future__ import annotations

import tempfile

from dealscope import jobs
from dealscope.plans import market
from tests import world


def test_lot_prices(spark):
    sheet = [["City", " State ", "Lot acres", "Asking price", "City"]]
    sheet += [["Port", "AL", 2, 100, "x"], ["Port ", "AL", 1, 70, ""], ["Port", "AL", 1, 10, ""], ["Port", "AL", 4, 80, ""]]
    sheet += [["Port", "al", 1, 5, ""], [" ", "AL", 1, 5, ""], ["Port", "AL", 0, 5, ""], ["Port", "AL", "1", 5, ""], ["Port", None, 1, 5, ""]]
    cells = [
        ("w", "s", row, col, str(value), "number" if isinstance(value, int) else "text")
        for row, values in enumerate(sheet, 1)
        for col, value in enumerate(values, 1)
        if value is not None
    ]
    cells += [("w", "other", 1, 1, "City", "text"), ("w", "other", 2, 1, "Port", "text")]
    table = spark.createDataFrame(cells, "workbook_id string, sheet string, row_no int, col_no int, value string, value_type string")
    got = {tuple(row) for row in market.lot_prices(table).collect()}
    assert got == {("AL", "Port", 4, 10.0, 35.0, 70.0), ("al", "Port", 1, 5.0, 5.0, 5.0)}


def test_miles(spark):
    texts = ["2.4 mi", "1,320 FT", "", "3 min", None, " 1,000.5 Mi ", ".5mi", "mi"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(market.miles("t"))
    assert [row[0] for row in rows.collect()] == [2.4, 0.25, None, None, None, 1000.5, 0.5, None]


def test_contacts_and_nearest_places(spark):
    base = world.write_world(spark, tempfile.mkdtemp(prefix="dealscope-world-"))
    contacts = {row.phone: row for row in jobs.vendor_contacts(spark, base).collect()}
    assert set(contacts) == {"555112"}  # the second number of the last link to the firm
    contact = contacts["555112"]
    assert (contact.names, contact.trades, contact.zips) == (["Bright Co"], ["Electricians"], ["00734"])
    rows = {row.category: row for row in jobs.nearest_amenities(spark, base).collect() if row.places}
    assert [tuple(row)[2:] for row in rows.values()] == [(2, "Central Station", "2 Rail Rd", "https://map.example/place/p1", 2.5)]
