"""The forgiving page parser: implicit closing, text, classes, tables and child paths.

All markup here is made up for the tests.
"""

import gc

import pyarrow as pa

from dealscope.operators import extract
from dealscope.operators import markup as m


def test_unclosed_paragraphs_end_at_the_next_block():
    root = m.parse("<div class='x'><p>one<p>two<div>three</div><p>four</div><p>five")
    texts = [p.text() for p in root.find_all(m.tag_is("p"))]
    assert texts == ["one", "two", "four", "five"]


def test_unclosed_list_items_and_cells():
    root = m.parse("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table>")
    assert [li.clean_text() for li in root.find_all(m.tag_is("li"))] == ["a", "bc", "c", "d"]
    table = root.find(m.tag_is("table"))
    assert m.table_cells(table) == [(0, 0, None, "1"), (0, 1, None, "2"), (1, 0, None, "3")]


def test_script_text_is_not_markup_and_references_are_decoded():
    root = m.parse("<div><script>var s = '</p><p>';</script><p>a &amp; b&nbsp;c</p></div>")
    assert root.find(m.tag_is("script")).text() == "var s = '</p><p>';"
    assert root.find(m.tag_is("p")).text() == "a & b\xa0c"


def test_stray_end_tags_are_ignored():
    root = m.parse("<div></span><p>x</b></p></div>")
    assert root.find(m.tag_is("p")).text() == "x"


def test_class_selectors():
    root = m.parse('<div class="card-body container"><div class="row extra">r</div></div>')
    assert root.find(m.tag_class_exact("div", "card-body container")) is not None
    assert root.find(m.tag_class_exact("div", "card-body")) is None
    assert root.find(m.tag_class("div", "row")).text() == "r"


def test_table_headers_colspan_and_hidden_rows():
    html = """<table><thead><tr><th>Year</th><th colspan=2>Pop</th></tr></thead>
    <tbody><tr><td> 2019 </td><td colspan="2">1,000</td></tr>
    <tr style="display: none"><td>hidden</td></tr><tr><td>2018</td><td>9</td><td>x</td></tr></tbody></table>"""
    cells = m.table_cells(m.parse(html).find(m.tag_is("table")))
    assert cells == [
        (0, 0, "Year", "2019"),
        (0, 1, "Pop", "1,000"),
        (0, 2, "Pop", "1,000"),
        (1, 0, "Year", "2018"),
        (1, 1, "Pop", "9"),
        (1, 2, "Pop", "x"),
    ]


def test_leading_th_rows_are_headers_without_thead():
    html = "<table><tr><th>A</th><th>B</th></tr><tr><td>1</td><td>2</td></tr><tr><th>z</th></tr></table>"
    cells = m.table_cells(m.parse(html).find(m.tag_is("table")))
    assert cells == [(0, 0, "A", "1"), (0, 1, "B", "2"), (1, 0, "A", "z")]


def test_nested_table_rows_are_not_counted():
    html = "<table><tr><td>a<table><tr><td>inner</td></tr></table></td></tr></table>"
    cells = m.table_cells(m.parse(html).find(m.tag_is("table")))
    assert [(r, c) for r, c, _, _ in cells] == [(0, 0)]


def test_child_path_takes_first_complete_match():
    html = (
        "<div id='t'><div><div><span>no</span></div></div>"
        "<div><div><div><div>a</div><div><div>found</div></div></div></div></div></div>"
    )
    trip = m.parse(html).find(m.tag_id(None, "t"))
    node = m.child_path(trip, m.parse_steps("div/div[1]/div[1]/div[2]/div"))
    assert node is not None and node.text() == "found"
    assert m.child_path(trip, m.parse_steps("div/div[3]")) is None


def test_deeply_unclosed_markup_does_not_overflow():
    root = m.parse("<div>" * 5000 + "deep")
    assert root.clean_text() == "deep"


def test_facts_of_a_large_batch_are_handed_on_in_parts():
    n = 1_000
    html = "<table class='sgmltable'>" + "<tr><td>a<td>b" * 5 + "</table>"
    columns = {"page_id": range(n), "kind": ["state_codes"] * n, "request_key": ["k"] * n, "url": ["u"] * n, "fetched_at": [None] * n}
    batch = pa.RecordBatch.from_pydict({name: list(values) for name, values in columns.items()} | {"html": [html] * n})
    parts = list(extract._facts_of_batches([batch]))
    assert max(len(part) for part in parts) < 1_000
    assert [row for part in parts for row in part["page_id"].to_pylist()] == [page for page in range(n) for _ in range(11)]


def test_a_tree_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        m.parse("<div><p>one<p>two</div>" * 100)
        assert gc.collect() < 100
    finally:
        gc.enable()
