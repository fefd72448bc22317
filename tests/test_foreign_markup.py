"""The page parser on a table of loosely written pages from elsewhere: unclosed
tags, markup inside scripts and comments, several languages."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from dealscope.operators import markup as m


def test_parser_reads_every_page_and_keeps_script_text(data_dir):
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "pages.parquet"), columns=["page_id", "html"])
    for page_id, html in zip(table.column("page_id").to_pylist(), table.column("html").to_pylist()):
        root = m.parse(html)
        # Every script keeps its text, markup-like content included, and adds no elements.
        for script in root.find_all(m.tag_is("script")):
            assert script.elements() == []
        scripts = "".join(s.text() for s in root.find_all(m.tag_is("script")))
        assert scripts.count("</p>") == sum(s.count("</p>") for s in re.findall(r"<script[^>]*>(.*?)</script>", html, re.S)), page_id
        # Links outside scripts and comments are all found, in document order.
        visible = re.sub(r"<script.*?</script>|<!--.*?-->", "", html, flags=re.S)
        hrefs = re.findall(r"<a\s+[^>]*href=\"([^\"]*)\"", visible)
        assert [a.attrs.get("href") for a in root.find_all(m.tag_is("a"))] == hrefs, page_id
