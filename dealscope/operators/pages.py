"""Read the facts every job needs out of one saved page.

``page_facts(kind, url, html)`` parses a page once and returns long rows
``(field, group_pos, pos, col_pos, label, text, href)``.  What is read depends on
the page kind; the selectors below are the ones the sites' pages use.  The
Spark side (``dealscope.operators.extract``) runs this inside ``mapInArrow`` so
that no markup ever crosses a shuffle: only these small rows do.

Fields
------
``#page``           one row per page (marks that the page exists)
``cell``            table cells: group_pos table, pos body row, col_pos column,
                    label header text, text clean cell text
``card_p``          overview card paragraphs: group_pos card, pos paragraph, raw text
``chart``           raw text of the rent chart script
``census_total``    raw text of the census total cell
``crime_td``        raw crime cells, pos = cell index (3, 4, 5)
``entry``           list entries of series listing pages: clean text, first link
``title``           series titles: clean text, first link
``link``            selected links: clean text, absolute href
``obs_value``       clean text of the series value
``option``          search-box suggestions, raw text
``geo_label``       quick-facts column labels, raw text
``facts_value``     quick-facts values: group_pos metric, pos column from 0
``biz_name``        vendor name, clean text
``sidebar_p``       vendor sidebar paragraphs, raw text
``origin_address``  parcel address, clean text
``place_name``      place name, clean text
``place_address``   place address, clean text
``distance``        travel distance, clean text; label 'primary' or 'alternate'
"""

from __future__ import annotations

from urllib.parse import urljoin

from dealscope.operators import markup as m

# Child paths under the directions trip element: primary layout, then alternate.
PRIMARY_DISTANCE_PATH = "div/div[1]/div[1]/div[2]/div"
ALTERNATE_DISTANCE_PATH = "div/div[3]/div[1]/div[2]"
DIRECTIONS_TRIP_ID = "section-directions-trip-0"

# Quick-facts value rows: (metric, tbody data-topic, 0-based row in that tbody).
FACTS_ROWS = (
    ("household_income", "Income & Poverty", 1),
    ("home_value", "Housing", 3),
    ("gross_rent", "Housing", 6),
)
FACTS_METRICS = tuple(metric for metric, _, _ in FACTS_ROWS)

_PRIMARY = m.parse_steps(PRIMARY_DISTANCE_PATH)
_ALTERNATE = m.parse_steps(ALTERNATE_DISTANCE_PATH)


def _first_table_in(root: m.Node, container_pred) -> m.Node | None:
    box = root.find(container_pred)
    return box.find(m.tag_is("table")) if box is not None else None


def _main_table(kind: str, root: m.Node) -> m.Node | None:
    if kind == "state_codes":
        return root.find(m.tag_class("table", "sgmltable"))
    if kind == "zip_economy":
        return root.find(m.tag_id("table", "econGrid"))
    if kind == "zip_housing":
        return root.find(m.tag_id("table", "houseGrid"))
    if kind == "city_population":
        return _first_table_in(root, m.tag_id("div", "byPopulation"))
    if kind == "county_population":
        return _first_table_in(root, m.tag_class("div", "county-table"))
    if kind == "employment":
        return root.find(m.tag_class("table", "av-default"))
    if kind == "census_2000":
        return root.find(m.tag_class("table", "data_table"))
    return None


TABLE_KINDS = (
    "state_codes",
    "zip_economy",
    "zip_housing",
    "city_population",
    "county_population",
    "employment",
    "census_2000",
)


def _abs(url: str | None, href: str | None) -> str | None:
    if href is None:
        return None
    try:
        return urljoin(url or "", href)
    except ValueError:
        return href


def _first_href(node: m.Node, url: str | None) -> tuple[m.Node | None, str | None]:
    a = node.find(m.tag_is("a"))
    if a is None:
        return None, None
    return a, _abs(url, a.attrs.get("href"))


def page_facts(kind: str, url: str | None, html: str) -> list[tuple]:
    """All facts of one page as ``(field, group_pos, pos, col_pos, label, text, href)``."""
    out: list[tuple] = [("#page", 0, 0, 0, None, None, None)]
    root = m.parse(html)

    def add(field, text, group_pos=0, pos=0, col_pos=0, label=None, href=None):
        out.append((field, group_pos, pos, col_pos, label, text, href))

    table = _main_table(kind, root)
    if table is not None:
        for row_pos, col_pos, header, text in m.table_cells(table):
            add("cell", text, 0, row_pos, col_pos, header)

    if kind == "zip_overview":
        body = root.find(m.tag_class_exact("div", "card-body container"))
        row = body.find(m.tag_class("div", "row")) if body is not None else None
        if row is not None:
            cards = row.find_all(m.tag_class_exact("div", "col-md-4 px-1"))
            for card_pos, card in enumerate(cards):
                for p_pos, p in enumerate(card.find_all(m.tag_is("p"))):
                    add("card_p", p.text(), card_pos, p_pos)

    elif kind == "zip_housing":
        cards = root.find_all(m.tag_class("div", "card"))
        if len(cards) > 1:
            script = cards[1].find(m.tag_is("script"))
            if script is not None:
                add("chart", script.text())

    elif kind == "census_2000" and table is not None:
        tr = table.find(m.tag_class_exact("tr", "data_body __total"))
        if tr is not None:
            tds = [c for c in tr.elements() if c.tag == "td"]
            if len(tds) > 3:
                add("census_total", tds[3].text(), pos=3)

    elif kind == "crime":
        node = root.find(m.tag_class_exact("div", "section spaced-out"))
        for pred in (
            m.tag_class_exact("div", "twelve columns"),
            m.tag_class("div", "table-overflow-container"),
            m.tag_class("tr", "summary"),
        ):
            node = node.find(pred) if node is not None else None
        if node is not None:
            tds = [c for c in node.elements() if c.tag == "td"]
            for i in (3, 4, 5):
                if i < len(tds):
                    add("crime_td", tds[i].text(), pos=i)

    elif kind in ("series_states", "series_counties"):
        box = root.find(m.tag_class("div", "states" if kind == "series_states" else "counties"))
        if box is not None:
            link_pos = 0
            for li_pos, li in enumerate(box.find_all(m.tag_is("li"))):
                a, href = _first_href(li, url)
                add("entry", li.clean_text(), pos=li_pos, href=href)
                if a is not None:
                    add("link", a.clean_text(), pos=link_pos, href=href)
                    link_pos += 1

    elif kind == "series_state":
        box = root.find(m.tag_class("div", "region-links"))
        if box is not None:
            for pos, a in enumerate(box.find_all(m.tag_is("a"))):
                add("link", a.clean_text(), pos=pos, href=_abs(url, a.attrs.get("href")))

    elif kind == "series_list":
        link_pos = 0
        for pos, div in enumerate(root.find_all(m.tag_class("div", "series-title"))):
            a, href = _first_href(div, url)
            add("title", div.clean_text(), pos=pos, href=href)
            if a is not None:
                add("link", a.clean_text(), pos=link_pos, href=href)
                link_pos += 1

    elif kind == "series_value":
        span = root.find(m.tag_class("span", "obs-value"))
        if span is not None:
            add("obs_value", span.clean_text())

    elif kind == "geo_suggestions":
        pos = 0
        for li in root.find_all(m.tag_class("li", "ui-menu-item")):
            for div in li.find_all(m.tag_is("div")):
                add("option", div.text(), pos=pos)
                pos += 1

    elif kind == "geo_facts":
        tables = root.find_all(m.tag_class("table", "type"))
        if tables:
            for pos, div in enumerate(tables[0].find_all(m.tag_class("div", "geo-box"))):
                add("geo_label", div.text(), pos=pos)
        if len(tables) > 1:
            for metric_pos, (_, topic, row_index) in enumerate(FACTS_ROWS):
                body = tables[1].find(m.tag_attr("tbody", "data-topic", topic))
                rows = [r for r in body.elements() if r.tag == "tr"] if body is not None else []
                if row_index < len(rows):
                    tds = [c for c in rows[row_index].elements() if c.tag == "td"]
                    for i, td in enumerate(tds[1:]):
                        add("facts_value", td.clean_text(), metric_pos, i)

    elif kind in ("vendor_search", "place_search"):
        cls = "biz-link" if kind == "vendor_search" else "result-link"
        for pos, a in enumerate(root.find_all(m.tag_class("a", cls))):
            add("link", a.clean_text(), pos=pos, href=_abs(url, a.attrs.get("href")))

    elif kind == "vendor_detail":
        name = root.find(m.tag_class("h1", "biz-name"))
        if name is not None:
            add("biz_name", name.clean_text())
        sidebar = root.find(m.tag_class("div", "biz-sidebar"))
        if sidebar is not None:
            for pos, p in enumerate(sidebar.find_all(m.tag_is("p"))):
                add("sidebar_p", p.text(), pos=pos)

    elif kind == "origin_place":
        span = root.find(m.tag_class("span", "place-address"))
        if span is not None:
            add("origin_address", span.clean_text())

    elif kind == "place_detail":
        for title in root.find_all(m.tag_class("h1", "place-title")):
            span = title.find(m.tag_is("span"))
            if span is not None:
                add("place_name", span.clean_text())
                break
        address = root.find(m.tag_class("div", "place-address"))
        if address is not None:
            add("place_address", address.clean_text())

    elif kind == "directions":
        trip = root.find(m.tag_id(None, DIRECTIONS_TRIP_ID))
        primary = m.child_path(trip, _PRIMARY)
        if primary is not None:
            add("distance", primary.clean_text(), label="primary")
        else:
            alternate = m.child_path(trip, _ALTERNATE)
            if alternate is not None:
                add("distance", alternate.clean_text(), label="alternate")

    return out
