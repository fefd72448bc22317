"""A plain-Python demographics report, written independently of the Spark jobs,
to compare with them on small tables.  It shares only the page parser."""

from __future__ import annotations

import re

from dealscope.operators.pages import FACTS_METRICS, page_facts

CITY_YEARS, COUNTY_YEARS = (2010, 2018, 2019), (1990, 2010, 2018, 2019)
RENT = {"rent_1br": "1 Bedroom Home or Apart", "rent_2br": "2 Bedroom Home or Apart", "rent_3br": "3 Bedroom Home or Apart"}
OVERVIEW = {"population": (0, 1), "population_growth": (0, 2), "unemployment": (0, 4), "home_price": (1, 3), "median_age": (2, 1)}
TAB = "\t"


def strip(s):
    return None if s is None else s.strip()


def amount(s):
    if s is None:
        return None
    d = s.strip().replace("$", "").replace(",", "")
    return int(d) if re.fullmatch(r"[+-]?[0-9]+", d) and -(2**63) <= int(d) < 2**63 else None


def current_pages(snapshots):
    best = {}
    for r in snapshots:
        if r["status"] != 200 or r["html"] is None:
            continue
        key = (r["kind"], r["request_key"])
        if key not in best or (r["fetched_at"], r["page_id"]) > (best[key]["fetched_at"], best[key]["page_id"]):
            best[key] = r
    pages = {}
    for key, r in best.items():
        facts = page_facts(r["kind"], r["url"], r["html"])
        pages[key] = {"url": r["url"], "facts": facts}
    return pages


def field(page, name):
    return [f for f in page["facts"] if f[0] == name] if page else []


def cells(page):
    """{row: {col: (header, text)}} of the main table."""
    out = {}
    for f in field(page, "cell"):
        out.setdefault(f[2], {})[f[3]] = (f[4], f[5])
    return out


def lookup(page, label, col):
    rows = cells(page)
    for r in sorted(rows):
        if rows[r].get(0, (None, None))[1] == label:
            return rows[r].get(col, (None, None))[1]
    return None


def url_of(pattern, city, county, st):
    def rep(x, ch):
        return None if x is None else x.replace(" ", ch)

    parts = {"{city-}": rep(city, "-"), "{city+}": rep(city, "+"), "{county-}": rep(county, "-"), "{county+}": rep(county, "+"), "{ST}": st}
    out = pattern
    for k, v in parts.items():
        if k in out:
            if v is None:
                return None
            out = out.replace(k, v)
    return out


def clean_county(c):
    if c is None or "County" not in c:
        return c
    return c.replace("County", "").strip()


def zip_clean(z):
    return z.zfill(5) if z is not None and re.fullmatch(r"[0-9]{1,4}", z) else z


def key(*parts):
    return None if any(p is None for p in parts) else TAB.join(parts)


def population(pages, kind, table_url, census_url, years):
    out = {}
    page = pages.get((kind, table_url))
    if page:
        rows = cells(page)
        seen = set()
        for r in sorted(rows):
            by_header = {}
            for c in sorted(rows[r]):
                h, t = rows[r][c]
                h = "Growth Rate" if h == "Annual Growth Rate" else h
                by_header.setdefault(h, t)
            y = strip(by_header.get("Year"))
            if y is None or not re.fullmatch(r"[+-]?[0-9]+", y):
                continue
            y = int(y)
            if y in seen:
                continue
            seen.add(y)
            if y in years:
                out[y] = (amount(by_header.get("Population")), page["url"])
    census = pages.get(("census_2000", census_url))
    for f in field(census, "census_total"):
        out[2000] = (amount(f[5]), census["url"])
    return out


def report(deals, snapshots, patterns):
    pages = current_pages(snapshots)
    states = {}
    for (kind, _), page in pages.items():
        if kind != "state_codes":
            continue
        rows = cells(page)
        for r in sorted(rows):
            row = {h: t for h, t in rows[r].values()}
            code = row.get("Postal Code")
            if code is not None and code not in states:
                states[code] = row.get("State/District")
    out = {}
    for d in {r["deal_id"]: r for r in deals}.values():
        st = d["state_code"]
        name = states.get(st)
        county = clean_county(d["county"])
        if name is None or county is None or county.strip() == "":
            continue
        city, z = d["city"], zip_clean(d["zip"])
        u = {k: url_of(p, city, county, st) for k, p in patterns.items()}
        row = {"deal_id": d["deal_id"], "city": city, "state_code": st, "state_name": name, "zip": z, "county": county}
        # ZIP summary.
        ov = pages.get(("zip_overview", z))
        for f_name, (g, p) in OVERVIEW.items():
            vals = [f[5] for f in field(ov, "card_p") if f[1] == g and f[2] == p]
            row[f_name] = strip(vals[0]) if vals else None
        row["overview_url"] = ov["url"] if ov else None
        econ_url = hous_url = None
        if ov and ov["url"] and len(ov["url"].split("zip-code")) >= 2:
            a, b = ov["url"].split("zip-code")[:2]
            econ_url, hous_url = a + "economy/zip-code" + b, a + "housing/zip-code" + b
        row["economy_url"], row["housing_url"] = econ_url, hous_url
        econ, hous = pages.get(("zip_economy", econ_url)), pages.get(("zip_housing", hous_url))
        row["household_income"] = lookup(econ, "Household Income", 1)
        row["family_income"] = lookup(econ, "Family Median Income", 1)
        row["price_increase_1yr"] = lookup(hous, "Home Appr. Last 12 months", 1)
        row["rental_availability"] = lookup(hous, "Vacant For Rent", 1)
        rents = {}
        for f in field(hous, "chart"):
            script = f[5]
            labels = []
            for body in re.findall(r"categories\s*:\s*\[([^\[\]]*)\]", script):
                labels += [m[1] for m in re.findall(r"(['\"])(.*?)\1", body)]
            data = re.search(r"data\s*:\s*\[([^\[\]]*)\]", script)
            amounts = re.findall(r"\by\s*:\s*([^,}\s]+)", data.group(1)) if data else []
            for lab, val in zip(labels, amounts):
                rents[lab.replace("-", "").replace(".", "").strip()] = val
        for col, lab in RENT.items():
            row[col] = rents.get(lab)
        # Population.
        for level, years in (("city", CITY_YEARS), ("county", COUNTY_YEARS)):
            series = population(pages, f"{level}_population", u[f"{level}_population_url"], u[f"{level}_census_url"], years)
            for y in ((2000,) + years if level == "city" else (1990, 2000, 2010, 2018, 2019)):
                row[f"{level}_pop_{y}"] = series.get(y, (None, None))[0]
            row[f"{level}_census_url"] = series.get(2000, (None, None))[1]
            others = [v[1] for y, v in series.items() if y != 2000]
            row[f"{level}_population_url"] = others[0] if others else None
        # Unemployment.
        emp = pages.get(("employment", u["employment_url"]))
        for i, col in ((1, "unemployment_city"), (2, "unemployment_state"), (3, "unemployment_nation")):
            row[col] = lookup(emp, "Unemployment rate", i)
        row["employment_url"] = emp["url"] if emp else None
        county_rate = series_url = None
        states_page = next((p for (k, _), p in pages.items() if k == "series_states"), None)
        entries = sorted(field(states_page, "entry"), key=lambda f: f[2])
        match = next((f for f in entries if f[5].split("(")[0].strip().lower() == name.lower()), None)
        if match:
            links = sorted(field(pages.get(("series_state", match[6])), "link"), key=lambda f: f[2])
            if links:
                counties = sorted(field(pages.get(("series_counties", links[0][6])), "entry"), key=lambda f: f[2])
                cm = next((f for f in counties if county.lower() in f[5].lower()), None)
                if cm:
                    titles = sorted(field(pages.get(("series_list", cm[6])), "title"), key=lambda f: f[2])
                    tm = next((f for f in titles if "unemployment rate" in f[5].lower()), None)
                    if tm:
                        vp = pages.get(("series_value", tm[6]))
                        if vp:
                            series_url = vp["url"]
                            vals = field(vp, "obs_value")
                            county_rate = vals[0][5] + "%" if vals else None
        row["unemployment_county"], row["county_series_url"] = county_rate, series_url
        # Income and housing.
        labels = {"state": name, "nation": "United States"}
        for level, q, terms in (
            ("city", city, [city, name]),
            ("county", county, [county, "county", name]),
        ):
            sugg = pages.get(("geo_suggestions", key(st, q.lower() if q else None)))
            opts = sorted(field(sugg, "option"), key=lambda f: f[2])
            labels[level] = next(
                (" ".join(f[5].split()) for f in opts if all(t is not None and t.lower() in " ".join(f[5].split()).lower() for t in terms)),
                None,
            )
        facts_page = pages.get(("geo_facts", key(u["facts_url"], city.lower() if city else None, county.lower())))
        lab_list = {f[2]: f[5].strip() for f in field(facts_page, "geo_label")}
        maps = {m: {} for m in FACTS_METRICS}
        for f in sorted(field(facts_page, "facts_value"), key=lambda f: f[2]):
            if f[2] in lab_list:
                maps[FACTS_METRICS[f[1]]][lab_list[f[2]]] = f[5]
        for metric, prefix in zip(FACTS_METRICS, ("income", "home_value", "gross_rent")):
            for level in ("county", "city", "state", "nation"):
                lab = labels.get(level)
                row[f"{prefix}_{level}"] = amount(maps[metric].get(lab)) if lab is not None else None
        row["facts_url"] = facts_page["url"] if facts_page else None
        # Crime.
        crime = pages.get(("crime", u["crime_url"]))
        tds = {f[2]: f[5] for f in field(crime, "crime_td")}
        row["crime_city"] = tds[3].split(" ")[0] if 3 in tds else None
        row["crime_state"], row["crime_nation"] = tds.get(4), tds.get(5)
        out[d["deal_id"]] = row
    return out


def vendor_directory(deals, snapshots, categories, bands):
    """Rows (deal_id, category, row_no, name, phone, link) by hand."""
    pages = current_pages(snapshots)
    trades = [c["category"] for c in categories if c["job"] == "vendors"]
    band = {b["category"]: (b["start_row"], b["end_row"]) for b in bands}
    per_zip = {}

    def directory(z):
        if z in per_zip:
            return per_zip[z]
        rows = []
        for trade in trades:
            if trade not in band:
                continue
            search = pages.get(("vendor_search", key(trade, z)))
            vendors = {}
            for f in sorted(field(search, "link"), key=lambda f: f[2]):
                detail = pages.get(("vendor_detail", f[6]))
                if detail is None:
                    continue
                names = field(detail, "biz_name")
                if not names:
                    continue
                paras = sorted(field(detail, "sidebar_p"), key=lambda p: p[2])
                for i, p in enumerate(paras[:-1]):
                    if p[5] == "Phone number":
                        pos = (f[2], p[2])
                        name = names[0][5]
                        first, last, value = vendors.get(name, (pos, pos, None))
                        first = min(first, pos)
                        if value is None or pos >= last:
                            last, value = pos, (paras[i + 1][5], detail["url"])
                        vendors[name] = (first, last, value)
            start, end = band[trade]
            ranked = sorted((v[0], name, v[2]) for name, v in vendors.items())
            for i, (_, name, (phone, link)) in enumerate(ranked[: end - start + 1]):
                rows.append((trade, start + i, name, phone, link))
        per_zip[z] = rows
        return rows

    out = []
    for d in {r["deal_id"]: r for r in deals}.values():
        z = zip_clean(d["zip"])
        if z is None:
            continue
        out += [(d["deal_id"], *r) for r in directory(z)]
    return sorted(out)


def nearby_places(deals, snapshots, categories):
    """Rows (deal_id, row_no, category, name, address, distance, link) by hand."""
    pages = current_pages(snapshots)
    amenities = sorted((c["category_pos"], c["category"]) for c in categories if c["job"] == "places")
    out = []
    for d in {r["deal_id"]: r for r in deals}.values():
        origin = d["origin_url"]
        if origin is None:
            continue
        addr = field(pages.get(("origin_place", origin)), "origin_address")
        if not addr:
            continue
        address = addr[0][5]
        row_no = 2
        for _, cat in amenities:
            search = pages.get(("place_search", key(origin, cat)))
            for f in sorted(field(search, "link"), key=lambda f: f[2]):
                detail = pages.get(("place_detail", f[6]))
                names, addrs = field(detail, "place_name"), field(detail, "place_address")
                directions = pages.get(("directions", key(f[6], address)))
                dist = field(directions, "distance")
                if detail is None or not names or not addrs or directions is None or not dist:
                    continue
                out.append((d["deal_id"], row_no, cat, names[0][5], addrs[0][5], dist[0][5], f[6]))
                row_no += 1
    return sorted(out)


def comp_distances(cells, snapshots):
    """The merged cell table of the comparables job, by hand: {address: (value, type, link)}."""
    pages = current_pages(snapshots)
    table = {}
    for c in cells:
        table[(c["workbook_id"], c["sheet"], c["row_no"], c["col_no"])] = (c["value"], c["value_type"], c["hyperlink"])
    for (wb, sheet, row, col), (value, vtype, _) in list(table.items()):
        if col != 15 or row <= 1 or value is None or value == "":
            continue
        if vtype in ("number", "boolean"):
            continue
        link = value
        if "#" in link:
            parts = link.split("#")
            link = parts[0] + parts[1].split("+", 1)[1] if "+" in parts[1] else None
        if link is None:
            continue
        dist = field(pages.get(("directions", link)), "distance")
        table[(wb, sheet, row, 13)] = (dist[0][5], "text", None) if dist else (None, None, None)
    return table


def count_results(deals, snapshots, categories):
    """{(deal_id, job, category): (page_found, result_count)} by hand."""
    pages = current_pages(snapshots)
    out = {}
    for d in {r["deal_id"]: r for r in deals}.values():
        z = zip_clean(d["zip"])
        for c in categories:
            if c["job"] == "vendors":
                page = pages.get(("vendor_search", key(c["category"], z)))
            elif d["origin_url"] is not None:
                page = pages.get(("place_search", key(d["origin_url"], c["category"])))
            else:
                continue
            out[(d["deal_id"], c["job"], c["category"])] = (page is not None, len(field(page, "link")))
    return out


def follow_links(snapshots):
    """Rows (search_kind, search_key, pos, href, detail_page_id, detail_url) by hand."""
    best = {}
    for r in snapshots:
        if r["status"] == 200 and r["html"] is not None:
            k = (r["kind"], r["request_key"])
            if k not in best or (r["fetched_at"], r["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
                best[k] = r
    detail_kind = {"vendor_search": "vendor_detail", "place_search": "place_detail"}
    out = []
    for (kind, req), r in best.items():
        if kind not in detail_kind:
            continue
        for f in page_facts(kind, r["url"], r["html"]):
            if f[0] != "link":
                continue
            detail = best.get((detail_kind[kind], f[6]))
            out.append((kind, req, f[2], f[6], detail["page_id"] if detail else None, detail["url"] if detail else None))
    return sorted(out, key=repr)


def number_rows(deals, snapshots, categories):
    """Rows (deal_id, category, pos, link, row_no) by hand."""
    pages = current_pages(snapshots)
    amenities = sorted((c["category_pos"], c["category"]) for c in categories if c["job"] == "places")
    out = []
    for d in {r["deal_id"]: r for r in deals}.values():
        if d["origin_url"] is None:
            continue
        row_no = 2
        for _, cat in amenities:
            for f in sorted(field(pages.get(("place_search", key(d["origin_url"], cat))), "link"), key=lambda f: f[2]):
                out.append((d["deal_id"], cat, f[2], f[6], row_no))
                row_no += 1
    return sorted(out, key=repr)


def demographics_cells(cells, snapshots, layout, patterns):
    """{(workbook_id, row_no, col_no): (value, type, link)} of the merged demographics sheets."""
    import xxhash

    intake = {}
    for c in cells:
        if c["sheet"] == "01. Initial Deal Review":
            d = intake.setdefault(c["workbook_id"], {"city": None, "state_code": None, "zip": None, "county": None})
            for name, (r, col) in {"city": (9, 3), "state_code": (10, 3), "zip": (11, 3), "county": (12, 3)}.items():
                if (c["row_no"], c["col_no"]) == (r, col):
                    d[name] = c["value"]
    deals = []
    for wb, d in intake.items():
        deal_id = xxhash.xxh64_intdigest(wb.encode(), seed=42)
        deal_id = deal_id - 2**64 if deal_id >= 2**63 else deal_id
        deals.append(dict(d, deal_id=deal_id, origin_url=None, workbook_id=wb))
    rows = report(deals, snapshots, patterns)
    ints = {k for k in next(iter(rows.values()), {}) if k.endswith(tuple(str(y) for y in (1990, 2000, 2010, 2018, 2019)))}
    ints |= {f"{p}_{lvl}" for p in ("income", "home_value", "gross_rent") for lvl in ("county", "city", "state", "nation")}
    out = {}
    for d in deals:
        if d["deal_id"] not in rows:
            continue
        for c in cells:
            if c["workbook_id"] == d["workbook_id"] and c["sheet"] == "02. Demographics":
                out[(c["workbook_id"], c["row_no"], c["col_no"])] = (c["value"], c["value_type"], c["hyperlink"])
        row = rows[d["deal_id"]]
        for spot in layout:
            v = row.get(spot["field"])
            text = None if v is None else str(v)
            if spot["link_label"] is not None:
                cell = (spot["link_label"], "text", text)
            else:
                cell = (text, "number" if spot["field"] in ints else "text", None)
            out[(d["workbook_id"], spot["row_no"], spot["col_no"])] = cell
    return out


def vendor_cells(cell_rows, snapshots, categories, bands):
    """{(workbook_id, row_no, col_no): (value, type, link)} of the merged vendor sheets."""
    import xxhash

    pages = current_pages(snapshots)
    states = {}
    for (kind, _), page in pages.items():
        if kind == "state_codes":
            rows = cells(page)
            for r in sorted(rows):
                row = {h: t for h, t in rows[r].values()}
                if row.get("Postal Code") is not None and row["Postal Code"] not in states:
                    states[row["Postal Code"]] = row.get("State/District")
    intake = {}
    for c in cell_rows:
        if c["sheet"] == "01. Initial Deal Review":
            d = intake.setdefault(c["workbook_id"], {"state_code": None, "zip": None, "county": None})
            for name, (r, col) in {"state_code": (10, 3), "zip": (11, 3), "county": (12, 3)}.items():
                if (c["row_no"], c["col_no"]) == (r, col):
                    d[name] = c["value"]
    out = {}
    for wb, d in intake.items():
        county = clean_county(d["county"])
        if states.get(d["state_code"]) is None or county is None or county.strip() == "":
            continue
        deal_id = xxhash.xxh64_intdigest(wb.encode(), seed=42)
        deal_id = deal_id - 2**64 if deal_id >= 2**63 else deal_id
        existing = {}
        for c in cell_rows:
            if c["workbook_id"] == wb and c["sheet"] == "DEMO":
                out[(wb, c["row_no"], c["col_no"])] = (c["value"], c["value_type"], c["hyperlink"])
                existing[(c["row_no"], c["col_no"])] = (c["value"], c["value_type"])
        deal = {"deal_id": deal_id, "zip": d["zip"]}
        for _, _, row_no, name, phone, link in vendor_directory([deal], snapshots, categories, bands):
            out[(wb, row_no, 2)] = (name, "text", None)
            out[(wb, row_no, 5)] = (phone, "text", None)
            value, vtype = existing.get((row_no, 12), (None, "text"))
            out[(wb, row_no, 12)] = (value, vtype, link)
    return out
