"""Extraction jobs: saved pages in, small fact rows out.

The capture log is the largest table and its markup the largest column.  The
plan therefore picks each page's current capture from the narrow columns, and
parses those captures where they are read (a narrow ``mapInArrow`` stage).  The
markup never crosses a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators.joins import possible_rows
from dealscope.operators.markup import TableTooWide
from dealscope.operators.pages import page_facts
from dealscope.session import materialize, ship_package

FACT_COLUMNS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("group_pos", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)

PAGE_COLUMNS = ["page_id", "kind", "request_key", "url", "fetched_at"]

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        *FACT_COLUMNS.fields,
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("kind", pa.string()),
        ("request_key", pa.string()),
        ("url", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("field", pa.string()),
        ("group_pos", pa.int32()),
        ("pos", pa.int32()),
        ("col_pos", pa.int32()),
        ("label", pa.string()),
        ("text", pa.string()),
        ("href", pa.string()),
    ]
)


# Pages whose markup and facts a task holds as Python objects at a time.
PAGES_AT_ONCE = 32


def _facts_of_batches(batches):
    """Facts of all pages, handed on after every few pages: a batch may hold thousands."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield _facts_of_pages(batch.slice(at, PAGES_AT_ONCE))


def _facts_of_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    names = _ARROW_SCHEMA.names
    cols = {name: [] for name in names}
    data = pages.to_pydict()
    for i in range(pages.num_rows):
        html = data["html"][i]
        if html is None:
            continue
        meta = (
            data["page_id"][i],
            data["kind"][i],
            data["request_key"][i],
            data["url"][i],
            data["fetched_at"][i],
        )
        for fact in _facts_or_error(meta[1], meta[3], html):
            for name, value in zip(names, meta + fact):
                cols[name].append(value)
    return pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def _facts_or_error(kind: str, url: str | None, html: str) -> list[tuple]:
    """The page's facts; markup that cannot be parsed gives an ``#error`` fact instead."""
    try:
        return page_facts(kind, url, html)
    except (AssertionError, ValueError) as error:
        reason = "table_too_wide" if isinstance(error, TableTooWide) else "unparsable_page"
        return [("#page", 0, 0, 0, None, None, None), ("#error", 0, 0, 0, None, reason, None)]


def usable_captures(snapshots: DataFrame, kinds=None) -> DataFrame:
    """Captures with status 200 and markup, optionally of the given kinds."""
    df = snapshots.filter((F.col("status") == 200) & F.col("html").isNotNull())
    if kinds is not None:
        df = df.filter(F.col("kind").isin(list(kinds)))
    return df


def _spread(df: DataFrame) -> DataFrame:
    """Deal pages out to as many tasks as the setting ``dealscope.parse.partitions`` says.

    It is unset by default: pages are parsed in the splits they are read in.  Local runs
    on one small file may set it, at the cost of shuffling the markup.
    """
    partitions = df.sparkSession.conf.get("dealscope.parse.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def current_pages_unparsed(snapshots: DataFrame, kinds=None) -> DataFrame:
    """The ``#page`` fact of every current page, from the log's narrow columns alone."""
    best = F.max(F.struct("fetched_at", "page_id", "url")).alias("best")
    pages = usable_captures(snapshots, kinds).groupBy("kind", "request_key").agg(best)
    return pages.select("best.page_id", "kind", "request_key", "best.url", F.lit("#page").alias("field"))


def page_errors(facts: DataFrame) -> DataFrame:
    """Error rows of current pages that could not be parsed."""
    return facts.filter(F.col("field") == "#error").select(
        F.lit("parsing").alias("stage"), F.col("page_id").cast("string").alias("record_key"), F.col("text").alias("reason")
    )


def page_facts_of(pages: DataFrame) -> DataFrame:
    """Facts of every given capture, parsed where it is read."""
    ship_package(pages.sparkSession)
    return _spread(pages.select(*PAGE_COLUMNS, "html")).mapInArrow(_facts_of_batches, FACTS_SCHEMA)


def current_page_ids(page_rows: DataFrame) -> DataFrame:
    """The current capture of each (kind, request_key): latest fetched_at, then larger page_id.

    ``page_rows`` needs kind, request_key, fetched_at and page_id.  The
    aggregation combines map-side, so a page captured by every run (a hot key)
    still sends one row per partition to the shuffle.
    """
    best = F.max(F.struct("fetched_at", "page_id"))
    return (
        page_rows.groupBy("kind", "request_key")
        .agg(best.alias("best"))
        .select(F.col("best.page_id").alias("page_id"))
    )


def current_facts(snapshots: DataFrame, kinds=None) -> DataFrame:
    """Facts of the current page of every (kind, request_key), read once and kept.

    Columns: page_id, kind, request_key, url, field, group_pos, pos, col_pos,
    label, text, href.  Every current page has one ``#page`` row.

    The current captures are chosen from the log's narrow columns, and hardly any other
    capture is parsed, however many times a page was captured before.
    """
    captures = usable_captures(snapshots, kinds)
    winners = materialize(current_page_ids(captures))
    facts = page_facts_of(possible_rows(captures, winners, "page_id"))
    # Repeated deliveries of a capture give identical fact rows.
    return materialize(facts.join(winners, "page_id", "left_semi").distinct().drop("fetched_at"))


def merged_facts(old: DataFrame, new: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Facts of the current pages of ``snapshots``, from those of two parts of the log.

    A page is taken from the part that has its current capture, so nothing is parsed again.
    """
    winners = current_page_ids(usable_captures(snapshots))
    return materialize(old.unionByName(new).join(winners, "page_id", "left_semi").distinct())


def facts_of_current(current: DataFrame, kinds=None) -> DataFrame:
    """Facts of a current-page table (one row per key already), read once and kept."""
    pages = current if kinds is None else current.filter(F.col("kind").isin(list(kinds)))
    return materialize(page_facts_of(pages.filter(F.col("html").isNotNull())).drop("fetched_at"))


# -- the extraction operators ----------------------------------------------------------

ELEMENT_FIELDS = ("card_p", "sidebar_p", "option", "geo_label")


def extract_elements(facts: DataFrame, fields=ELEMENT_FIELDS) -> DataFrame:
    """One row per selected element: overview card paragraphs (group = card),
    vendor sidebar paragraphs, search suggestions and quick-facts labels; raw text."""
    return facts.filter(F.col("field").isin(list(fields))).select(
        "page_id", "field", "group_pos", "pos", "text"
    )


def extract_links(facts: DataFrame) -> DataFrame:
    """The link table of search and listing pages: position, clean text, absolute href."""
    return facts.filter(F.col("field") == "link").select("page_id", "pos", "text", "href")


def extract_tables(facts: DataFrame) -> DataFrame:
    """One row per body cell of each page's main data table, with its header."""
    return facts.filter(F.col("field") == "cell").select(
        "page_id",
        F.col("group_pos").alias("table_pos"),
        F.col("pos").alias("row_pos"),
        "col_pos",
        F.col("label").alias("header"),
        "text",
    )


# Keys of a script object, quoted or not, and the body of a list without nested lists.
_KEY = r"""(?<![\w$])['"]?{}['"]?\s*:\s*"""
_BODY = r"""((?:[^\[\]'"]|'[^']*'|"[^"]*")*+)\]"""
_CATEGORY_START = _KEY.format("categories") + r"\["
_CATEGORIES = _CATEGORY_START + _BODY
_DATA_START = _KEY.format("data") + r"\["
_QUOTED = r"(['\"])(.*?)\1"
_Y_VALUE = _KEY.format("y") + r"([^,}\s]+)"


def _chart_scripts(facts: DataFrame) -> DataFrame:
    return facts.filter((F.col("kind") == "zip_housing") & (F.col("field") == "chart")).select(
        "page_id", F.col("text").alias("script")
    )


def _first_data():
    """Body of the script's first ``data`` list; empty if there is none or it cannot be read."""
    return F.regexp_extract("script", f"(?s)^(?:(?!{_DATA_START}).)*+{_DATA_START}{_BODY}", 1)


def extract_chart_series(facts: DataFrame) -> DataFrame:
    """Rent chart of each housing page: every quoted label of every ``categories``
    list, and the ``y`` values of the first ``data`` list, kept as written."""
    script = F.col("script")
    label_lists = F.regexp_extract_all(script, F.lit(_CATEGORIES), 1)
    labels = F.flatten(
        F.transform(label_lists, lambda body: F.regexp_extract_all(body, F.lit(_QUOTED), 2))
    )
    amounts = F.regexp_extract_all(_first_data(), F.lit(_Y_VALUE), 1)
    return _chart_scripts(facts).select("page_id", labels.alias("labels"), amounts.alias("amounts"))


def chart_errors(facts: DataFrame) -> DataFrame:
    """Charts whose label or value lists cannot be read (unclosed or nested lists)."""
    count = lambda pattern: F.regexp_count("script", F.lit(pattern))
    readable = F.col("script").rlike(f"(?s)^(?:(?!{_DATA_START}).)*+{_DATA_START}{_BODY}")
    bad = (count(_CATEGORY_START) > count(_CATEGORIES)) | ((count(_DATA_START) > 0) & ~readable)
    return _chart_scripts(facts).filter(bad).select(
        F.lit("chart").alias("stage"),
        F.col("page_id").cast("string").alias("record_key"),
        F.lit("unreadable_chart").alias("reason"),
    )


def first_present(facts: DataFrame) -> DataFrame:
    """Travel distance of each directions page: primary layout, else alternate."""
    pages = facts.filter((F.col("kind") == "directions") & (F.col("field") == "#page")).select(
        "page_id", "request_key"
    )
    distance = facts.filter((F.col("kind") == "directions") & (F.col("field") == "distance")).select(
        "page_id", F.col("text").alias("distance"), F.col("label").alias("source")
    )
    return pages.join(distance, "page_id", "left")


