"""Dated URL lists: each capture is judged by the entries that were active when it was fetched.

A list entry blocks or allows a domain, with its subdomains, from its date until the next
entry of the same list for the same domain.  The dated entries become validity intervals,
and captures join the interval that holds their fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The host of a URL as browsers read it: a scheme and a user name may precede it, and odd
# characters elsewhere in the URL do not matter.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^/:?#\\\s]+)"

# Large hosts hold many captures; their rows are spread over this many parts per domain.
PARTS = 16


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``domain``, ``action``, ``valid_from`` and ``valid_to`` (null if still active).

    ``entries`` has list_name, domain, action (``block``, ``allow`` or ``remove``) and
    listed_at.  Domains are compared in lower case without a final dot.  Of entries of one
    list, domain and time, ``remove`` wins over ``block`` over ``allow``.  Entries without
    list, domain, time or a known action are left out; removals end an interval and start none.
    """
    known = entries.select(
        "list_name", F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "action", "listed_at"
    ).where("list_name is not null and domain != '' and listed_at is not null and action in ('allow', 'block', 'remove')")
    single = known.groupBy("list_name", "domain", "listed_at").agg(F.max("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("list_name", "domain").orderBy("listed_at"))
    return single.select(
        "list_name", "domain", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to")
    ).where("action != 'remove'")


def parent_domains(url: Column) -> Column:
    """The host of a URL and its parent domains, longest first."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    labels = F.split(host, "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id", url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """One row per capture id: ``blocked``, and the deciding entry's ``list_name``, ``domain``
    and ``valid_from`` (null if no entry was active).

    In each list the entry for the longest matching domain holds; a capture is blocked if
    any list blocks it.  The deciding entry is a blocking one if there is any, then the one
    with the longest domain, the latest date and the last list name.  Captures without a
    readable host or without a time match nothing.  Rows that repeat an id count as one
    capture, blocked if any of them is.
    """
    rows = captures.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(time_column).alias("at"))
    domains = rows.select(
        "id", "at", F.explode(parent_domains(F.col("url"))).alias("domain"), F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")
    )
    active = validity_intervals(entries).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    matches = domains.join(active, ["domain", "part"]).where("at >= valid_from and (valid_to is null or at < valid_to)")
    entry = F.struct(F.length("domain").alias("size"), "valid_from", "domain", "action")
    by_list = matches.groupBy("id", "at", "list_name").agg(F.max(entry).alias("entry"))
    decision = F.struct((F.col("entry.action") == "block").alias("blocked"), "entry.size", "entry.valid_from", "list_name", "entry.domain")
    decisions = by_list.select("id", decision.alias("decision"))
    undecided = rows.select("id", F.lit(None).cast(decisions.schema["decision"].dataType).alias("decision"))
    return undecided.union(decisions).groupBy("id").agg(F.max("decision").alias("decision")).select(
        F.col("id").alias(id_column),
        F.coalesce("decision.blocked", F.lit(False)).alias("blocked"),
        "decision.list_name", "decision.domain", "decision.valid_from",
    )
