"""Column functions against plain-Python versions on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealscope import functions as fn

# Links mixing the characters the repair rule cares about.
links = st.text(alphabet="ab+#/ .", max_size=12)
amounts = st.text(alphabet="0123456789$, -+.\t\nx", max_size=10)
labels = st.lists(st.sampled_from(["a", "b", "c", None]), max_size=6)
values = st.lists(st.sampled_from(["1", "2", "3"]), max_size=6)


def repair(link):
    if "#" not in link:
        return link
    parts = link.split("#")
    if "+" not in parts[1]:
        return None
    return parts[0] + parts[1].split("+", 1)[1]


def amount(text):
    digits = text.strip().replace("$", "").replace(",", "")
    if re.fullmatch(r"[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63:
        return int(digits)
    return None


def pairs(keys, vals):
    out = {}
    for k, v in zip(keys, vals):
        if k is not None:
            out[k] = v
    return out


def column(spark, values_, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values_], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@settings(max_examples=10, deadline=None)
@given(st.lists(links, min_size=1, max_size=20))
def test_repair_map_link_matches_python(spark, batch):
    assert column(spark, batch, fn.repair_map_link) == [repair(x) for x in batch]


@settings(max_examples=10, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=20))
def test_parse_amount_matches_python(spark, batch):
    assert column(spark, batch, fn.parse_amount) == [amount(x) for x in batch]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(labels, values), min_size=1, max_size=10))
def test_zip_to_map_matches_python(spark, batch):
    df = spark.createDataFrame(batch, "k array<string>, v array<string>")
    got = [r[0] for r in df.select(fn.zip_to_map("k", "v")).collect()]
    assert got == [pairs(k, v) for k, v in batch]
