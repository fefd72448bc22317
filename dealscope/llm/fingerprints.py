"""Fingerprints whose likeness estimates how much two texts' words have in common.

Consistent weighted sampling: each of 64 samples picks one word of the text and a step of
its count, such that two texts pick the same with a probability equal to their generalised
Jaccard similarity (the smaller counts of all words over the larger ones).  A word's draws
are two gamma-distributed numbers and a uniform one that follow from its hash alone, so
texts never need to be compared while sampling.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.quality import word_array

SAMPLES = 64

# Samples are drawn in groups: one row per word and group keeps the compiled code small.
GROUP = 8

# Hexadecimal digits that a fingerprint keeps of each sample.
DIGITS = 4

_STEPS = 4096


def fingerprints(texts: DataFrame, key_columns: list[str], text_column: str = "text") -> DataFrame:
    """``key_columns`` and the ``fingerprint`` of each key: 4 hexadecimal digits per sample.

    Words are runs of characters other than ASCII white space, as written, and weigh as
    often as they occur.  Equal texts have equal fingerprints; null texts and texts without
    words all have the same one, which other texts don't share.  Rows with the same key are
    taken as one text that has each word as often as the row with most of it.
    """
    words = word_array(F.coalesce(text_column, F.lit("")))
    hashes = F.sort_array(F.transform(F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(""))), lambda word: F.xxhash64(word)))
    counted = texts.select(*key_columns, hashes.alias("hashes")).select(*key_columns, F.inline(_counts("hashes")).alias("term", "n"))
    salts = F.explode(F.array(*[F.lit(i) for i in range(SAMPLES // GROUP)])).alias("part")
    drawn = counted.select(*key_columns, "term", F.log("n").alias("log_n"), salts).crossJoin(F.broadcast(_gamma_table(texts.sparkSession)))
    samples = drawn.groupBy(*key_columns, "part").agg(*[F.min(_sample(i)).alias(f"s{i}") for i in range(GROUP)])
    digits = [F.lpad(F.hex(F.xxhash64(f"s{i}").bitwiseAND(16**DIGITS - 1)), DIGITS, "0") for i in range(GROUP)]
    parts = samples.select(*key_columns, F.struct("part", F.concat(*digits).alias("digits")).alias("part"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda part: part["digits"]), "")
    return parts.groupBy(*key_columns).agg(F.lower(whole).alias("fingerprint"))


def likeness(left: str, right: str) -> Column:
    """Share of the samples that two fingerprint columns have in common, 0 to 1."""
    digits = lambda column, i: F.substring(column, i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: digits(left, i) == digits(right, i))
    return F.size(same) / F.lit(float(SAMPLES))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: int = 1000) -> DataFrame:
    """Fingerprint every text, the next document's and an edited text, and compare them.

    The edited text has the last quarter of its characters replaced by the first as many of
    the next document, by ascending id; the first document follows the last.  Returns, for
    every row, the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and their likeness ``near_edited`` and ``near_next``.

    Rows that repeat an id are ordered by text.  Rows without id come first.  A null text
    is empty.  The ids are whole numbers; ``groups`` ranges of them are ordered apart.
    """
    keys = ["range", "at"]
    rows = _with_next(docs, id_column, text_column, groups)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next", F.lit(1), quarter))
    pairs = rows.select(*keys, "visits", "id", "text", edited.alias("edited"))
    facts = pairs.select(*keys, "visits", "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    both = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version")
    prints = fingerprints(pairs.select(*keys, both).select(*keys, "version.*"), [*keys, "is_edited"])
    of = lambda is_edited: F.max(F.when(F.col("is_edited") == is_edited, F.col("fingerprint")))
    versions = prints.groupBy(*keys).agg(of(False).alias("fingerprint"), of(True).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("at")).alias("next_fingerprint")
    compared = facts.join(versions.select("*", following), keys).where(~F.col("visits"))
    return compared.select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def _with_next(docs: DataFrame, id_column: str, text_column: str, groups: int) -> DataFrame:
    """Rows numbered ``at`` within ranges of ids, with the text of the next one.

    The ranges start at ids that exist, and the rows with such an id also visit the range
    before (the last, for the first), so every row meets its successor in its own range.
    """
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    rows = docs.select(place.alias("place"), F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    shares = F.array(*[F.lit(i / groups) for i in range(groups)])
    least, cuts = rows.agg(F.min("place"), F.percentile_approx("place", shares, F.lit(100 * groups))).first()
    starts = sorted({least, *(cuts or [])}) if cuts else [0]
    width = math.isqrt(len(starts)) + 1
    blocks = [starts[i : i + width] for i in range(0, len(starts), width)]
    reached = lambda values: F.size(F.filter(values, lambda start: start <= F.col("place")))
    block = reached(F.lit([b[0] for b in blocks]))
    inner = rows.withColumn("block", block).withColumn("starts", F.get(F.lit(blocks), F.col("block") - 1))
    ranged = inner.withColumn("range", (F.col("block") - 1) * width + reached(F.col("starts")) - 1)
    home = lambda number, visits: F.struct(number.alias("range"), F.lit(visits).alias("visits"))
    own, before = home(F.col("range"), False), home(F.pmod(F.col("range") - 1, F.lit(len(starts))), True)
    homes = F.when(F.array_contains("starts", F.col("place")), F.array(own, before)).otherwise(F.array(own))
    homes = ranged.select("id", "text", F.explode(homes).alias("home")).select("home.*", "id", "text")
    order = Window.partitionBy("range").orderBy("visits", F.asc_nulls_first("id"), "text")
    return homes.select("range", "visits", "id", "text", F.row_number().over(order).alias("at"), F.coalesce(F.lead("text").over(order), F.lit("")).alias("next"))


def _counts(hashes: str) -> Column:
    """Distinct values of a sorted array with how often each occurs."""
    places = F.sequence(F.lit(0), F.size(hashes) - 1)
    heads = F.filter(places, lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1)))
    tails = F.filter(places, lambda i: (i == F.size(hashes) - 1) | (F.get(hashes, i) != F.get(hashes, i + 1)))
    return F.zip_with(heads, tails, lambda head, tail: F.struct(F.get(hashes, head).alias("term"), (tail - head + 1).alias("n")))


def _gamma_table(spark: SparkSession) -> DataFrame:
    """One row: evenly spaced quantiles of the gamma distribution with shape 2, and their logarithms."""
    values, x = [], 0.0
    for step in range(_STEPS):
        share = (step + 0.5) / _STEPS
        low, high = x, 64.0
        while high - low > 1e-12 * high:
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < share else (low, x)
        values.append(x)
    return spark.createDataFrame([(values, [math.log(x) for x in values])], "gamma array<double>, log_gamma array<double>")


def _sample(i: int) -> Column:
    """Logarithm of a word's arrival time in sample ``i`` of its group; the least one wins.

    It depends on the word, the sample and the step that the word's count reaches, so equal
    values mean equal picks.
    """
    draw = F.xxhash64("term", F.col("part") * GROUP + i)
    gamma = lambda name, bits: F.get(name, bits.bitwiseAND(_STEPS - 1).cast("int"))
    scale, arrival = gamma("gamma", draw), gamma("log_gamma", F.shiftrightunsigned(draw, 12))
    offset = F.shiftrightunsigned(draw, 24) * 2.0**-40
    step = F.floor(F.col("log_n") / scale + offset)
    return arrival - scale * (step - offset + 1)
