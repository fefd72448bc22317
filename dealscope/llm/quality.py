"""Quality rules: counts that reveal broken texts, and distance from a language's usual texts.

A document's characters (by class) and its common words are counted and compared with the
same counts over all documents of its language, by Jensen-Shannon distance.  All of it is
DataFrame expressions; the texts are read once, and only their counts are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.session import materialize

COMMON_WORDS = 12

# Character classes that are counted; letters of other kinds and white space follow from these.
CLASSES = ["[A-Z]", "[0-9]", "[.,;:!?'\"()-]", "[#*$%&|<>]", "[^\\x00-\\x7F]"]

_SPACE = "[\\x20\\x09-\\x0D]+"


def word_array(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    bare = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACE))


def language_code(language: Column) -> Column:
    """The two or three letters that begin a language tag, in lower case, else an empty text.

    There are fewer than 20,000 such codes whatever the column holds, which bounds the
    tables of language statistics that are sent to every task.
    """
    return F.coalesce(F.lower(F.regexp_extract(language, "^([A-Za-z]{2,3})(?:[-_].*)?$", 1)), F.lit(""))


def common_words(docs: DataFrame, language_column: str, text_column: str) -> DataFrame:
    """``language`` and ``common``: its most frequent words, as written, from all documents.

    The frequencies are kept in a sketch of bounded size per language, exact for words as
    frequent as these.
    """
    words = docs.select(F.col(language_column).alias("language"), F.explode(word_array(F.col(text_column))).alias("word"))
    top = words.groupBy("language").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, 4096)").alias("top"))
    return top.select("language", F.array_sort(F.transform("top", lambda item: item["item"])).alias("common"))


def assess(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    least_words: int = 50,
    most_repeated: float = 0.5,
    guard_words: int = 100,
    most_class_distance: float = 0.3,
    most_word_distance: float = 0.3,
) -> DataFrame:
    """Counts, distances and verdict for every document.

    - ``n_words``, ``word_chars``, ``n_symbols`` (characters of ``#*$%&|<>``),
      ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
      (words in runs of three words that the text has at least twice);
    - ``base_failed``: fewer words than ``least_words``, or more than the share
      ``most_repeated`` of them repeated;
    - ``class_distance``, ``word_distance``: from the language's documents, 0 to 1;
    - ``kept``: not failed and, from ``guard_words`` words on, within both distances.

    Shorter texts say too little for the distances to count.  A null text has no words.
    Documents without a language code are compared with each other.  Rows that repeat an id give
    a row each.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        language_code(F.col(language_column)).alias("language"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    counted = materialize(_counts(rows, common_words(rows, "language", "text")))
    usual = counted.groupBy("language").agg(
        F.array(*[F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 2)]).alias("usual_classes"),
        F.array(*[F.coalesce(F.sum(F.get("common", F.lit(i))), F.lit(0)) for i in range(COMMON_WORDS + 1)]).alias("usual_common"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    near = (F.col("class_distance") <= most_class_distance) & (F.col("word_distance") <= most_word_distance)
    return (
        counted.join(F.broadcast(usual), "language")
        .withColumn("class_distance", jensen_shannon("classes", "usual_classes"))
        .withColumn("word_distance", jensen_shannon("common", "usual_common"))
        .select(
            F.col("id").alias(id_column),
            *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"],
            failed.alias("base_failed"),
            (~failed & ((F.col("n_words") < guard_words) | near)).alias("kept"),
        )
    )


def jensen_shannon(left: str, right: str) -> Column:
    """Distance (0 to 1) between two columns of counts, taken as distributions; 0 if either is empty."""
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    shares = F.arrays_zip(
        F.transform(left, lambda x: x / total(left)).alias("p"), F.transform(right, lambda x: x / total(right)).alias("q")
    )
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    middle = lambda s: (s["p"] + s["q"]) / 2
    divergence = F.aggregate(shares, F.lit(0.0), lambda a, s: a + (part(s["p"], middle(s)) + part(s["q"], middle(s))) / 2)
    return F.when((total(left) == 0) | (total(right) == 0), 0.0).otherwise(F.sqrt(F.greatest(divergence, F.lit(0.0))))


def _counts(rows: DataFrame, common: DataFrame) -> DataFrame:
    """Every count the rules use, per document."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = rows.join(F.broadcast(common), "language", "left").select(
        "id", "language", F.col("common").alias("vocabulary"), word_array(F.col("text")).alias("words"), lines.alias("lines"),
        F.length("text").cast("long").alias("chars"),
        F.array(*[F.regexp_count("text", F.lit(kind)).cast("long") for kind in CLASSES]).alias("found"),
    )
    runs = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    known = F.filter("words", lambda word: F.array_contains("vocabulary", word))
    counted = words.select(
        "id", "language", "vocabulary", "chars", "found", runs.alias("runs"), known.alias("known"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    others = F.col("word_chars") - F.aggregate("found", F.lit(0).cast("long"), lambda a, x: a + x)
    spaces = F.array(F.col("chars") - F.col("word_chars"), F.greatest(others, F.lit(0).cast("long")))
    shares = F.transform("vocabulary", lambda word: F.size(F.filter("known", lambda other: other == word)).cast("long"))
    rest = F.array(F.col("n_words") - F.size("known"))
    return _repeated_words(counted).select(
        "id", "language", "n_words", "word_chars", F.col("found")[3].alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.concat("found", spaces).alias("classes"), F.concat(rest, F.coalesce(shares, F.array().cast("array<bigint>"))).alias("common"),
    )


def _repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from the hashes of all runs of three words.

    The runs are sorted by hash, so equal ones become neighbours; their positions in the
    text are then sorted, and each adds the words up to the next, three at most.
    """
    numbered = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ranked = counted.withColumn("ranked", F.when(repeats, numbered)).drop("runs")
    alike = lambda item, i: (item["run"] == F.get("ranked", i - 1)["run"]) | (item["run"] == F.get("ranked", i + 1)["run"])
    places = F.filter(F.transform("ranked", lambda item, i: F.when(alike(item, i), item["at"])), F.isnotnull)
    placed = ranked.withColumn("places", F.sort_array(places)).drop("ranked")
    added = F.transform("places", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - at, F.lit(3))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("places")
