"""From raw documents to training tokens, in stages.

Each stage takes what the one before it kept and is written as Parquet before the next
reads it, so a lost executor never costs more than the running stage.  All stages but the
last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import benchmarks, bpe, languages, repeats, simhash
from dealscope.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fit none of the labelled documents' languages, and with them
    null texts and texts without letters."""
    return _unpacked(languages.keep_identified(_packed(docs), languages.fit(docs, "lang", "text")), docs)


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: of the smallest id, if any has one.

    The rows get numbers, written with them, as several may have the same id or none.
    Null texts and texts without words are alike, so one of them stays.
    """
    rows = materialize(_packed(docs).withColumn("row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.near_duplicates(rows.select(order.alias("order"), "text"), "order", shingle=3, max_distance=2)
    copies = groups.where("component_id < order").select("order.row")
    return _unpacked(rows.join(copies, "row", "left_anti"), docs)


def single_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has.

    Rows without id keep their passages, and rows that repeat an id are no copies of each
    other.  A null text becomes empty.
    """
    return _unpacked(repeats.remove_repeats(_packed(docs)), docs, recount=True)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the passages that benchmark items share with the documents, row by row,
    whatever the rows' ids; null and empty texts stay as they are."""
    rows = _packed(docs)
    passages = benchmarks.find_benchmark_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(benchmarks.remove_benchmark_passages(rows, passages), docs, recount=True)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the tokenizer file of the folder $TOKENIZER_DIR."""
    return bpe.encode(docs.drop("n_chars"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _others(docs: DataFrame) -> list[str]:
    return [column for column in docs.columns if column not in ("doc_id", "text")]


def _packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that no name can clash."""
    others = [F.col(f"`{column}`").alias(f"c{i}") for i, column in enumerate(_others(docs))]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("kept"), *others).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame, recount: bool = False) -> DataFrame:
    """``rows`` with the columns of ``docs``; ``recount`` sets ``n_chars`` anew."""
    found = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col(f"others.c{i}") for i, c in enumerate(_others(docs))}
    if recount and "n_chars" in found:
        found["n_chars"] = F.length("text").cast("long")
    return rows.select(*[found[column].alias(column) for column in docs.columns])


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate documents", single_documents),
    ("repeated passages", single_passages),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
