"""The pipeline's stages on the odd tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from dealscope.llm import benchmarks, simhash
from dealscope.session import materialize


def test_each_stage_takes_effect_and_keeps_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd))
        assert docs.columns == columns
        kept.append(docs)
    identified, single, _, clean = kept
    assert identified.where("text is null").count() == 0
    assert single.count() == simhash.near_duplicates(identified).select("component_id").distinct().count()
    passages = benchmarks.find_benchmark_passages(clean, spark.read.parquet(f"{odd}/benchmark.parquet"))
    assert passages.where("size(spans) > 0").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == clean.count() and "token_ids" in tokens.columns


def test_one_row_is_left_of_each_group_whatever_its_ids(spark):
    river, moss = (" ".join(f"{word}{i * i % 89}" for i in range(200)) for word in ("river", "moss"))
    rows = [(2, river), (2, river), (3, river), (None, river), (None, moss), (None, moss), (4, "lantern over the gate"), (4, "a quiet stone")]
    left = corpus_pipeline.single_documents(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([rows[0], rows[4], *rows[6:]], left.schema).collect()))


def test_other_columns_keep_their_names_and_values(spark, odd):
    """Names that the stages use themselves, and one with a dot."""
    columns = {"_row": "a", "n_words": "b", "a.b": "c", "spans": "d", "others": "e", "n_removed": "f"}
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 200").withColumns({name: F.lit(value) for name, value in columns.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, materialize(stage(spark, docs, odd))
        assert docs.columns == before
    assert {tuple(row) for row in docs.select(*[f"`{name}`" for name in columns]).distinct().collect()} == {tuple(columns.values())}
