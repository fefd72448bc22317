"""The corpus operators applied to the tables of a folder, with production settings.

Every function takes (spark, tables_folder) and returns one row per document or page
unless it says otherwise, with digests in place of whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import benchmarks, bpe, fingerprints, hard_negatives, languages, licences, phrases, quality, repeats, simhash, token_counts, warc
from dealscope.llm.spread import join_totals
from dealscope.session import fresh_dir, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses to passages of 50 words seen in an earlier document,
    and the digest of the words it keeps, joined by single spaces."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.trim(F.col("text"), F.lit(" \t\n\x0b\f\r")), "[\\x20\\x09-\\x0D]+", " ")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document, in hexadecimal, and the smallest id of its
    group of near duplicates (3-word shingles, at most 2 differing bits)."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 10-word passages of benchmark items, and the items."""
    found = benchmarks.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))))
    return found.select(
        "doc_id",
        "n_words",
        hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and decoded text.
    The tokenizer is ``word_bpe_49k.json`` of the folder $TOKENIZER_DIR unless given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file)
    return bpe.decode(tokens, tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str) -> Column:
    """Documents that no language model learns from: a quarter, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from models fitted on the labelled documents that are
    not held out; ``rejected`` marks texts that fit none of the languages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(~held_out("doc_id")), "lang", "text")
    found = languages.identify(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the work folder, read them back, and list each
    page's record: pages of 1,000 bytes or more with equal content are stored once, under
    the largest page id, and revisited by the others."""
    html = F.coalesce("html", F.lit(""))
    pages = _table(spark, folder, "pages").select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    repeated = pages.where(F.octet_length("html") >= 1_000).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    copies = pages.join(materialize(repeated.where("n > 1").drop("n")), "digest", "left")
    urn = F.lit("urn:page:")
    records = copies.select(
        F.concat(urn, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(F.col("kept") != F.col("page_id"), F.concat(urn, F.col("kept").cast("string"))).alias("refers_to"),
        F.col("html").cast("binary").alias("payload"),
    )
    archives = fresh_dir(spark, "archives")
    warc.write_archives(records, archives)
    read = warc.read_archives(spark, archives).where("damage is null")
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) as bigint)")
    found = materialize(
        read.select(page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )
    # Revisits don't hold the payload; its size is that of the response they refer to.
    revisits, responses = found.where("refers_to is not null").drop("payload_bytes"), found.where("refers_to is null")
    sizes = responses.groupBy(F.col("page_id").alias("refers_to")).agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(join_totals(revisits, sizes, "refers_to", "left"))


def line_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens that each line of each document takes in the encoded document; a line break
    belongs to the line it ends.  The tokenizer is ``byte_bpe_50k.tiktoken`` of the folder
    $TOKENIZER_DIR unless given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lines = F.transform(F.split("text", "(?<=\n)"), lambda line, i: F.struct(i.alias("name"), line.alias("text")))
    docs = _table(spark, folder, "documents").select("doc_id", lines.alias("parts"))
    return token_counts.count_part_tokens(docs, tokenizer_file).select("doc_id", F.col("part").alias("line"), "n_tokens")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, one row each."""
    return licences.find_licences(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality.assess(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of two or three words of each language."""
    return phrases.find_collocations(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and its likeness to an edited text and the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives among the embeddings, for the anchors whose id is divisible by 50.
    Rows whose id is divisible by 7 count under the next of the ten labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
