"""The corpus operators applied to the stored tables ``documents`` and ``pages``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.llm import exact_dedup, filter_audit, language_id, license_scan, mixing, packing, sentence_spans, sharding, simhash, suffix_dedup, warc
from loanstar.session import store_rows, work_dir

SHARDS = 40
SEQUENCE_LENGTH = 1024


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = language_id.train_on(docs.where(~held_out))
    return language_id.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), network).drop("text")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return sentence_spans.remove_repeated_spans(documents(spark, sf_dir).select("doc_id", "text"))


def find_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, sf_dir))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(documents(spark, sf_dir), shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every tokenised document goes in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, sf_dir), os.environ["TOKENIZER_DIR"], SEQUENCE_LENGTH)


def remove_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return suffix_dedup.remove_repeated_strings(documents(spark, sf_dir), length=200).drop("kept")


def mix_document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with its sources' shares evened out by repeating and leaving out documents."""
    return mixing.mix_sources(documents(spark, sf_dir))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; all shards have the same mixture and number of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = sharding.interleave_shards(rows, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC files, read them back and say how each page is archived."""
    path = work_dir(spark, f"archives-{uuid.uuid4().hex}")
    warc.write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    captures = warc.assemble_captures(store_rows(warc.read_warc(spark, path).drop("payload"), "records"))
    page_id = F.filter(F.col("metadata")[0]["fields"], lambda field: field["key"] == "id")[0]["value"].try_cast("long")
    original = F.coalesce("refers_to", "record_id")  # a response stands for itself
    pages = captures.select("record_id", "type", original.alias("original"), "payload_bytes", "payload_digest", page_id.alias("page_id"))
    originals = pages.where("type = 'response'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes")
    )
    return pages.join(originals, "original", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("first_page")).alias("refers_to"),
    )


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return license_scan.scan_licenses(documents(spark, sf_dir))


def audit_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each quality filter removes from each language, for every order of the filters."""
    return filter_audit.audit_filters(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
