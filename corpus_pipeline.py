"""Prepare a document corpus for training: five stages, each stored as Parquet and read by the next.

A stage is a function of (spark, docs, sf_dir). All but the last return the columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.llm import exact_dedup, language_id, mixing, packing, simhash
from loanstar.session import work_dir

SEQUENCE_LENGTH = 1024


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with the language that its text is in; drop those without a letter, which have none.

    The network learns from the labels that are there and then replaces them all, so missing and wrong ones
    are mended. If no document has a label, there is nothing to learn from and ``lang`` stays null.
    """
    written = docs.where(language_id.has_letter(docs))
    network = language_id.train_on(written)
    if network is None:
        return written
    return language_id.predict_languages(written, network).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the fullest document of each group of equal texts."""
    rows = _with_keys(spark, docs)
    return _only(rows, exact_dedup.exact_duplicates(rows, id_col="_key").where("kept")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = _with_keys(spark, docs)
    return _only(rows, simhash.near_duplicates(rows, id_col="_key", shingle_words=4, max_distance=4).where("_key = component_id")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources' shares by repeating documents or leaving them out."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of ``SEQUENCE_LENGTH`` tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_LENGTH)


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, stored, with ``_row``, which no two rows share, and ``_key``, which sorts them by id first.

    Ids may be null or repeated, so they cannot say which rows to keep.
    """
    path = work_dir(spark, f"keyed-{uuid.uuid4().hex}")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path).withColumn("_key", F.struct("doc_id", "_row"))


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose keys were chosen."""
    return rows.join(chosen.select("_key._row"), "_row", "left_semi")


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents`` and return what the last one stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
