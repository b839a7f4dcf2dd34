"""Exact deduplication of documents by the chunks they consist of.

Each text is cut where its own content says so, which gives equal texts equal chunks. A chunk gets
a short identifier; one shuffle of the different chunks proves that no identifier stands for two
of them. From then on a text is represented by the ordered list of its chunk identifiers, about a
hundredth of its size, and only those lists are grouped and joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import with_text
from loanstar.operators.relational import hot_keys, salted_join
from loanstar.session import checkpoint_dir

BLANKS = b"\t\n\x0b\x0c\r "
AVERAGE_CHUNK = 1 << 11
LARGEST_CHUNK = 1 << 16
#: One random 32-bit number for each byte value, from a fixed seed so that all tasks cut alike.
BYTE_NUMBERS = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_chunks(text: bytes) -> list[bytes]:
    """Cut after each byte where a hash of the 32 bytes up to it ends in zeros, or at the largest size."""
    if len(text) <= AVERAGE_CHUNK:
        return [text] if text else []
    rolling = BYTE_NUMBERS[np.frombuffer(text, dtype=np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        rolling[shift:] += rolling[:-shift] << np.uint32(shift)
    cuts = [0]
    for cut in [*(np.flatnonzero(rolling >> np.uint32(21) == 0) + 1).tolist(), len(text)]:
        cuts.extend(range(cuts[-1] + LARGEST_CHUNK, cut, LARGEST_CHUNK))
        if cut > cuts[-1]:
            cuts.append(cut)
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _normalised(text: str) -> bytes:
    return text.encode().translate(None, BLANKS)


def _chunks(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, seeds in batches:
        yield pd.Series([[{"id": xxhash.xxh3_128_digest(c, seed), "body": c} for c in cut_chunks(_normalised(t))] for t, seed in zip(texts, seeds)])


def _recipes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, seeds in batches:
        bodies = [_normalised(t) for t in texts]
        yield pd.DataFrame(
            {
                "text_sha256": [hashlib.sha256(b).hexdigest() for b in bodies],
                "recipe": [b"".join(xxhash.xxh3_128_digest(c, seed) for c in cut_chunks(b)) for b, seed in zip(bodies, seeds)],
            }
        )


def _verified_seed(text: DataFrame) -> int:
    """The first hash seed under which different chunks of the corpus have different identifiers."""
    identified = F.pandas_udf(_chunks, "array<struct<id binary, body binary>>")
    for seed in count():
        chunks = text.select(F.explode(identified("text", F.lit(seed))).alias("chunk")).select("chunk.id", "chunk.body").distinct()
        if chunks.groupBy("id").count().where("count > 1").count() == 0:
            return seed


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null counts as empty, and
    all empty texts are equal. Of equal texts the one with the most code points as written stays,
    then the smallest id; of rows that also share the id, one. ``text_sha256`` is the hash of the
    text without white space. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = docs.select(docs[id_col].alias("id"), with_text(docs, text_col).alias("text"))
    summary = F.pandas_udf(_recipes, "struct<text_sha256 string, recipe binary>")("text", F.lit(_verified_seed(text)))
    recipes = (
        text.select("id", F.length("text").alias("length"), F.monotonically_increasing_id().alias("row"), summary.alias("r"))
        .select("id", "length", "row", "r.text_sha256", "r.recipe")
        .checkpoint()
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(F.struct(-F.col("length"), F.col("id"), F.col("row"))).alias("first"), F.count("*").alias("group_size")
    )
    joined = salted_join(recipes, groups.withColumnRenamed("recipe", "_recipe"), "recipe", "_recipe", hot_keys(recipes, "recipe"))
    return joined.select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
