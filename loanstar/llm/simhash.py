"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Cut into blocks, two fingerprints that differ in at most ``d`` bits
agree on all but ``d`` blocks at least, so every choice of the other blocks is a join key. Equal
fingerprints are one node; within a key, only as many links are kept as hold its close
fingerprints together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import pair_tiles, with_text
from loanstar.operators.components import connected_components
from loanstar.operators.relational import hot_keys, salted_join
from loanstar.session import checkpoint_dir

BITS = 64
HASH_SEED = 42
#: The most fingerprints of a key that one task compares with as many others.
TILE = 2048
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LANES = np.uint64(0x0101010101010101)


def simhash(text: str, shingle_words: int) -> int:
    """The bits set in over half the hashes of the text's word shingles; 0 without a word."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles]), dtype=">u8").astype("<u8")
    counts = np.empty((8, 8), dtype=np.int64)
    starts = np.arange(0, len(hashes), 255)  # eight one-byte counters share a number; none gets over 255
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every document; null counts as the empty text."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(docs[id_col].alias("id"), prints(with_text(docs, text_col)).alias("fingerprint"))


def block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Masks, as signed numbers, of every choice of blocks that a close pair can agree on.

    There are as many blocks as it takes for a key to have about as many values as there are
    fingerprints, so that unrelated ones seldom meet, however large the corpus.
    """
    blocks = max_distance + 1
    while (blocks - max_distance) * BITS // blocks < fingerprint_count.bit_length() and blocks < 2 * max_distance + 4:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints at most ``max_distance`` bits apart.

    Every close pair is connected by the links, directly or over others. A key with more than
    ``TILE`` fingerprints is cut into slices, and each two slices are compared by a task.
    """

    @F.pandas_udf("array<struct<a long, b long>>")
    def connect(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def links(rest: np.ndarray) -> list[dict]:
            found = []
            while len(rest):
                frontier, rest = [rest[0]], rest[1:]
                while frontier and len(rest):
                    node = frontier.pop()
                    near = np.bitwise_count(rest ^ node) <= max_distance
                    if near.any():
                        frontier.extend(rest[near])
                        found.extend({"a": node.view(np.int64), "b": other} for other in rest[near].view(np.int64))
                        rest = rest[~near]
            return found

        for groups in batches:
            yield pd.Series([links(np.asarray(g, dtype=np.int64).view(np.uint64)) for g in groups])

    masks = block_masks(prints.count(), max_distance)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(masks)])
    members = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    groups = (
        members.join(shared, "key")
        .select("key", "fingerprint", F.explode(pair_tiles("fingerprint", "size", TILE)).alias("tile"))
        .groupBy("key", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    first_two_close = F.bit_count(F.col("members")[0].bitwiseXOR(F.col("members")[1])) <= max_distance
    return groups.where((F.size("members") > 2) | first_two_close).select(F.explode(connect("members")).alias("link")).select("link.a", "link.b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, max_distance: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to. Texts without a word, null included,
    have fingerprint zero and link like any other. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    components = connected_components(near_links(nodes.select("fingerprint"), max_distance))
    labelled = nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    smallest = smallest.withColumnRenamed("component", "_component")
    found = salted_join(labelled, smallest, "component", "_component", hot_keys(labelled, "component")).select("fingerprint", "component_id")
    joined = salted_join(prints, found.withColumnRenamed("fingerprint", "_print"), "fingerprint", "_print", hot_keys(prints, "fingerprint"))
    return joined.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
