"""Pack tokenised documents into sequences of fixed length by solving a cutting-stock problem.

Documents are cut into full sequences and one shorter rest each. How the rests share sequences is
decided on a histogram of their lengths alone: a linear program over patterns (how many rests of
each length one sequence holds), to which a knapsack search adds patterns as long as they improve
it. The patterns are then filled with the ranked rests in parallel.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanstar.llm.tables import number_rows, with_text
from loanstar.session import checkpoint_dir

#: How the vocabulary's byte-level encoding splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 0
#: tiktoken fails on runs of about a million blanks; texts with a run of this many do without it.
LONG_BLANKS = 50_000
#: Rests are planned in steps of so many tokens, which bounds the linear program's size.
GRAIN = 8
SLICE_BITS = 12
#: Stop adding patterns once no plan can need fewer sequences by more than this share.
TOLERANCE = 1e-4


@lru_cache(maxsize=2)
def load_encoder(ranks: bytes, vocabulary: bytes) -> Callable[[str], list[int]]:
    """A function from a text to its ids as the tokenizer file ``vocabulary`` defines them.

    tiktoken gives the same ids several times faster, except that it takes the file's added tokens
    for plain text and fails on very long runs of blanks. Texts with either go to the tokenizer.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    added = [token["content"] for token in json.loads(vocabulary)["added_tokens"]]
    blanks = re.compile(rf"(?<!\s)\s{{{LONG_BLANKS}}}")
    tokenizer = lru_cache(lambda: Tokenizer.from_str(vocabulary.decode()))

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or (len(text) >= LONG_BLANKS and blanks.search(text)):
            return tokenizer().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def document_pieces(docs: DataFrame, tokenizer_dir: str, sequence_length: int, id_col: str, text_col: str) -> DataFrame:
    """Cut every document's ids into full sequences and a rest: ``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""
    files = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            files.append(file.read())
    vocabulary = docs.sparkSession.sparkContext.broadcast(files)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_encoder(*vocabulary.value)
        for texts in batches:
            found = []
            for text in texts:
                ids = array("I", encode(text))
                ids.append(END_OF_TEXT)
                pieces = []
                for start in range(0, len(ids), sequence_length):
                    piece = ids[start : start + sequence_length]
                    pieces.append({"start": start, "length": len(piece), "ids_crc32": zlib.crc32(piece.tobytes())})
                found.append({"doc_tokens": len(ids), "pieces": pieces})
            yield pd.Series(found).apply(pd.Series) if not found else pd.DataFrame(found)

    kind = "struct<doc_tokens long, pieces array<struct<start long, length long, ids_crc32 long>>>"
    tokens = docs.select(docs[id_col].alias("id"), F.pandas_udf(cut, kind)(with_text(docs, text_col)).alias("t"))
    return tokens.select("id", "t.doc_tokens", F.explode("t.pieces").alias("piece")).select("id", "piece.*", "doc_tokens")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable pattern that fits the capacity, by dynamic programming over filled space."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            offers = prices[:fits] + value[room - sizes[:fits]]
            if offers[best := int(offers.argmax())] > value[room]:
                value[room], last[room] = offers[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern, float(value[capacity])


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, as fractions, to meet the demand with few sequences."""
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.linalg.inv(patterns)
    uses = inverse @ demand
    for _ in range(200 * len(sizes)):
        pattern, value = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + TOLERANCE:  # the prices divided by this value prove a bound
            break
        change = inverse @ pattern
        limits = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        leaves = int(limits.argmin())
        step = limits[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    return patterns, uses


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Whole patterns, each as (size, pieces of that size) pairs, and how many sequences use it.

    The linear program's counts are rounded down; what is left over, less than one sequence for each
    pattern, is placed largest first where it fits most tightly.
    """
    plan: Counter = Counter()
    if histogram.get(capacity):
        plan[((capacity, 1),)] = histogram[capacity]
    sizes = np.array(sorted(s for s, n in histogram.items() if n and s < capacity), dtype=int)
    if not len(sizes):
        return list(plan.items())
    left = np.array([histogram[s] for s in sizes])
    patterns, uses = solve_patterns(sizes, left.astype(float), capacity)
    for pattern, times in zip(patterns.T.astype(int), np.floor(uses + 1e-6).astype(int)):
        times = min([times, *(left[pattern > 0] // pattern[pattern > 0])])
        if times:
            plan[tuple((int(s), int(n)) for s, n in zip(sizes, pattern) if n)] += int(times)
            left -= times * pattern
    rooms: list[int] = []
    contents: list[Counter] = []
    for size in np.repeat(sizes, left)[::-1].tolist():
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(capacity)
            contents.append(Counter())
        place = min(fitting)[1] if fitting else -1
        rooms[place] -= size
        contents[place][size] += 1
    plan.update(tuple(sorted(c.items())) for c in contents)
    return list(plan.items())


def pack_documents(docs: DataFrame, tokenizer_dir: str, sequence_length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where its ids come from and where they go.

    A document's ids are those of the byte-level vocabulary in ``tokenizer_dir``, then id 0; null
    counts as the empty text, which has that one id. ``start``, ``length`` and ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers) say which ids the piece holds, ``doc_tokens`` how many
    its document has; ``sequence_id`` and ``offset`` place it, and pieces fill a sequence from
    offset 0 without gaps. Rows that repeat an id are packed like any other document. Other
    columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    capacity = max(1, sequence_length // GRAIN)
    size = F.least(F.ceil(F.col("length") / GRAIN), F.lit(capacity)).cast("int")  # a piece of the full size has its sequence to itself
    pieces = document_pieces(docs, tokenizer_dir, sequence_length, id_col, text_col).withColumn("size", size)
    pieces = pieces.withColumn("_hash", F.xxhash64("id", "start")).withColumn("_slice", F.shiftright("_hash", 64 - SLICE_BITS)).checkpoint()
    histogram = {row["size"]: row["count"] for row in pieces.groupBy("size").count().collect()}  # at most ``capacity`` rows

    places, first_sequence, taken = [], 0, Counter()
    for pattern, sequences in plan_sequences(histogram, capacity):
        for size, each in pattern:
            places.append((size, taken[size], taken[size] + each * sequences, each, first_sequence))
            taken[size] += each * sequences
        first_sequence += sequences
    runs = docs.sparkSession.createDataFrame(places, "run_size int, first_place long, end_place long, each long, first_sequence long")

    ranked = number_rows(pieces, ["size"], "_slice", ["_hash", "id", "start"])
    in_run = (F.col("size") == F.col("run_size")) & (F.col("place") >= F.col("first_place")) & (F.col("place") < F.col("end_place"))
    dealt = ranked.join(F.broadcast(runs), in_run).withColumn("sequence_id", F.expr("first_sequence + (place - first_place) div each"))
    filled = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "place").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(filled), F.lit(0)).alias("offset"),
    )
