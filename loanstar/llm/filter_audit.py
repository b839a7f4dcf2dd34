"""How quality filters overlap: what each removes after every possible choice of earlier filters.

The corpus becomes a sparse document-term matrix. A dictionary gives every word of the corpus a
64-bit code, checked to stand for no other word; with it, each task writes its documents as shards of
compressed sparse rows. A row's sum is the document's length in words, its number of entries how many
of them differ. Only a few short columns a document are shuffled, and after they are counted by
combination of failed filters, the orders of the filters are played through on those counts alone.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import count, permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm.tables import with_text

FILTERS = "ABCDE"
#: Entries of the matrix after which a shard is closed.
SHARD_ENTRIES = 1 << 17


class Codes(dict):
    """The code of each word asked for, as an unsigned number."""

    def __init__(self, seed: int):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word, self.seed)
        return code


def word_dictionary(texts: DataFrame, seed: int) -> DataFrame:
    """``word`` and ``code`` of every different word in the column ``text``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: set[bytes] = set()
            for text in batch.column("text"):
                words.update(text.as_py().encode().split())
            codes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(codes.view(np.int64))], ["word", "code"])

    return texts.select("text").mapInArrow(listed, "word binary, code long").distinct()


def dictionary_seed(texts: DataFrame) -> int:
    """The first hash seed that gives every word of the corpus a code of its own."""
    for seed in count():
        if word_dictionary(texts, seed).groupBy("code").count().where("count > 1").isEmpty():
            return seed


def term_shards(texts: DataFrame, seed: int) -> DataFrame:
    """The document-term matrix of ``texts`` (``doc``, a struct, and ``text``), in compressed sparse rows.

    A shard has the ``docs`` of its rows; row i has the ``codes`` and ``counts`` from ``starts[i]`` up
    to ``starts[i + 1]``.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, starts, codes, counts, code_of = 0, [0], array("Q"), array("i"), Codes(seed)
            for number, text in enumerate(batch.column("text"), 1):
                row = Counter(text.as_py().encode().split())
                codes.extend(map(code_of.__getitem__, row))
                counts.extend(row.values())
                starts.append(len(counts))
                if len(counts) >= SHARD_ENTRIES or number == batch.num_rows:
                    docs = pa.ListArray.from_arrays(pa.array([0, number - first], pa.int32()), batch.column("doc").slice(first, number - first))
                    rows = [docs, pa.array([starts], pa.list_(pa.int64())), pa.array([np.frombuffer(codes, dtype=np.int64)], pa.list_(pa.int64())), pa.array([np.frombuffer(counts, dtype=np.int32)], pa.list_(pa.int32()))]
                    yield pa.RecordBatch.from_arrays(rows, ["docs", "starts", "codes", "counts"])
                    first, starts, codes, counts, code_of = number, [0], array("Q"), array("i"), Codes(seed)

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text").mapInArrow(shards, f"docs array<{kind}>, starts array<long>, codes array<long>, counts array<int>")


def row_totals(shards: DataFrame) -> DataFrame:
    """``doc``, the sum of its row (``n_words``) and the entries in it (``n_different``)."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, starts, counts in zip(*(batch.column(name) for name in ("docs", "starts", "counts"))):
                starts = starts.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])[starts]
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(np.diff(sums)), pa.array(np.diff(starts))], ["doc", "n_words", "n_different"])

    kind = shards.schema["docs"].dataType.elementType.simpleString()
    return shards.select("docs", "starts", "counts").mapInArrow(totals, f"doc {kind}, n_words long, n_different long")


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``part``, ``good``, ``toxic``, ``failed`` (one bit for each filter) and ``n``, the documents like that."""
    text = with_text(docs, text_col)
    rest = F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), 4).otherwise(0) + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)
    slim = F.struct(docs[id_col].alias("id"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), rest.alias("rest"))
    texts = docs.select(slim.alias("doc"), text.alias("text"))
    few, alike = F.when(F.col("n_words") < 200, 1).otherwise(0), F.when(100 * F.col("n_different") < 50 * F.col("n_words"), 2).otherwise(0)
    rows = row_totals(term_shards(texts, dictionary_seed(texts))).select("doc.*", (few + alike + F.col("doc.rest")).alias("failed"))

    # Copies share their text's flags, so they are counted before anything is joined or compared.
    counted = rows.groupBy("id", "part", "digest", "failed").agg(F.count("*").alias("copies"))
    marks = labels.groupBy(F.col(id_col).alias("label_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    spread = F.when(F.col("id").isNull(), F.xxhash64("digest")).otherwise(0)  # rows without an id match nothing and need not meet
    marked = counted.withColumn("_spread", spread).join(marks.withColumn("_none", F.lit(0).cast("long")), (F.col("id") == F.col("label_id")) & (F.col("_spread") == F.col("_none")), "left")
    good, toxic = (F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic"))
    by_text = marked.groupBy("digest", "part", "failed", good, toxic).agg(
        F.sum("copies").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "copies")).alias("first")
    )
    lowest = F.min(F.struct("first.unknown", "first.id")).over(Window.partitionBy("digest"))
    originals = F.when(F.struct("first.unknown", "first.id").eqNullSafe(F.col("lowest")), F.col("first.copies")).otherwise(0)
    split = by_text.withColumn("lowest", lowest).withColumn("originals", originals)
    kinds = F.array(F.struct(F.col("failed"), F.col("originals").alias("n")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return split.select("part", "good", "toxic", F.inline(kinds)).where("n > 0").groupBy("part", "good", "toxic", "failed").agg(F.sum("n").alias("n"))


def play_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Apply the filters in every order to documents counted by the filters that they fail."""
    bits = {name: 1 << place for place, name in enumerate(filters)}
    steps = [
        {"filter_order": "".join(order), "step": step, "own": bits[name], "earlier": sum(bits[f] for f in order[: step - 1])}
        for order in permutations(filters)
        for step, name in enumerate(order, 1)
    ]
    every_step = F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>"))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    orders_in_which_first = F.lit(factorial(len(filters))) / F.bit_count("failed")  # of the filters that a document fails, each is first equally often

    def documents(condition, number=F.col("n")):
        return F.coalesce(F.sum(F.when(condition, number)), F.lit(0)).cast("long")

    return (
        failed.select("*", every_step)
        .groupBy("part", "filter_order", "step")
        .agg(
            documents(~gone & ~fails).alias("kept"),
            documents(~gone & fails).alias("removed"),
            documents(gone & fails).alias("redundant"),
            documents(F.col("failed") == F.col("own")).alias("unique_fails"),
            documents(~gone & fails & F.col("good")).alias("good_lost"),
            documents(~gone & fails & F.col("toxic")).alias("toxic_lost"),
            documents(fails, F.col("n") * orders_in_which_first).alias("shapley"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What five filters remove from each part of a corpus, for every order of them and every step.

    A document fails A with fewer than 200 words, B if under half of its words differ, C if over 3% of
    its code points are capitals A to Z, D with one of ``#$%&*|``, and E if a smaller id has the same
    text. Words are parted by ASCII white space and compared with regard to case.

    One row per ``part`` (null: the empty string), ``filter_order`` and ``step``: the documents ``kept``
    after it and ``removed`` in it, those ``redundant`` (they fail its filter but are gone already),
    ``unique_fails`` (they fail no other), and of the removed ones ``good_lost`` (``labels`` have
    ``quality`` 1) and ``toxic_lost`` (``toxic`` 1). ``shapley`` sums what the step's filter removes over
    all orders. A null text is empty. A null id counts as higher than all others, and of rows that share
    text and id none is a copy of the other. If labels repeat an id, any of them counts. Other
    columns are ignored; an empty table gives no rows.
    """
    return play_orders(failed_filters(docs, labels, id_col, text_col, part_col))
