"""Remove passages that repeat across a corpus, found as runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import with_text

#: A sentence ends after its closing marks and the blanks behind them, or at a line break.
SENTENCE = re.compile(r"[^.!?\n。！？]*(?:[.!?。！？]+[^\S\n]*|\n\s*|$)")

#: What counts as a word where words are written without blanks: a Chinese or Japanese character, or
#: up to four Thai, Lao, Burmese or Khmer ones.
UNSPACED = re.compile(r"[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}")


def count_words(text: str) -> int:
    return len((text if text.isascii() else UNSPACED.sub(" x ", text)).split())


def split_sentences(text: str) -> list[str]:
    """The text's sentences with the blanks behind them; joined, they are the text."""
    return [s for s in SENTENCE.findall(text) if s]


def span_hashes(parts: list[str], sentences: int, min_words: int) -> dict[bytes, list[range]]:
    """For every shortest run of sentences that counts, its 128-bit hash and where it occurs.

    A run counts with ``sentences`` sentences and ``min_words`` words, or with twice the words in
    fewer sentences. From each sentence the shortest such run that starts there is taken and the
    shortest that ends there, so a repeated passage is covered up to both its ends. Runs are
    compared without regard to case and blanks.
    """
    words = [part.lower().split() for part in parts]
    filled = [i for i, w in enumerate(words) if w]
    totals = [0, *accumulate(count_words(parts[i]) for i in filled)]
    joined = [" ".join(words[i]) for i in filled]

    def counts(first: int, end: int) -> bool:
        size = totals[end] - totals[first]
        return size >= min_words and (end - first >= sentences or size >= 2 * min_words)

    runs, first = set(), 0
    for end in range(1, len(filled) + 1):
        while counts(first, end):
            runs.add((first, end))
            first += 1
        if first and counts(first - 1, end):
            runs.add((first - 1, end))
    found: dict[bytes, list[range]] = {}
    for first, end in sorted(runs):
        span = xxhash.xxh3_128_digest(" ".join(joined[first:end]).encode())
        found.setdefault(span, []).append(range(filled[first], filled[end - 1] + 1))
    return found


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = 2, min_words: int = 13) -> DataFrame:
    """``docs`` without the sentences of any repeated run but its first, and ``removed_sentences``.

    The first occurrence of a run is the one in the document with the smallest id, and there the
    first in the text. Null ids come last, and rows that share an id are ordered by a hash of their text;
    rows that share both keep the same sentences. A null text stays null; a text of repeated runs alone
    becomes empty. An input column named ``removed_sentences`` is replaced.
    """

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list(span_hashes(split_sentences(t), sentences, min_words)) for t in texts])

    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def clean(text: str, repeated: set[bytes]) -> tuple[str, int]:
            parts, covered = split_sentences(text), set()
            for span, places in span_hashes(parts, sentences, min_words).items():
                for place in places if span in repeated else places[1:]:
                    covered.update(place)
            return "".join(part for i, part in enumerate(parts) if i not in covered), len(covered)

        for texts, spans in batches:
            yield pd.DataFrame([clean(t, set() if s is None else set(s)) for t, s in zip(texts, spans)], columns=["text", "removed"])

    rows = docs.drop("removed_sentences")
    key = F.struct(rows[id_col].isNull().alias("unknown"), F.coalesce(rows[id_col], F.lit(0)).alias("id"), F.xxhash64(with_text(rows, text_col)).alias("text"))
    spans = rows.select(key.alias("_id"), F.explode(F.pandas_udf(hashed, "array<binary>")(with_text(rows, text_col))).alias("span"))
    firsts = spans.groupBy("span").agg(F.min("_id").alias("first"), F.max("_id").alias("last")).where("first < last").select("span", "first")
    repeated = spans.join(firsts, "span").where(F.col("_id") > F.col("first")).groupBy("_id").agg(F.collect_set("span").alias("_spans"))
    cleaned = F.pandas_udf(without, "struct<text string, removed long>")(with_text(rows, text_col), F.col("_spans"))
    marked = rows.join(repeated, key == repeated["_id"], "left").withColumn("_clean", cleaned)
    return marked.select(
        *[F.when(F.col(c).isNotNull(), F.col("_clean.text")).alias(c) if c == text_col else F.col(c) for c in rows.columns],
        F.col("_clean.removed").alias("removed_sentences"),
    )
