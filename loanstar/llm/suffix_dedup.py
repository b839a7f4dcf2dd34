"""Remove long byte strings that occur more than once in a corpus, found with suffix arrays.

No task can sort the suffixes of a whole corpus, so the strings to compare are first brought
together. Each string of ``length`` bytes is filed under one of the k-grams in it, chosen by the
string's content alone; equal strings share their k-gram. Neighbouring strings of a document under
the same k-gram form one passage. Passages whose k-gram occurs once are unique. Those with equal
hashes (of 64 bits each for k-gram and passage) are counted; one of each different kind under a
k-gram is joined to one text, whose suffix array puts equal strings side by side.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import pair_tiles, with_text
from loanstar.llm.winnowing import LOW_HALF, MULTIPLIER, mix, over_runs
from loanstar.session import store_rows

GRAM = 100
#: The most passages of a k-gram whose suffixes are sorted with as many others at once.
TILE = 128
#: Strings that are compared at once.
BLOCK = 4096


def sort_suffixes(text: np.ndarray) -> list[int]:
    """The suffix array of a sequence of numbers, by grouping suffixes and never renaming them.

    A group holds the suffixes that begin with the same Lyndon word, as far as it is known. Groups
    are taken from the highest down. Each suffix of a group extends the word of the nearest lower
    suffix before it; suffixes extended equally often leave their group for a new one just above
    it. Then the suffixes are put out in order: each one reveals the next of every group
    whose word ends where it begins.
    """
    size = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    slots = np.searchsorted(ranked, ranked, side="left")
    group = np.empty(size, dtype=np.int64)
    group[order] = slots
    place = np.empty(size, dtype=np.int64)
    place[order] = np.arange(size)
    ends = np.searchsorted(ranked, ranked, side="right").tolist()  # by the group's first slot
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    before = list(range(-1, size - 1))

    def raise_above(members: list[int]) -> None:
        """Move suffixes of one group into a new group right above what is left of it."""
        old = group[members[0]]
        top = end = ends[old]
        for member in members:
            top -= 1
            other, free = order[top], place[member]
            order[free], place[other] = other, free
            order[top], place[member] = member, top
        ends[old] = top
        ends[top] = end
        for member in members:
            group[member] = top

    end = size
    while end:
        first = group[suffix := order[end - 1]]
        if first == end - 1:  # most groups are one suffix, which makes the move a single swap
            end, lower = first, before[suffix]
            while lower >= 0 and group[lower] >= first:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0 and (top := ends[old := group[lower]] - 1) > old:
                other, free = order[top], place[lower]
                order[free], place[other] = other, free
                order[top], place[lower] = lower, top
                ends[old], ends[top], group[lower] = top, top + 1, top
            continue
        extended = []
        for suffix in sorted(order[first:end]):
            lower = before[suffix]
            while lower >= 0 and group[lower] >= first:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                extended.append(lower)
        end = first
        alike = defaultdict(list)
        for suffix, times in Counter(extended).items() if len(extended) > 1 else zip(extended, (1,)):
            alike[-times, group[suffix]].append(suffix)
        for key in sorted(alike):
            raise_above(alike[key])

    result, free = [0] * size, list(range(size))
    ended = size
    for rank in range(-1, size):
        ended = result[rank] if rank >= 0 else size
        suffix, stop = ended - 1, before[ended] if ended < size else -1
        while suffix != stop:
            slot = group[suffix]
            result[free[slot]] = suffix
            free[slot] += 1
            suffix = before[suffix]
    return result


def repeated_starts(passages: list[tuple[bytes, bytes]], length: int) -> list[np.ndarray]:
    """For each passage, whether the string of ``length`` symbols at each place is also elsewhere in them.

    A passage is what stands before and after the k-gram that all of them share; the k-gram itself
    is one symbol.
    """
    sizes = np.array([len(left) + 1 + len(right) for left, right in passages])
    text = np.zeros((sizes + 1).sum(), dtype=np.int16)  # 0 parts the passages
    starts = np.cumsum([0, *(sizes + 1)])[:-1]
    whole = np.zeros(len(text), dtype=bool)
    for start, size, (left, right) in zip(starts, sizes, passages):
        text[start : start + size] = np.concatenate([_symbols(left), [257], _symbols(right)])
        whole[start : start + size - length + 1] = True
    order = np.array(sort_suffixes(text))
    order = order[whole[order]]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    found = np.zeros(len(text), dtype=bool)
    for i in range(0, len(order) - 1, BLOCK):
        one, other = order[i : i + BLOCK][: len(order) - i - 1], order[i + 1 : i + BLOCK + 1]
        same = (strings[one] == strings[other]).all(axis=1)
        found[one[same]] = found[other[same]] = True
    return [found[start : start + size - length + 1] for start, size in zip(starts, sizes)]


def _symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, dtype=np.uint8).astype(np.int16) + 1


def file_strings(text: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(k-gram hash, its place, first start, end of starts) of the runs of strings filed under the same k-gram."""
    if len(text) < length:
        return []
    hashes = over_runs(np.frombuffer(text, dtype=np.uint8).astype(np.uint64), GRAM, mix) * MULTIPLIER
    places = LOW_HALF - np.arange(len(hashes), dtype=np.uint64)
    chosen = over_runs((hashes & ~LOW_HALF) | places, length - GRAM + 1, np.minimum)
    firsts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    at = (LOW_HALF - (chosen[firsts] & LOW_HALF)).astype(np.int64)
    return list(zip(hashes[at].view(np.int64).tolist(), at.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(chosen)]))


def _as_runs(marks: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def file_passages(texts: DataFrame, length: int) -> DataFrame:
    """Every passage of the texts: ``id``, ``gram``, bytes ``ahead`` of the k-gram, ``start``, ``size`` (the strings in it), ``passage`` (a hash of its bytes)."""

    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for text in map(str.encode, batch):
                runs = file_strings(text, length)
                found.append([(gram, at - start, start, end - start, xxhash.xxh64_intdigest(text[start : end + length - 1]) - (1 << 63)) for gram, at, start, end in runs])
            yield pd.Series(found)

    filed = F.pandas_udf(passages, "array<struct<gram long, ahead int, start int, size int, passage long>>")("text")
    return texts.select("id", F.explode(filed).alias("p")).select("id", "p.*")


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``start``, ``stop``: where repeated strings of ``length`` bytes cover the texts (``id``, ``text``)."""

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        def around(text: bytes, p: dict) -> dict:
            gram = p["start"] + p["ahead"]
            return {**p, "left": text[p["start"] : gram], "right": text[gram + GRAM : p["start"] + p["size"] + length - 1]}

        for batch, wanted in batches:
            yield pd.Series([[] if places is None else [around(body, p) for body in [text.encode()] for p in places] for text, places in zip(batch, wanted)])

    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for members in batch:
                marks = repeated_starts([(m["left"], m["right"]) for m in members], length - GRAM + 1)
                found.append([{"passage": m["passage"], "first": a, "end": b} for m, mark in zip(members, marks) for a, b in _as_runs(mark)])
            yield pd.Series(found)

    filed = store_rows(file_passages(texts, length), "passages")
    shared = filed.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1").select("gram")
    passages = store_rows(filed.join(shared, "gram"), "shared-passages")

    kinds = passages.groupBy("gram", "passage").agg(F.count("*").alias("uses"), F.min(F.struct("id", "start", "size", "ahead")).alias("example")).checkpoint()
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("uses").alias("fewest")).where("kinds > 1 and fewest = 1")
    examples = kinds.join(mixed, "gram").select("example.*", "gram", "passage", "kinds")
    wanted = examples.groupBy("id").agg(F.collect_list(F.struct("gram", "passage", "kinds", "start", "size", "ahead")).alias("places"))
    cut_out = F.pandas_udf(cut, "array<struct<gram long, passage long, kinds long, left binary, right binary>>")("text", "places")
    bodies = texts.join(wanted, "id", "left").select(F.explode(cut_out).alias("p")).select("p.*")
    tiles = bodies.select("gram", F.explode(pair_tiles("passage", "kinds", TILE)).alias("tile"), F.struct("passage", "left", "right").alias("member"))
    compared = F.pandas_udf(compare, "array<struct<passage long, first int, end int>>")("members")
    within = tiles.groupBy("gram", "tile").agg(F.collect_list("member").alias("members")).select("gram", F.explode(compared).alias("r")).select("gram", "r.*")
    throughout = kinds.where("uses > 1").select("gram", "passage", F.lit(0).alias("first"), F.col("example.size").alias("end"))
    starts = within.unionByName(throughout).distinct()
    return passages.join(starts, ["gram", "passage"]).select("id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end") + length - 1).alias("stop"))


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte out of the texts that a repeated string of ``length`` bytes covers.

    One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (the runs removed),
    ``kept_sha256`` and ``kept``, the bytes that are left. A string is repeated if it starts at
    another place of the same or another text; all its occurrences are removed. Texts are UTF-8;
    null is empty. Ids may be null or repeated: rows are told apart by id and text together, and
    those that share both get the same result. Other columns of ``docs`` are ignored.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def clean(text: bytes, spans: list) -> tuple:
            inside = np.zeros(len(text), dtype=bool)
            for span in spans:
                inside[span["start"] : span["stop"]] = True
            kept = np.frombuffer(text, dtype=np.uint8)[~inside].tobytes()
            return len(text), len(text) - len(kept), len(_as_runs(inside)), hashlib.sha256(kept).hexdigest(), kept

        for texts, spans in batches:
            yield pd.DataFrame([clean(t.encode(), [] if s is None else s) for t, s in zip(texts, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    text = with_text(docs, text_col)
    texts = docs.select(F.struct(docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash")).alias("id"), text.alias("text"))
    spans = repeated_strings(texts, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cleaned = F.pandas_udf(cut, "struct<n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary>")("text", "spans")
    return texts.join(spans, "id", "left").select(F.col("id.id").alias(id_col), cleaned.alias("c")).select(id_col, "c.*")
