"""Find stretches of text that repeat with a fixed period, and cut them down to their first period.

A run of period q is at least three periods long, so some aligned block of words at the scale below q
stands in it twice, q words apart. At each scale, doubling from ``SHORTEST`` words, every block is
compared with all places of the window behind it at once: the sum of squared differences between
word numbers is a convolution, computed exactly with a number-theoretic transform. Where the sum is
zero, the distance is tried as a period and extended word by word as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import with_text

#: A prime that allows transforms of up to 2**30 numbers, and a generator of its residues.
PRIME = np.uint64(3 * 2**30 + 1)
GENERATOR = 5
SHORTEST = 8
MIN_LENGTH = 24
MIN_PERIODS = 3
#: Numbers that are transformed at once, which bounds a task's memory.
AT_ONCE = 1 << 20


@lru_cache(maxsize=128)
def root_powers(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``, or of its inverse."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // size, prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % PRIME])
    return powers


def reduced(values: np.ndarray) -> np.ndarray:
    """Numbers below twice the prime, less the prime where they reach it (unsigned numbers wrap around)."""
    return np.minimum(values, values - PRIME)


def transformed(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in the order that ``restored`` expects."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([reduced(low + high), reduced(low + PRIME - high) * root_powers(2 * half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * root_powers(2 * half, True) % PRIME
        rows = np.stack([reduced(low + high), reduced(low + PRIME - high)], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def matches_behind(codes: np.ndarray, starts: np.ndarray, size: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``size`` words and the distances, ``first`` to ``last``, at which they stand again."""
    padded = np.concatenate([codes, np.zeros(last + size, dtype=codes.dtype)]).astype(np.uint64)  # no word has number 0
    wide = 1 << (last - first + size - 1).bit_length()
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for some in np.split(starts, range(max(1, AT_ONCE // wide), len(starts), max(1, AT_ONCE // wide))):
        blocks = padded[some[:, None] + np.arange(size)]
        windows = np.zeros((len(some), wide), dtype=np.uint64)
        windows[:, : last - first + size] = padded[some[:, None] + np.arange(first, last + size)]
        turned = np.zeros_like(windows)
        turned[:, -np.arange(size)] = blocks
        products = restored(transformed(windows) * transformed(turned) % PRIME)[:, : last - first + 1]
        squares = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1)
        own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
        there = squares[:, size : size + last - first + 1] - squares[:, : last - first + 1]
        which, distance = np.nonzero((own + there) % PRIME == 2 * products % PRIME)
        found.append((some[which], distance + first))
    return tuple(np.concatenate(part) for part in zip(*found))


def common_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many numbers two sequences of one length have in common from their start."""
    done, step = 0, 64
    while done < len(one):
        differ = np.flatnonzero(one[done : done + step] != other[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(one)


def find_runs(codes: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of positive numbers, by start and period.

    A run has ``MIN_PERIODS`` of its smallest period and ``min_length`` numbers at least, and neither
    neighbour extends it.
    """
    count = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.full(count, count)  # how far on each number stands again
    again[order[:-1]] = np.where(codes[order[1:]] == codes[order[:-1]], np.diff(order), count)
    runs: dict[tuple[int, int], int] = {}
    size, first = SHORTEST, 1
    while count >= max(min_length, MIN_PERIODS * first):
        last = min(2 * size - 1, count // MIN_PERIODS)
        starts = np.arange(0, count - size + 1, size)
        starts = starts[again[: len(starts) * size].reshape(-1, size).max(axis=1) <= last]  # others stand nowhere in the window
        if len(starts):
            reach = np.zeros(count, dtype=np.int64)  # where the runs end that begin at a place or before
            for start, end in runs:
                reach[start] = max(reach[start], end)
            reach = np.maximum.accumulate(reach)
            places, distances = matches_behind(codes, starts, size, first, last)
            new = places + distances + size > reach[places]  # within a run of a shorter period, only its multiples match
            ends: dict[int, int] = {}
            for at, period in sorted(zip(places[new].tolist(), distances[new].tolist())):
                if at < ends.get(period, 0):
                    continue
                end = at + common_length(codes[at : count - period], codes[at + period :])
                if end < at + size:  # the sum was a multiple of the prime
                    continue
                start = at - common_length(codes[:at][::-1], codes[period : at + period][::-1])
                ends[period], end = end, end + period
                if end - start >= max(min_length, MIN_PERIODS * period):
                    runs[start, end] = min(period, runs.get((start, end), period))
        size, first = 2 * size, 2 * size
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def number_words(words: list[bytes]) -> np.ndarray:
    """Each word's number, from 1 in order of appearance."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.int64)


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``runs`` and ``collapsed``.

    ``runs`` has ``start``, ``length`` and ``period``, in words from 0, of every stretch that repeats
    with that smallest period at least three times, has ``min_length`` words or more and can't be
    extended. ``collapsed`` is the text without the words that any run contains after its first
    period, joined by single blanks. Words are parted by ASCII white space. ``min_length`` is at
    least 24, so that a block of the shortest scale fits. A null text is empty. Null and repeated
    ids and repeated rows each give a row. Other columns of ``docs`` are ignored.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"runs have {MIN_LENGTH} words or more")

    def collapse(text: str) -> tuple[list[dict], str]:
        words = text.encode().split()
        runs = find_runs(number_words(words), min_length) if len(words) >= min_length else []
        if runs:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        return [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words).decode()

    def collapse_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([collapse(t) for t in texts], columns=["runs", "collapsed"])

    kind = "struct<runs array<struct<start long, length long, period long>>, collapsed string>"
    found = F.pandas_udf(collapse_all, kind)(with_text(docs, text_col))
    return docs.select(docs[id_col].alias(id_col), found.alias("found")).select(id_col, "found.*")


def summarise_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What ``collapse_runs`` found, in one line a document: ``n_runs``, the strongest run and two digests.

    The strongest run has the most periods; ties go to the first, then the one with the shorter
    period. Its ``exponent_milli`` is length / period in thousandths, rounded down. All four are null
    without a run. ``runs_sha256`` covers a line ``start,length,period`` for each run and
    ``collapsed_sha256`` the collapsed text.
    """

    def stronger_first(a, b):
        difference = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(difference != 0, difference).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", stronger_first), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
