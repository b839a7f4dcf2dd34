"""Document fingerprints by winnowing: local minima of k-gram hashes, with their positions.

From every window of consecutive k-gram hashes the smallest is kept, the rightmost of equal ones.
Two texts that share a run of ``gram + window - 1`` code points therefore share a kept hash. Short texts
have narrower windows. What a wide window keeps, a narrow one keeps too, so the wider of two texts' windows
counts for them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 8
#: The widest window, and how many windows a text with a narrower one is long at least.
WINDOW = 64
WINDOWS = 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_HALF = np.uint64(0xFFFFFFFF)


def over_runs(values: np.ndarray, length: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over every run of ``length`` values, by joining two overlapping shorter runs at a time."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = combine(values[:-step], values[step:])
        reach += step
    return values


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * MULTIPLIER + right
    return mixed ^ (mixed >> np.uint64(29))


def window_for(length: int, widest: int = WINDOW) -> int:
    """The window for a text: the largest power of two that fits it ``WINDOWS`` times, within 1 and ``widest``."""
    return min(widest, 1 << max(0, (length // WINDOWS).bit_length() - 1))


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Kept k-grams in text order, each as one number: hash in the upper 32 bits, position in the lower.

    ``window`` is the widest window; see :func:`window_for`. A text shorter than ``gram`` is one k-gram; the empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return points
    hashes = over_runs(points, min(gram, len(points)), mix) * MULTIPLIER
    from_end = LOW_HALF - np.arange(len(hashes), dtype=np.uint64)  # makes the rightmost of equal hashes the smallest
    lowest = over_runs((hashes & ~LOW_HALF) | from_end, min(window_for(len(points), window), len(hashes)), np.minimum)
    kept = lowest[np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))]
    return kept ^ LOW_HALF  # turns the number from the end back into the position


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared hashes as a share of all different hashes of two fingerprints; 1 if both are empty."""
    a, b = np.unique(one >> np.uint64(32)), np.unique(other >> np.uint64(32))
    together = len(np.unique(np.concatenate([a, b])))
    return (len(a) + len(b) - together) / together if together else 1.0


def fingerprint(text: Column, *others: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text column, and those of other texts with their likeness to it.

    A struct of ``fingerprint`` and ``others``, an array of ``fingerprint`` and ``likeness``. A
    fingerprint has 8 hex digits of the hash and 8 of the position of each kept k-gram. Null
    counts as the empty text, whose fingerprint is empty.
    """

    def prints(*columns: pd.Series) -> pd.DataFrame:
        found = []
        for texts in zip(*columns):
            first, *rest = [winnow(t, gram, window) for t in texts]
            found.append((_as_hex(first), [{"fingerprint": _as_hex(r), "likeness": likeness(first, r)} for r in rest]))
        return pd.DataFrame(found, columns=["fingerprint", "others"])

    kind = "struct<fingerprint string, others array<struct<fingerprint string, likeness double>>>"
    return F.pandas_udf(prints, kind)(*[F.coalesce(t, F.lit("")) for t in (text, *others)])


def _as_hex(kept: np.ndarray) -> str:
    return kept.astype(">u8").tobytes().hex()
