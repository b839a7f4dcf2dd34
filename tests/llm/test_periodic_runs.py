"""Periodic runs against a search over all periods. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanstar.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of every period, keeping the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def numbered(words):
    return periodic_runs.number_words([str(w).encode() for w in words])


def with_runs(draw):
    """Numbers in which stretches of random period stand beside and within each other."""
    words = []
    while len(words) < 400:
        unit = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 40]))]
        words += unit * draw.choice([1, 1, 2, 3, 4, 12]) + unit[: draw.randrange(len(unit) + 1)]
    return words


def test_runs_match_a_plain_search():
    for seed in range(150):
        words = with_runs(random.Random(seed))
        assert periodic_runs.find_runs(numbered(words)) == plain_runs(words), seed


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=6), st.integers(1, 9))
def test_runs_of_few_words_match_a_plain_search(units, times):
    words = [w for unit in units for w in unit * times]
    assert periodic_runs.find_runs(numbered(words)) == plain_runs(words)


def test_blocks_match_where_they_stand_again():
    draw = np.random.default_rng(3)
    codes = draw.integers(1, 3, 300)
    starts = np.arange(0, 280, 8)
    got = set(zip(*(part.tolist() for part in periodic_runs.matches_behind(codes, starts, 8, 1, 15))))
    assert got == {(b, d) for b in starts.tolist() for d in range(1, 16) if b + d + 8 <= 300 and (codes[b : b + 8] == codes[b + d : b + d + 8]).all()}


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(0, int(periodic_runs.PRIME), (3, 4096), dtype=np.uint64)
    assert (periodic_runs.restored(periodic_runs.transformed(rows)) == rows).all()


@pytest.mark.parametrize("words", [["a"] * 200_000, ["a", "b"] * 100_000, [str(i % 70_000) for i in range(210_000)]])
def test_long_runs(words):
    period = len(set(words))
    assert periodic_runs.find_runs(numbered(words)) == [(0, len(words), period)]


def test_documents_are_collapsed_and_summarised(spark):
    text = "x y " + "a b c\n" * 9 + "a z"
    rows = [(1, text), (2, None), (None, "q " * 24), (None, "q " * 24), (5, " \n"), (6, "é " * 23)]
    docs = spark.createDataFrame([(*r, "k", "k") for r in rows], "doc_id long, text string, runs string, collapsed string")
    found = periodic_runs.collapse_runs(docs)
    assert sorted((r["doc_id"] or 0, r["collapsed"]) for r in found.collect()) == [(0, "q"), (0, "q"), (1, "x y a b c z"), (2, ""), (5, ""), (6, "é " * 22 + "é")]
    got = {r["doc_id"]: r for r in periodic_runs.summarise_runs(found).collect()}
    assert tuple(got[1])[1:6] == (1, 2, 28, 3, 9333)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"2,28,3\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"x y a b c z").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert got[2]["runs_sha256"] == got[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_the_strongest_run_is_chosen_exactly(spark):
    runs = [(50, 40, 13), (0, 30, 10), (0, 60, 20), (90, 31, 11)]
    row = [(1, [{"start": s, "length": n, "period": p} for s, n, p in runs], "")]
    found = spark.createDataFrame(row, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")
    assert tuple(periodic_runs.summarise_runs(found).first())[1:6] == (4, 50, 40, 13, 3076)
    tied = found.selectExpr("doc_id", "filter(runs, r -> r.start = 0) runs", "collapsed")
    assert tuple(periodic_runs.summarise_runs(tied).first())[1:6] == (2, 0, 30, 10, 3000)


def test_no_documents(no_docs):
    assert periodic_runs.summarise_runs(periodic_runs.collapse_runs(no_docs)).count() == 0
