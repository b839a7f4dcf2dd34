"""License phrases against a plain search; notices with changed words. The texts are made up for these tests."""

from __future__ import annotations

import re

import pytest

from loanstar.llm import license_scan

GRANT = license_scan.NOTICES["mit-text"]
TEXTS = {
    1: None,
    2: "",
    3: "--- !",
    4: "cc",
    5: "CC BY-NC 4.0",
    6: "cc by cc by cc-by",
    7: "Under the MIT License and the\nGNU General   Public License, or the mit_license. GNU General Public Licenses",
    8: "Apache License, Version 2.0",
    9: f"Intro. {GRANT}. End.",
    10: f"Intro. {GRANT.replace('free of charge', 'free of charge and for good')}. End.",
    11: " ".join(GRANT.split()[::2]),
    12: "é mit license naïve apachelicense apache license1",
    13: "GNU General Public License, version 31",
    14: "word " * 60_000 + "cc by",
    15: "mit license " * 20_000,
}


def plain_scan(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(i, t, "x", 0) for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, row int")
    return {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}


def test_phrases_match_a_plain_search(scanned):
    got = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in scanned.items()}
    assert got == {i: plain_scan(t) for i, t in TEXTS.items()}


def test_notices_are_found_with_a_few_changed_words(scanned):
    labels = {i: r["labels"] for i, r in scanned.items()}
    assert labels[5] == "cc-by,cc-by-nc" and labels[8] == "apache,apache-2.0"
    assert labels[9] == labels[10] == "mit-text" and labels[11] == ""
    assert labels[13] == "gpl"
    assert scanned[9]["score"] == 1 and 0.8 <= scanned[10]["score"] < 1 and scanned[11]["score"] == 0
    assert [tuple(s) for s in scanned[9]["spans"]] == [(1, 21, "mit-text")]
    assert len(scanned[10]["spans"]) == 1


def test_null_and_repeated_ids_each_give_a_row(spark):
    docs = spark.createDataFrame([(None, "mit license"), (None, "mit license"), (3, "cc by"), (3, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["base_labels"]) for r in license_scan.scan_licenses(docs).collect())
    assert got == [(0, "mit"), (0, "mit"), (3, ""), (3, "cc-by")]


def test_no_python_and_no_shuffle_of_texts(spark):
    docs = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    places = license_scan.license_places(spark, license_scan.PHRASES, license_scan.NOTICES, 5)
    plan = license_scan.matching_places(docs, places, "doc_id", "text")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange hashpartitioning" not in plan


def test_no_documents(no_docs):
    assert license_scan.scan_licenses(no_docs).count() == 0
