"""Null ids, repeated ids and repeated rows: every row has its own defined result. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import corpus_pipeline
from loanstar.llm import mixing, neighbours, packing, queries, sentence_spans, winnowing

from .conftest import sentence

PASSAGE = " ".join(map(sentence, [random.Random(8)] * 4, [14] * 4))


def test_every_text_meets_the_next(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, 1 << 60, *range(40)]), f"text {draw.randrange(60)}") for _ in range(300)] + [(5, None), (5, None)]
    got = neighbours.with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    pairs = {}
    found = Counter()
    for r in got.collect():
        pairs.setdefault((r["doc_id"], r["text"]), set()).add(r["next_text"])
        found[r["doc_id"], r["text"]] += 1
    assert found == Counter((i, t or "") for i, t in rows)
    by_id = {}
    for i, t in rows:
        by_id.setdefault(float("inf") if i is None else i, Counter())[t or ""] += 1
    ids = sorted(by_id)
    after = Counter(r["next_text"] for r in got.collect())
    assert after == Counter(t or "" for _, t in rows)  # each text follows one other
    for i, following in zip(ids, ids[1:] + ids[:1]):
        leaving = [(t, n) for (d, t), texts in pairs.items() if (float("inf") if d is None else d) == i for n in texts if n not in by_id[i]]
        assert all(n in by_id[following] for _, n in leaving)


def test_plain_ids_are_paired_in_order(spark, docs, texts):
    ids = sorted(texts)
    expected = {i: texts[n] or "" for i, n in zip(ids, ids[1:] + ids[:1])}
    assert {r["doc_id"]: r["next_text"] for r in neighbours.with_next_text(docs).collect()} == expected
    assert neighbours.with_next_text(docs.limit(0)).count() == 0


def test_half_a_short_text_is_enough_to_match():
    draw = random.Random(1)
    for length in (16, 20, 40, 100, 150, 400, 3000):
        one, other = ("".join(draw.choices("abcdefghijklmnop ", k=length)) for _ in range(2))
        edited = one[: length - length // 2] + other[: length // 2]
        assert winnowing.likeness(winnowing.winnow(one), winnowing.winnow(edited)) > 0, length


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = spark.range(4000).selectExpr("CAST(NULL AS long) doc_id", "IF(id % 2 = 0, 'same text!', CAST(1000000000 + id AS string)) text", "'s' source")
    used = Counter(r["text"][:4] for r in mixing.mix_sources(rows).collect())
    assert 3500 < sum(used.values()) < 4500 and 1700 < used["same"] < 2300
    repeated = spark.range(4000).selectExpr("7L doc_id", "CAST(1000000000 + id AS string) text", "'s' source")
    assert 3500 < mixing.mix_sources(repeated).count() < 4500


def test_archives_keep_pages_with_null_and_repeated_ids(spark, scratch_dir):
    big = "<p>page</p>" * 20
    rows = [(1, big), (2, big), (2, "other" + big), (2, "other" + big), (None, big), (None, "only " + big), (None, None), (3, "short"), (3, "short")]
    spark.createDataFrame([(i, "http://e.org", h) for i, h in rows], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = Counter((r["page_id"], r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in queries.archive_pages(spark, scratch_dir).collect())

    def page(page_id, html, kind="response", refers_to=None):
        body = (html or "").encode()
        return page_id, hashlib.sha256(body).hexdigest(), len(body), kind, refers_to

    other = "other" + big
    assert got == Counter(
        [page(1, big), page(2, big, "revisit", 1), page(2, other), page(2, other, "revisit", 2), page(None, big, "revisit", 1), page(None, "only " + big), page(None, None)]
        + [page(3, "short")] * 2
    )


def test_passages_are_removed_from_rows_without_an_id_of_their_own(spark):
    own = [sentence(random.Random(n), 15) for n in range(5)]
    rows = [(None, f"{own[0]} {PASSAGE}"), (None, f"{own[1]} {PASSAGE}"), (4, f"{own[2]} {PASSAGE}"), (4, f"{own[3]} {PASSAGE}"), (4, None)]
    got = sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5 and sum(PASSAGE in (r["text"] or "") for r in got) == 1
    assert [r["doc_id"] for r in got if PASSAGE in (r["text"] or "")] == [4]


def test_any_sequence_length_holds_every_id_once(spark, docs):
    for length in (1000, 1023, 2050, 5):
        pieces = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], length).collect()
        placed = sorted((r["doc_id"], r["start"], r["length"]) for r in pieces)
        totals = {r["doc_id"]: r["doc_tokens"] for r in pieces}
        assert totals.keys() == {r["doc_id"] for r in docs.select("doc_id").collect()}
        ends = dict.fromkeys(totals, 0)
        for doc_id, start, size in placed:
            assert start == ends[doc_id]
            ends[doc_id] += size
        assert ends == totals
        filled = Counter()
        for r in pieces:
            filled[r["sequence_id"]] += r["length"]
        assert max(filled.values()) <= length


def test_the_language_stage_stores_what_the_network_says(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    blurred = docs.selectExpr("doc_id", "text", "IF(doc_id % 10 = 0, NULL, IF(doc_id % 10 = 1, 'en', lang)) lang", "source", "n_chars")
    got = corpus_pipeline.keep_known_languages(spark, blurred, small_dir).selectExpr("doc_id", "lang predicted")
    checked = got.join(docs.where("doc_id % 10 < 2 AND length(text) > 100"), "doc_id")
    assert checked.where("predicted = lang").count() > 0.9 * checked.count() > 0
