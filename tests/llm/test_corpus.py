"""Fingerprints, languages, packing, mixing, sharding, web archives and the pipeline."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loanstar.llm import language_id, mixing, packing, queries, sharding, warc, winnowing


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    draw = random.Random(2)
    for size in (1, 5, 16, 17, 79, 80, 500, 5000):
        text = "".join(draw.choices("ab", k=size))
        hashes = winnowing.over_runs(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), min(winnowing.GRAM, size), winnowing.mix) * winnowing.MULTIPLIER
        top = (hashes >> np.uint64(32)).tolist()
        window = min(winnowing.window_for(size), len(top))
        kept = sorted({max(range(i, i + window), key=lambda j: (-top[j], j)) for i in range(len(top) - window + 1)})
        assert winnowing.winnow(text).tolist() == [top[j] << 32 | j for j in kept]


def test_fingerprints_of_odd_texts(docs, no_docs):
    pair = docs.select("doc_id", winnowing.fingerprint(F.col("text"), F.col("text")).alias("p")).collect()
    assert all(r["p"]["others"][0]["likeness"] == 1 and r["p"]["others"][0]["fingerprint"] == r["p"]["fingerprint"] for r in pair)
    assert {r["doc_id"] for r in pair if not r["p"]["fingerprint"]} == {1, 2}
    assert no_docs.select(winnowing.fingerprint(F.col("text"))).count() == 0


def test_languages_of_held_out_documents(spark, medium_dir):
    found = queries.identify_languages(spark, medium_dir).join(queries.documents(spark, medium_dir).select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(docs, no_docs):
    got = {r["doc_id"]: r for r in language_id.predict_languages(docs, language_id.train_on(docs)).collect()}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {1, 2, 3, 4} and got[1]["score"] == 0
    assert language_id.train_on(no_docs) is None and language_id.predict_languages(no_docs, None).count() == 0


def test_pieces_hold_every_id_once_and_fill_sequences(docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = np.array(ids[at : at + r["length"]], dtype="<u4")
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part.tobytes()), len(ids))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(no_docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_added_tokens_and_long_blanks_are_encoded_as_the_tokenizer_does(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one<|endoftext|>two", "a" + " " * 1_500_000 + "b", "a" + "\n" * packing.LONG_BLANKS]  # made up for this test
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: r for r in packing.document_pieces(frame, folder, 1 << 22, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        assert (got[i]["doc_tokens"], got[i]["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
    assert 50256 in tokenizer.encode(texts[0], add_special_tokens=False).ids


def test_plan_meets_the_demand_with_few_sequences():
    demand = {size: 50 + size % 7 for size in range(1, 129)}
    plan = packing.plan_sequences(demand, 128)
    used = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern) <= 128
        used.update({size: n * times for size, n in pattern})
    assert used == demand
    assert sum(times for _, times in plan) <= 1.01 * sum(size * n for size, n in demand.items()) / 128 + 1


def test_mixing_reaches_the_weights_and_repeats_itself(spark, docs, no_docs):
    rows = spark.range(30_000).selectExpr("id AS doc_id", "'ten bytes!' AS text", "IF(id < 20000, 'hot', IF(id < 29000, 'cold', NULL)) AS source")
    mixed = mixing.mix_sources(rows, {"hot": 1, "cold": 2, "": 1}).groupBy("source").count()
    counts = {r["source"]: r["count"] for r in mixed.collect()}
    assert all(abs(counts[s] / 30_000 - share) < 0.03 for s, share in {"hot": 0.25, "cold": 0.5, None: 0.25}.items())
    one, two = ([r["doc_id"] for r in mixing.mix_sources(docs).collect()] for _ in range(2))
    assert Counter(one) == Counter(two) and mixing.mix_sources(no_docs).count() == 0


def test_shards_have_the_same_size_and_mixture(docs, no_docs):
    rows = sharding.interleave_shards(docs.union(docs), 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == 2 * docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hot = Counter(r["shard"] for r in rows if r["source"] == "hot")
    assert max(hot.values()) - min(hot.values()) <= 2 and sharding.interleave_shards(no_docs, 7).count() == 0


def test_archives_give_back_every_page(spark, scratch_dir):
    same = "<p>x</p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = {1: None, 2: "", 3: "é short", 4: same, 5: same, 6: "é short", 7: same + "end", 8: "y" * 300_000}
    frame = spark.createDataFrame([(i, None if i == 3 else f"http://e.org/{i} a\r\nb", h, "x") for i, h in pages.items()], "page_id long, url string, html string, type string")
    warc.write_warc(frame, f"{scratch_dir}/archives")
    got = {int(r["metadata"][0]["fields"][0]["value"]): r for r in warc.assemble_captures(warc.read_warc(spark, f"{scratch_dir}/archives")).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        body, row = (html or "").encode(), got[i]
        assert row["payload_digest"] == hashlib.sha256(body).hexdigest() and len(row["requests"]) == 1
        assert row["type"] == ("revisit" if i == 5 else "response")
        assert row["refers_to"] == got[4]["record_id"] if i == 5 else bytes(row["payload"]) == body


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
    languages = corpus_pipeline.keep_known_languages(spark, docs, small_dir)
    assert languages.count() == docs.count() - 4
    assert corpus_pipeline.run(spark, small_dir).count() > 0


def test_unlabelled_documents_stay(spark, small_dir, docs):
    for label in (None, language_id.UNDETERMINED):
        same = docs.withColumn("lang", F.lit(label).cast("string"))
        assert corpus_pipeline.keep_known_languages(spark, same, small_dir).count() == docs.count() - 4


def test_copies_are_dropped_by_row_not_by_id(spark, small_dir, texts):
    rows = [(None, texts[10]), (None, texts[11]), (7, texts[12]), (7, texts[13]), (7, texts[13]), (8, texts[13]), (None, texts[14])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, small_dir).collect())
        assert kept == Counter(set(rows) - {(8, texts[13])})
