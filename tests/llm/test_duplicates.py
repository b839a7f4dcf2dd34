"""Exact and near duplicates, repeated passages and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from loanstar.llm import exact_dedup, sentence_spans, simhash, suffix_dedup
from loanstar.session import work_dir


def normalised(text):
    return (text or "").encode().translate(None, b" \t\n\x0b\x0c\r")


def test_exact_groups_match_brute_force(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[normalised(text)].append((-len(text or ""), i))
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        body = normalised(texts[row["doc_id"]])
        keep = min(groups[body])[1]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(groups[body]), keep == row["doc_id"])
        assert row["text_sha256"] == hashlib.sha256(body).hexdigest()


def test_one_of_repeated_rows_is_kept(docs):
    assert exact_dedup.exact_duplicates(docs.union(docs)).where("kept").count() == exact_dedup.exact_duplicates(docs).where("kept").count()


def plain_simhash(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_brute_force(docs, texts):
    prints = {i: plain_simhash(t, 4) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            root[i] = min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs, shingle_words=4).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in texts}


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    chain = [0]
    for step in range(60):  # each differs from the one before in four bits, and from most others in more
        chain.append(chain[-1] ^ (0b1111 << (4 * (step % 15))))
    prints = spark.createDataFrame([(p,) for p in sorted(set(chain))], "fingerprint long")
    links = {(r["a"], r["b"]) for r in simhash.near_links(prints, 4).collect()}
    reached, ahead = {0}, [0]
    while ahead:
        node = ahead.pop()
        for a, b in links:
            for one, other in ((a, b), (b, a)):
                if one == node and other not in reached:
                    reached.add(other)
                    ahead.append(other)
    assert reached == set(chain)


def test_shared_passage_stays_in_its_first_document_only(docs, texts):
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeated_spans(docs).collect()}
    passage = texts[50].split(". ", 1)[1].rsplit(". ", 1)[0]
    assert got[50]["text"] == texts[50] and all(passage not in got[i]["text"] and got[i]["text"] for i in (51, 52, 53))
    assert got[60]["text"].strip() == "" and got[1]["text"] is None and got[15]["text"] == texts[15]


def test_shared_passages_without_blanks_count(spark):
    passage = "春天来了，山上的花都开了。孩子们在河边放风筝，老人坐在树下喝茶。"  # made up for this test
    docs = spark.createDataFrame([(1, f"今天是星期一。{passage}"), (2, f"他昨天回家了。{passage}我们走吧。")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == {1: f"今天是星期一。{passage}", 2: "他昨天回家了。我们走吧。"}


def test_suffix_array_matches_sorting():
    draw = np.random.default_rng(1)
    for size in [1, 2, 3, *range(5, 60)] * 5:
        text = draw.integers(1, draw.integers(2, 5), size)
        plain = text.tolist()
        assert suffix_dedup.sort_suffixes(text) == sorted(range(size), key=lambda i: plain[i:])


@pytest.mark.parametrize("tile", [128, 2])
def test_repeated_strings_match_brute_force(docs, texts, tile, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "TILE", tile)
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in bodies.values() for k in range(len(b) - 199))
    for row in suffix_dedup.remove_repeated_strings(docs).collect():
        body = bodies[row["doc_id"]]
        inside = np.zeros(len(body), dtype=bool)
        for k in range(len(body) - 199):
            if seen[body[k : k + 200]] > 1:
                inside[k : k + 200] = True
        kept = bytes(b for b, cut in zip(body, inside) if not cut)
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == (len(body), int(inside.sum()), kept)


def test_repeated_strings_of_rows_without_an_id_of_their_own(spark, texts):
    shared = texts[10][:300]
    bodies = [texts[11] + "1" + shared, shared + "2" + texts[12], texts[13] + "3" + shared + "4" + texts[14], texts[15], texts[16], texts[16]]
    for ids in ([None] * 6, [1] * 6, [None, 1, 1, None, 1, 1]):
        frame = spark.createDataFrame(list(zip(ids, bodies)), "doc_id long, text string")
        got = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in suffix_dedup.remove_repeated_strings(frame).collect())
        left = [texts[11] + "1", "2" + texts[12], texts[13] + "34" + texts[14], texts[15], "", ""]
        assert got == sorted((i or 0, t) for i, t in zip(ids, left))


def test_empty_tables(no_docs):
    for find in (exact_dedup.exact_duplicates, simhash.near_duplicates, sentence_spans.remove_repeated_spans, suffix_dedup.remove_repeated_strings):
        assert find(no_docs).count() == 0


def test_stored_passages_are_compressed(spark, docs):
    folder = work_dir(spark).removeprefix("file:")
    known = set(os.listdir(folder))
    suffix_dedup.remove_repeated_strings(docs)
    passages = [n for n in set(os.listdir(folder)) - known if "passages" in n]
    assert len(passages) == 2 and all(any(".zstd." in f for f in os.listdir(f"{folder}/{n}")) for n in passages)
