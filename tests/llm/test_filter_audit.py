"""The filter audit against every order applied to every document. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from loanstar.llm import filter_audit

LAST = float("inf")


def some_documents():
    draw = random.Random(4)
    texts = [None, "", " \n", "#", "A b", "a " * 199, "a b " * 100, "é" * 3, "EEE" + "e" * 97, "EEEE" + "e" * 96]
    for _ in range(60):
        words = [str(draw.randrange(draw.choice([60, 4000]))) for _ in range(draw.choice([150, 199, 200, 201, 300]))]
        texts.append(draw.choice(["", "A" * 40, "$ "]) + " ".join(words))
    texts += draw.choices(texts, k=40)
    rows = [(i, t, draw.choice(["xx", "yy", None])) for i, t in enumerate(texts)]
    return rows + [(None, texts[20], "xx"), (None, "only here", "xx"), (None, "only here", "yy"), (3, "#", "yy"), (3, "#", "yy")]


def plain_audit(rows, labels):
    def fails(i, text):
        words = text.split()
        found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)}
        found |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": any((j if j is not None else LAST) < (i if i is not None else LAST) for j, t, _ in rows if (t or "") == text)}
        return {name for name, failed in found.items() if failed}

    good, toxic = ({i for i, *marks in labels if marks[n]} for n in (0, 1))
    failed = [(p or "", fails(i, t or ""), i in good, i in toxic) for i, t, p in rows]
    result = {}
    for part in {p for p, *_ in failed}:
        members = [f[1:] for f in failed if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                shapley[name] += len(out)
                redundant = sum(name in m[0] for m in members) - len(out)
                unique = sum(m[0] == {name} for m in members)
                result[part, "".join(order), step] = [len(left), len(out), redundant, unique, sum(m[1] for m in out), sum(m[2] for m in out)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return result


@pytest.mark.parametrize("entries", [1, 1 << 20])
def test_all_orders_match_a_plain_audit(spark, monkeypatch, entries):
    monkeypatch.setattr(filter_audit, "SHARD_ENTRIES", entries)
    rows = some_documents()
    marks = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 100, 2)] + [(0, 0, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, part string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == plain_audit(rows, [m for m in marks if m[0] is not None])


def test_shards_hold_the_matrix(spark):
    texts = spark.createDataFrame([(1, "b a b"), (2, ""), (3, "a")], "id long, text string").selectExpr("struct(id) doc", "text").coalesce(1)
    words = {bytes(r["word"]): r["code"] for r in filter_audit.word_dictionary(texts, 0).collect()}
    (shard,) = filter_audit.term_shards(texts, 0).collect()
    assert [d["id"] for d in shard["docs"]] == [1, 2, 3] and shard["starts"] == [0, 2, 2, 3]
    assert (shard["codes"], shard["counts"]) == ([words[b"b"], words[b"a"], words[b"a"]], [2, 1, 1])


def test_a_seed_with_colliding_codes_is_passed_over(spark, monkeypatch):
    texts = spark.createDataFrame([("a b",)], "text string")
    dictionary = filter_audit.word_dictionary
    monkeypatch.setattr(filter_audit, "word_dictionary", lambda t, seed: dictionary(t, seed).selectExpr("word", f"if({seed} < 2, 0, code) code"))
    assert filter_audit.dictionary_seed(texts) == 2


def test_no_documents(spark, no_docs):
    assert filter_audit.audit_filters(no_docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
