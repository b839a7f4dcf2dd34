"""Small document tables with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string, score string"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghinorstu", k=draw.randint(2, 8))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, tiny, very long, exact and near copies, and a passage that several share."""
    draw = random.Random(5)
    plain = {i: " ".join(sentence(draw, 12) for _ in range(8)) for i in range(10, 40)}
    passage = " ".join(sentence(draw, 14) for _ in range(5))
    shared = {i: f"{sentence(draw, 15)} {passage} {sentence(draw, 15)}" for i in range(50, 54)}
    copies = {60: plain[10], 61: plain[10].replace(" ", "\n"), 62: plain[11] + "  ", 63: plain[12].replace(".", " x.", 1)}
    long = {70: " ".join(sentence(draw, 10) for _ in range(3000)), 71: "a" * 70_000, 72: "é€😀 " * 300}
    return {1: None, 2: "", 3: " \n", 4: "!", 5: "a b"} | plain | shared | copies | long


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i == 20 else "hot" if i % 3 else f"s{i % 4}", 0, "k", "s", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
