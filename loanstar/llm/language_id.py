"""Language identification by a small convolutional network over bytes, trained with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import uniform, with_text

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
EMBEDDING = 8
#: Windows that go through the network at once; keeps the work arrays within a core's cache.
BLOCK = 32
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Byte embedding, filters of several widths with max pooling over the window, softmax."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        count = len(WIDTHS) * FILTERS
        filters = draw.normal(0, 0.2, (max(WIDTHS), EMBEDDING, count))
        return cls(
            languages,
            draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            (filters * filter_shape()).astype(np.float32),
            np.zeros(count, dtype=np.float32),
            draw.normal(0, 0.1, (count + 1, len(languages))).astype(np.float32),
        )

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """What each filter answers at each place of each window: window, place, filter."""
        widest = max(WIDTHS)
        embedded = self.embedding.view(f"V{4 * EMBEDDING}").ravel().take(windows).view(np.float32)
        seen = np.lib.stride_tricks.sliding_window_view(embedded, widest * EMBEDDING, axis=1)[:, ::EMBEDDING]
        flat = np.ascontiguousarray(seen).reshape(-1, widest * EMBEDDING)
        return (flat @ self.filters.reshape(widest * EMBEDDING, -1)).reshape(len(windows), -1, self.filters.shape[2])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        peaks = self.responses(windows)
        while (places := peaks.shape[1]) > 1:  # halving keeps the comparisons in long rows of memory
            peaks = np.maximum(peaks[:, : -(-places // 2)], peaks[:, places // 2 :])
        return self.classify(peaks[:, 0])[0]

    def classify(self, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate([np.maximum(peaks + self.bias, 0), np.ones((len(peaks), 1), dtype=np.float32)], axis=1)
        scores = features @ self.output
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), features

    def gradients(self, windows: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
        responses = self.responses(windows)
        spans = np.lib.stride_tricks.sliding_window_view(windows, max(WIDTHS), axis=1)
        predicted, features = self.classify(responses.max(axis=1))
        error = predicted
        error[np.arange(len(answers)), answers] -= 1
        error /= len(answers)
        back = (error @ self.output[:-1].T) * (features[:, :-1] > 0)
        at = responses.argmax(axis=1)
        seen = spans[np.arange(len(windows))[:, None], at]  # window, filter, byte
        to_filters = np.einsum("nf,nfwe->wef", back, self.embedding[seen]) * filter_shape()
        to_embedding = np.zeros_like(self.embedding)
        np.add.at(to_embedding, seen, np.einsum("nf,wef->nfwe", back, self.filters))
        return [to_embedding, to_filters, back.sum(axis=0), features.T @ error]


def filter_shape() -> np.ndarray:
    """1 where a filter of its width has a weight, 0 beyond."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.arange(max(WIDTHS))[:, None, None] < widths).astype(np.float32)


def to_windows(text: bytes, size: int = WINDOW) -> np.ndarray:
    """The text's bytes in rows of fixed length, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // size))
    return np.frombuffer(text.ljust(rows * size, b"\0"), dtype=np.uint8).reshape(rows, size)


def train(texts: list[str], answers: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled snippets with Adam. Some snippets are shortened, so that short texts are known too."""
    languages = sorted(set(answers))
    draw = np.random.default_rng(seed)
    lengths = np.where(draw.random(len(texts)) < 0.3, draw.integers(16, WINDOW, len(texts)), WINDOW)
    windows = np.concatenate([to_windows(t.encode()[:n])[:1] for t, n in zip(texts, lengths)])
    labels = np.searchsorted(languages, answers)
    network = ByteNetwork.fresh(languages, seed)
    weights = [network.embedding, network.filters, network.bias, network.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for rows in np.split(order, range(batch, len(order), batch)):
            step += 1
            for w, g, m, s in zip(weights, network.gradients(windows[rows], labels[rows]), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def has_letter(docs: DataFrame, text_col: str = "text") -> Column:
    """Whether the text has a letter of any script; without one it has no language."""
    return with_text(docs, text_col).rlike(r"\p{L}")


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_language: int = 1000, snippets: int = 2) -> ByteNetwork | None:
    """Fit to about ``per_language`` documents of each label, ``snippets`` windows from each.

    The documents are chosen by a hash of their id, or of their text if they have none. Rows without label or letters teach nothing;
    None if there are no others.
    """
    known = docs.select(docs[id_col].alias("id"), with_text(docs, text_col).alias("text"), docs[label_col].cast("string").alias("label"))
    known = known.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known.withColumn("drawn_by", F.coalesce(F.col("id").cast("long"), F.xxhash64("text")))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, per_language / n)])[F.col("label")]
    chosen = known.where(uniform(F.col("drawn_by"), F.lit(1)) < share)
    start = F.floor(uniform(F.col("drawn_by"), F.col("n")) * F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    cut = chosen.withColumn("n", F.explode(F.sequence(F.lit(2), F.lit(snippets + 1)))).select("id", "n", "label", F.col("text").substr(start, F.lit(WINDOW)).alias("text"))
    rows = sorted(cut.collect(), key=lambda row: (str(row["id"]), row["n"], row["text"]))
    return train([row["text"] for row in rows], [row["label"] for row in rows])


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, replacing input columns of those names.

    The whole text is read in windows of ``WINDOW`` bytes; the language with the highest mean
    probability wins and that mean is the score. Texts that are null or have no letter get
    ``und`` and score 0, as do all texts if there is no network.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            windows = [to_windows(t.encode()) for t in texts]
            starts = np.cumsum([0, *map(len, windows)])
            flat = np.concatenate(windows) if windows else np.zeros((0, WINDOW), dtype=np.uint8)
            found = np.concatenate([np.zeros((0, len(network.languages))), *(network.probabilities(flat[i : i + BLOCK]) for i in range(0, len(flat), BLOCK))])
            means = np.add.reduceat(found, starts[:-1]) / np.diff(starts)[:, None] if len(texts) else found
            best = means.argmax(axis=1)
            yield pd.DataFrame({"lang_pred": np.array(network.languages, dtype=object)[best], "score": np.clip(means.max(axis=1, initial=0), 0, 1)})

    rows = docs.drop("lang_pred", "score")
    if network is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    guess = F.pandas_udf(predict, "struct<lang_pred string, score double>")(with_text(rows, text_col))
    return (
        rows.withColumns({"_guess": guess, "_letter": has_letter(rows, text_col)})
        .withColumns({"lang_pred": F.when(F.col("_letter"), F.col("_guess.lang_pred")).otherwise(UNDETERMINED), "score": F.when(F.col("_letter"), F.col("_guess.score")).otherwise(0.0)})
        .drop("_guess", "_letter")
    )
