"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-grams.

The model is a logistic regression trained with FTRL-proximal: every weight has a learning rate of
its own, which falls as its feature is seen, and the L1 term keeps weights of rare or neutral
features at exactly zero. What is left is a short list of features, small enough to send to all
executors whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import words

STEMS = (4, 6)


@dataclass(frozen=True)
class Model:
    """The features with a weight, sorted, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def features(text: bytes, bits: int) -> np.ndarray:
    """The distinct features of a text: words, word pairs, pairs that skip a word, and word stems.

    A stem is a word's first few bytes, so that a word's inflected forms share a feature.
    """
    tokens, _ = words.word_hashes([text])
    stems = [words.stem_hashes(text, n) for n in STEMS]
    skips = words.mixed(tokens[:-2] * np.uint64(5) + tokens[2:]) if len(tokens) > 2 else tokens[:0]
    found = np.concatenate([tokens, words.ngram_hashes(tokens, 2), skips, *stems])
    found = np.sort(found >> np.uint64(64 - bits)).astype(np.int64)
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def fit(
    rows: list[tuple[np.ndarray, int]],
    bits: int,
    epochs: int = 4,
    alpha: float = 0.2,
    beta: float = 1.0,
    l1: float = 2.0,
    l2: float = 1.0,
) -> Model:
    """FTRL-proximal over ``(features, label)`` rows; each text's features share a unit length."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    bias_z = bias_n = 0.0
    order = np.random.default_rng(1)

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            w = weight(z[at], n[at])
            bias = -bias_z / ((beta + np.sqrt(bias_n)) / alpha)
            p = 1.0 / (1.0 + np.exp(-np.clip(w.sum() + bias, -35, 35)))
            g = p - label
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - rate * w
            n[at] += g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
    w = weight(z, n)
    kept = np.flatnonzero(w)
    return Model(kept, w[kept], float(-bias_z / ((beta + np.sqrt(bias_n)) / alpha)), bits)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label", bits: int = 20) -> Model:
    """Fit on ``labelled``, which must be a bounded sample: one task learns from all of it.

    Rows with a null label are left out. Without any row the model scores every text one half. The
    order of the rows does not matter.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            texts, labels = words.as_bytes(batch.column("text")), batch.column("label").to_pylist()
            rows += [(features(t or b"", bits), y) for t, y in zip(texts, labels)]
        model = fit(rows, bits)
        yield pa.record_batch(
            {
                "features": pa.array([model.features.astype("<i8").tobytes()]),
                "weights": pa.array([model.weights.astype("<f8").tobytes()]),
                "bias": pa.array([model.bias]),
            }
        )

    sample = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna(subset=["label"])
    got = sample.repartition(1).sortWithinPartitions("text", "label").mapInArrow(work, "features binary, weights binary, bias double").first()
    if got is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0, bits)
    return Model(np.frombuffer(got["features"], "<i8"), np.frombuffer(got["weights"], "<f8"), got["bias"], bits)


def scored(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null and empty texts get the bias's."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: bytes) -> float:
        m = sent.value
        found = features(text, m.bits)
        at = np.searchsorted(m.features, found)
        hit = at < len(m.features)
        at, found = at[hit], found[hit]
        total = m.weights[at[m.features[at] == found]].sum() + m.bias
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))

    return words.with_text_value(docs, text_col, score_col, score)
