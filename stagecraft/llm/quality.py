"""Document quality from a chain model over its lines.

A linear-chain conditional random field labels every line good or bad. A line is seen by measures
of its own and of the lines next to it, and the chain makes neighbouring lines agree. The chance
that a line is good, from the forward-backward recursion, is averaged over the document with each
line weighted by its length.

Only documents carry labels, so in training every line has its document's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import words

# Classes of bytes that lines are measured by.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "mark": b"!?",
    "stop": b".,;:",
    "symbol": b"#$%&*+<=>@[]^_`{}~\\/",
    "bar": b"|",
}
_IS = np.zeros((len(_CLASSES), 256), dtype=bool)
for _i, _bytes in enumerate(_CLASSES.values()):
    _IS[_i, list(_bytes)] = True


@dataclass(frozen=True)
class Model:
    """Weights of a line's measures towards "good", and how well each pair of labels goes together."""

    weights: np.ndarray
    moves: np.ndarray  # [label before, label after]


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each line, and the lines' lengths in bytes."""
    joined = text + b"\n" + b" " * 8
    data = np.frombuffer(joined, dtype=np.uint8)[: len(text) + 1]
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))

    def per_line(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks)))
        return (total[ends] - total[starts]).astype(float)

    upper, lower, digit, mark, stop, symbol, bar = (per_line(is_[data]) for is_ in _IS)
    at, length = words.spans(joined)
    hashes = words.span_hashes(joined, at, length)
    line = np.searchsorted(ends, at)
    n = np.bincount(line, minlength=len(ends)).astype(float)
    same = np.zeros(len(at))
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    repeats = np.bincount(line, same, minlength=len(ends))
    short = np.bincount(line, length <= 3, minlength=len(ends))
    some = np.maximum(n, 1)
    own = np.stack(
        [
            upper / np.maximum(upper + lower, 1),
            np.minimum(mark / some, 2),
            np.minimum(stop / some, 2),
            np.minimum(symbol / some, 3),
            np.minimum(bar / some, 2),
            np.minimum(digit / some, 2),
            repeats / some,
            short / some,
            np.log1p(n) / 5,
            np.minimum((ends - starts) / some / 10, 3),
            (n == 0).astype(float),
        ],
        axis=1,
    )
    none = np.zeros((1, own.shape[1]))
    near = [np.concatenate((none, own[:-1])), np.concatenate((own[1:], none))]
    return np.concatenate([own, *near, np.ones((len(own), 1))], axis=1), (ends - starts).astype(float)


def _passed(odds: float, moves: list[list[float]]) -> float:
    """The log-odds that a label with ``odds`` gives its neighbour through ``moves``."""
    (a, b), (c, d) = moves
    high = max(odds, 0.0)
    good, bad = math.exp(odds - high), math.exp(-high)
    return math.log((good * d + bad * b) / (good * c + bad * a))


def marginals(own: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The chance that each line is good, given the log-odds of the lines alone."""
    ahead, back = np.exp(moves).tolist(), np.exp(moves.T).tolist()
    s, n = own.tolist(), len(own)
    before, after = [0.0] * n, [0.0] * n
    for t in range(1, n):
        before[t] = _passed(s[t - 1] + before[t - 1], ahead)
        after[n - 1 - t] = _passed(s[n - t] + after[n - t], back)
    return 1.0 / (1.0 + np.exp(-np.clip(own + before + after, -35, 35)))


def quality(text: bytes, model: Model) -> float:
    """The share of the text, by length, that is good; an empty text is judged as one empty line."""
    measures, length = line_features(text)
    weight = length + 1
    return float((marginals(measures @ model.weights, model.moves) * weight).sum() / weight.sum())


def _gradient(lines: np.ndarray, real: np.ndarray, labels: np.ndarray, w: np.ndarray, moves: np.ndarray):
    """Gradient of the labels' log-likelihood for documents padded to equal length."""
    docs, steps, _ = lines.shape
    own = np.zeros((docs, steps, 2))
    own[:, :, 1] = lines @ w
    ahead, after = np.zeros((docs, steps, 2)), np.zeros((docs, steps, 2))
    ahead[:, 0] = own[:, 0]
    for t in range(1, steps):
        step = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1]) + own[:, t]
        ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
    for t in range(steps - 2, -1, -1):
        x = own[:, t + 1] + after[:, t + 1]
        step = np.logaddexp(x[:, 0, None] + moves[:, 0], x[:, 1, None] + moves[:, 1])
        after[:, t] = np.where(real[:, t + 1, None], step, 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    good = np.exp(ahead[:, :, 1] + after[:, :, 1] - total[:, None])
    dw = ((labels[:, None] - good) * real)[:, :, None] * lines
    x = ahead[:, :-1, :, None] + moves + (own + after)[:, 1:, None, :] - total[:, None, None, None]
    expected = (np.exp(np.minimum(x, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
    pairs = (real.sum(axis=1) - 1).astype(float)
    seen = np.diag([(pairs * (1 - labels)).sum(), (pairs * labels).sum()])
    return dw.sum(axis=(0, 1)), seen - expected


def batched(rows: list[tuple[np.ndarray, int]], most: int = 64, most_lines: int = 1 << 14) -> Iterator[list[tuple[np.ndarray, int]]]:
    """The documents by length, in batches that stay small when each is padded to its longest."""
    batch = []
    for row in sorted(rows, key=lambda r: len(r[0])):
        if batch and (len(batch) == most or (len(batch) + 1) * len(row[0]) > most_lines):
            yield batch
            batch = []
        batch.append(row)
    if batch:
        yield batch


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = 12, rate: float = 0.05, l2: float = 1e-3) -> Model:
    """Fit by Adam on ``(line measures, label)`` documents, in batches of like length."""
    width = rows[0][0].shape[1]
    x = np.zeros(width + 4)
    m, v, step = np.zeros_like(x), np.zeros_like(x), 0
    packed = []
    for batch in batched(rows):
        steps = len(batch[-1][0])
        lines, real = np.zeros((len(batch), steps, width)), np.zeros((len(batch), steps), dtype=bool)
        for i, (f, _) in enumerate(batch):
            lines[i, : len(f)], real[i, : len(f)] = f, True
        packed.append((lines, real, np.array([y for _, y in batch], dtype=float)))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(packed)):
            lines, real, labels = packed[i]
            dw, dm = _gradient(lines, real, labels, x[:width], x[width:].reshape(2, 2))
            g = np.concatenate((dw, dm.ravel())) / real.sum() - l2 * x
            step += 1
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            x = x + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(x[:width], x[width:].reshape(2, 2))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> Model:
    """Fit on ``labelled``, which must be a bounded sample: one task learns from all of it.

    Rows with a null label are left out. Without any row the model scores every text one half. The
    order of the rows does not matter.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            texts, labels = words.as_bytes(batch.column("text")), batch.column("label").to_pylist()
            rows += [(line_features(t or b"")[0], y) for t, y in zip(texts, labels)]
        model = fit(rows)
        yield pa.record_batch({"weights": pa.array([model.weights.tolist()]), "moves": pa.array([model.moves.ravel().tolist()])})

    sample = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna(subset=["label"])
    got = sample.repartition(1).sortWithinPartitions("text", "label").mapInArrow(work, "weights array<double>, moves array<double>").first()
    if got is None:
        return Model(np.zeros(line_features(b"")[0].shape[1]), np.zeros((2, 2)))
    return Model(np.array(got["weights"]), np.array(got["moves"]).reshape(2, 2))


def scored(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, from 0 to 1; null and empty texts count as one empty line."""
    return words.with_text_value(docs, text_col, score_col, lambda text: quality(text, model))
