"""Language-model scores of documents under n-gram counts of the whole corpus.

The model is "stupid backoff": a word's score is the share of its history's occurrences that it
follows, and where the full n-gram is found nowhere else, a fixed fraction of the score with a
shorter history. Each occurrence is left out of the counts that score it, or every text would
explain itself.

Documents are dealt into pieces of a few megabytes, and n-grams into parts of the count table by their
hashes. Each piece sends every part its distinct n-grams with their counts, as one row, and the part
returns the corpus's counts. Joined to the piece's documents, these give each word's score.

The lengths are counted one after another, the shortest first. An n-gram occurs twice only if both
n-grams one word shorter in it do, so most of the long ones, which are found once, are never sent.

N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import words
from stagecraft.llm.tables import written

_ASKED = "piece long, part long, grams array<long>, counts array<int>"
_TOTALS = "length int, piece long, part long, n long, totals array<long>"


def candidates(hashes: np.ndarray, place: np.ndarray, n: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``n``-grams end that can occur twice, and their hashes.

    ``place`` is each word's place in its text, ``shorter`` how often the n-gram one word shorter that
    ends there occurs.
    """
    may = place >= n - 1
    if shorter is not None:
        may[1:] &= (shorter[1:] > 1) & (shorter[:-1] > 1)
    ends = np.flatnonzero(may)
    return ends, words.ngram_hashes(hashes, n)[ends - (n - 1)]


def _counted(hashes: np.ndarray, place: np.ndarray, answers: pa.Table, lengths: int) -> list[np.ndarray]:
    """For each length up to ``lengths``, how often the n-gram that ends at each word occurs in the corpus."""
    out: list[np.ndarray] = []
    answers = answers.sort_by([("length", "ascending"), ("part", "ascending")])
    length = answers.column("length").to_numpy()
    for n in range(1, lengths + 1):
        ends, grams = candidates(hashes, place, n, out[-1] if out else None)
        counts = np.ones(len(hashes), dtype=np.int64)
        if len(ends):
            first, stop = np.searchsorted(length, [n, n + 1])
            totals = np.concatenate([c.flatten().to_numpy() for c in answers.column("totals").slice(first, stop - first).chunks])
            counts[ends] = totals[np.unique(grams, return_inverse=True)[1]]
        out.append(counts)
    return out


def _words(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a piece's words, where its texts start, and each word's place in its text."""
    hashes, at = words.word_hashes([t or b"" for t in words.as_bytes(held.column("text"))])
    return hashes, at, np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at))


def corpus_counts(held: DataFrame, answers: DataFrame, n: int, parts: int) -> DataFrame:
    """How often each piece's ``n``-grams occur in the corpus, in the order of their hashes.

    ``answers`` has the same for all shorter ones.
    """
    starts = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)

    def ask(held: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, _, place = _words(held)
        shorter = _counted(hashes, place, answers, n - 1)
        grams, counts = np.unique(candidates(hashes, place, n, shorter[-1] if shorter else None)[1], return_counts=True)
        cuts = np.concatenate(([0], np.searchsorted(grams, starts), [len(grams)])).astype(np.int32)
        asked = {
            "piece": pa.repeat(held.column("piece")[0], parts),
            "part": pa.array(np.arange(parts)),
            "grams": pa.ListArray.from_arrays(pa.array(cuts), pa.array(grams.view(np.int64))),
            "counts": pa.ListArray.from_arrays(pa.array(cuts), pa.array(counts.astype(np.int32))),
        }
        return pa.table(asked).filter(pa.array(np.diff(cuts) > 0))

    def total(asked: pa.Table) -> pa.Table:
        grams, counts = (pa.concat_arrays(asked.column(c).chunks) for c in ("grams", "counts"))
        ends, counts = grams.offsets.to_numpy(), counts.flatten().to_numpy()
        which = np.unique(grams.flatten().to_numpy(), return_inverse=True)[1]
        totals = np.bincount(which, counts).astype(np.int64)[which]
        return pa.table(
            {
                "length": pa.repeat(pa.scalar(n, pa.int32()), len(grams)),
                "piece": asked.column("piece"),
                "part": asked.column("part"),
                "n": pa.array(np.add.reduceat(counts, ends[:-1], dtype=np.int64)),
                "totals": pa.ListArray.from_arrays(pa.array(ends), pa.array(totals)),
            }
        )

    asked = held.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(ask, _ASKED)
    return asked.groupBy("part").applyInArrow(total, _TOTALS)


def scored(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    backoff: float = 0.4,
    piece_bytes: int = words.PIECE_BYTES,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, log_score, mean_log_score``.

    ``log_score`` sums the words' natural log scores. A word found nowhere else counts as found
    once. A null or empty text, or one without words, has a score of zero and no mean. Ids may be
    null or repeated. Pieces, and parts of the count table, stand for about ``piece_bytes`` of text.
    """
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = columns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(max(size, 1) / piece_bytes)
    held = columns.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))

    answers = docs.sparkSession.createDataFrame([], _TOTALS)
    for n in range(1, order + 1):
        answers = answers.union(written(corpus_counts(held, answers, n, parts), "ngrams"))
    corpus = answers.where("length = 1").agg(F.sum("n")).first()[0] or 0

    def score(held: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, at, place = _words(held)
        others = [c - 1 for c in _counted(hashes, place, answers, order)]
        scores = np.log(np.maximum(others[0], 1) / max(corpus - 1, 1))
        for n in range(1, order):
            history = np.concatenate(([1], others[n - 1]))[:-1]
            shorter = scores + np.where(place >= n, math.log(backoff), 0)
            scores = np.where(others[n] > 0, np.log(np.maximum(others[n], 1) / np.maximum(history, 1)), shorter)
        text = np.repeat(np.arange(held.num_rows), np.diff(at))
        sums = np.bincount(text, scores, held.num_rows)
        return pa.table({"doc_id": held.column("doc_id"), "n_words": pa.array(np.diff(at)), "log_score": pa.array(sums, pa.float64())})

    scores = held.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.expr("log_score / nullif(n_words, 0)"))
