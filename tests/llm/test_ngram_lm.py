"""Backoff scores against counts in plain Python, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from stagecraft.llm import words
from stagecraft.llm.ngram_lm import candidates, scored

SCHEMA = "doc_id long, text string, piece string, n_words int"


def brute_force(rows, order, backoff):
    texts = [(t or "").lower().split() for _, t in rows]
    counts = Counter(tuple(t[i : i + n]) for t in texts for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(map(len, texts))

    def score(gram):
        others = counts[gram] - 1
        if len(gram) == 1:
            return math.log(max(others, 1) / max(total - 1, 1))
        return math.log(others / max(counts[gram[:-1]] - 1, 1)) if others else math.log(backoff) + score(gram[1:])

    return {i: (len(t), sum(score(tuple(t[max(0, k - order + 1) : k + 1])) for k in range(len(t)))) for (i, _), t in zip(rows, texts)}


@pytest.mark.parametrize("order,piece_bytes", [(3, 500), (3, 16 << 20), (1, 4000)])
def test_scores_equal_plain_counts(spark, scratch_dir, order, piece_bytes):
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choice("the a of Re x y".split()) + rng.choice(["", "", str(rng.randrange(9))]) for _ in range(rng.randrange(60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "one"), (203, "a " * 50_000), (204, rows[3][1]), (205, rows[3][1])]
    spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/docs")
    got = scored(spark.read.parquet(f"{scratch_dir}/docs"), order=order, piece_bytes=piece_bytes).collect()
    want = brute_force(rows, order, 0.4)
    assert len(got) == len(rows)
    for r in got:
        n, score = want[r.doc_id]
        assert r.n_words == n and r.log_score == pytest.approx(score, abs=1e-6)
        assert r.mean_log_score == (pytest.approx(score / n) if n else None)


def test_empty_table(spark):
    assert scored(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_ngrams_that_can_occur_twice_are_counted():
    hashes, at = words.word_hashes([b"a b c d", b"b c x", b"a"])
    place = np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at))
    ends, pairs = candidates(hashes, place, 2, np.array([2, 2, 2, 1, 2, 2, 1, 2]))
    assert ends.tolist() == [1, 2, 5] and pairs[1] == pairs[2] != pairs[0]
    assert len(candidates(hashes, place, 3, np.array([1, 1, 2, 1, 1, 2, 1, 1]))[0]) == 0
    assert candidates(hashes, place, 1, None)[0].tolist() == list(range(8))
