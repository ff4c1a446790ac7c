"""The chain model over lines against sums over all labellings, on made-up numbers and texts."""

import itertools
import math
import random
import zlib

import numpy as np
import pytest

from stagecraft.llm import jobs, quality


def labelling_scores(own, moves):
    """The score of each way to label the lines."""
    return {
        labels: sum(o for o, y in zip(own, labels) if y) + sum(moves[a][b] for a, b in zip(labels, labels[1:]))
        for labels in itertools.product((0, 1), repeat=len(own))
    }


@pytest.mark.parametrize("n", [1, 2, 7])
def test_marginals_equal_sums_over_labellings(n):
    rng = np.random.default_rng(n)
    own, moves = rng.normal(size=n) * 3, rng.normal(size=(2, 2))
    weights = {labels: math.exp(s) for labels, s in labelling_scores(own, moves).items()}
    want = [sum(w for labels, w in weights.items() if labels[t]) / sum(weights.values()) for t in range(n)]
    assert quality.marginals(own, moves) == pytest.approx(want)


def test_gradient_equals_differences_of_the_likelihood():
    rng = np.random.default_rng(5)
    docs, labels = [rng.normal(size=(n, 3)) for n in (1, 3, 5)], np.array([1.0, 0.0, 1.0])

    def likelihood(x):
        total = 0.0
        for lines, label in zip(docs, labels):
            scores = labelling_scores(lines @ x[:3], x[3:].reshape(2, 2))
            total += scores[(int(label),) * len(lines)] - math.log(sum(map(math.exp, scores.values())))
        return total

    lines, real = np.zeros((3, 5, 3)), np.zeros((3, 5), dtype=bool)
    for i, d in enumerate(docs):
        lines[i, : len(d)], real[i, : len(d)] = d, True
    x = rng.normal(size=7)
    dw, dm = quality._gradient(lines, real, labels, x[:3], x[3:].reshape(2, 2))
    want = [(likelihood(x + e) - likelihood(x - e)) / 2e-5 for e in np.eye(7) * 1e-5]
    assert np.concatenate((dw, dm.ravel())) == pytest.approx(want, abs=1e-5)


def test_a_long_text_does_not_pad_the_short_ones():
    rows = [(np.zeros((n, 1)), 0) for n in [3, 20_000, *[2] * 100, 9_000, 9_000]]
    batches = list(quality.batched(rows))
    assert sorted(len(f) for b in batches for f, _ in b) == sorted(len(f) for f, _ in rows)
    assert all(len(b) == 1 or len(b) * len(b[-1][0]) <= 1 << 14 for b in batches)


def made_up(n, seed):
    """Label 1 for sentences, 0 for lines of made-up menu entries."""
    rng = random.Random(seed)
    good = lambda: " ".join(rng.choice("the river stone green walks sees house".split()) for _ in range(12)).capitalize() + "."
    bad = lambda: " | ".join(rng.choice(["HOME", "LOG IN", "TOP 10", "BUY!!"]) for _ in range(5))
    return [("\n".join((good if i % 2 else bad)() for _ in range(rng.randrange(1, 9))), i % 2) for i in range(n)]


def test_held_back_texts_are_told_apart_whatever_the_order_of_rows(spark):
    rows = made_up(200, 1) + [(None, 0), ("", 0), ("no label", None)]
    model, again = (quality.train(spark.createDataFrame(r, "text string, label int").repartition(p)) for r, p in ((rows, 3), (rows[::-1], 2)))
    assert model.weights.tolist() == again.weights.tolist() and model.moves.tolist() == again.moves.tolist()

    held = made_up(60, 2) + [(None, None), ("", None), ("\n" * 50_000, None)]
    docs = spark.createDataFrame([(t, y, "mine") for t, y in held], "text string, label int, line string")
    got = quality.scored(docs, model).collect()
    assert len(got) == len(held) and all(0 <= r.score <= 1 and r.line == "mine" for r in got)
    assert min(r.score for r in got if r.label == 1) > max(r.score for r in got if r.label == 0)
    assert len({r.score for r in got if r.text in (None, "")}) == 1


def test_without_rows(spark):
    model = quality.train(spark.createDataFrame([], "text string, label int"))
    assert quality.scored(spark.createDataFrame([("a b",)], "text string"), model).first().score == pytest.approx(0.5)
    assert quality.scored(spark.createDataFrame([], "text string"), model).count() == 0


def test_held_out_documents_are_never_learned_from(spark, scratch_dir):
    held_out = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, i % 2 if i % 5 else None) for i in range(0, 220, 2)] + [(4, 1), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = jobs.training_documents(spark, scratch_dir, "quality").collect()
    want = {f"text {i}": int(i == 4) for i in range(0, 200, 2) if not held_out(i) and (i % 5 or i == 4)}
    assert len(got) == len(want) and {r.text: r.label for r in got} == want
    marked = spark.range(200).select("id", jobs.held_out(jobs.F.col("id")).alias("out")).collect()
    assert all(r.out == held_out(r.id) for r in marked)
