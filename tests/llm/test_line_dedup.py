"""Repeated lines against edit distances of all pairs in plain Python, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import line_dedup

SCHEMA = "doc_id long, text string, line string, edits int"


def distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def edited(rng, text, n):
    out = list(text)
    for _ in range(n):
        i, kind = rng.randrange(len(out)), rng.randrange(3)
        out[i : i + (kind > 0)] = [rng.choice("abé")] if kind < 2 else []
    return "".join(out)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance(spark, edits):
    rng, rows = random.Random(edits), []
    while len(rows) < 1500:
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(edits + 3, 14)))
        b = edited(rng, a, rng.randrange(edits + 2))
        if abs(len(a) - len(b)) <= edits < len(b):
            rows.append((a, b, min(distance(a, b), edits + 1)))
    df = spark.createDataFrame(rows, "a string, b string, want int")
    got = F.least(line_dedup.edit_distance(F.col("a"), F.col("b"), edits), F.lit(edits + 1))
    assert df.where(got != F.col("want")).count() == 0
    assert df.where(~line_dedup.may_be_near(F.col("a"), F.col("b"), edits) & (F.col("want") <= edits)).count() == 0
    flips = F.bit_count(line_dedup.letter_counts(F.col("a")).bitwiseXOR(line_dedup.letter_counts(F.col("b"))))
    assert df.where((flips > 2 * edits) & (F.col("want") <= edits)).count() == 0
    rest = df.withColumn("rest", line_dedup.between_equal_ends(F.col("a"), F.col("b"), edits))
    got = F.least(line_dedup.edit_distance(F.col("rest.a"), F.col("rest.b"), edits), F.lit(edits + 1))
    assert rest.where(got != F.col("want")).count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_lines_share_one_of_few_keys(spark, edits):
    rng, rows = random.Random(edits), []
    while len(rows) < 3000:
        a = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(2 * edits + 1, 150)))
        b = edited(rng, a, edits)
        if len(b) > 2 * edits:
            rows.append((a, b))
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = (line_dedup.segment_keys(F.col(c), edits) for c in "ab")
    assert df.where(~F.arrays_overlap(a, b)).count() == 0
    # The index takes most of the disk space, and grows with the keys of a line.
    assert df.where(F.length("a") > 30).agg(F.avg(F.size(a))).first()[0] < 3 * (edits + 1)


def test_lines_of_other_lengths_are_not_near(spark):
    line = "made-up line number one, which goes on for quite a while, and then it ends "
    df = spark.createDataFrame([(1, line), (2, line + "abc"), (3, line + "ab")], "doc_id long, text string")
    found = line_dedup.repeated_lines(df).select("doc_id", "first_doc_id", "edits").collect()
    assert sorted(map(tuple, found)) == [(3, 1, 2)]


def made(seed, edits):
    rng, pool, rows = random.Random(seed), [], []
    for d in range(60):
        text = []
        for _ in range(rng.randrange(6)):
            if pool and rng.random() < 0.6:
                line = edited(rng, rng.choice(pool), rng.randrange(edits + 2))
            else:
                line = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(2, 40)))
            pool.append(line)
            text.append(line)
        rows.append((d, "\n".join(text)))
    return rows + [(100, None), (101, ""), (102, rows[7][1]), (103, "x" * 5000), (104, "x" * 5001), (105, "\n\n")]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_all_pairs(spark, edits):
    rows = made(edits, edits)
    lines = [(d, n, line) for d, t in rows for n, line in enumerate((t or "").split("\n")) if len(line) >= 10]
    want = {}
    for i, (d, n, line) in enumerate(lines):
        for e, m, other in lines[:i]:
            if abs(len(line) - len(other)) <= edits and (line == other or (len(line) < 99 and distance(line, other) <= edits) or line[:99] == "x" * 99):
                want[d, n] = (e, m)
                break
    df = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    got = line_dedup.repeated_lines(df, edits=edits, least_chars=10).collect()
    assert len(want) > 40
    # A line is matched with others' first places, so a later copy of its own text doesn't hide them.
    assert {(r.doc_id, r.line_no) for r in got} == set(want) and len(got) == len(want)

    left = line_dedup.without_repeats(df, edits=edits, least_chars=10)
    assert left.columns == df.columns
    texts = {}
    for d, t in rows:
        kept = None if t is None else "\n".join(line for n, line in enumerate(t.split("\n")) if (d, n) not in want)
        if kept == t or kept.strip():
            texts[d] = kept
    assert {r.doc_id: r.text for r in left.collect()} == texts


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "a line that is long enough to count"
    rows = [(None, line, "", 0), (3, line + "\nb", "", 0), (3, line + "\nb", "", 0), (3, line + "!\nc", "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.text) for r in line_dedup.without_repeats(df).collect()) == [(0, line), (3, "b"), (3, "b"), (3, "c")]
    assert line_dedup.without_repeats(df.limit(0)).count() == 0
    clashing = df.select("doc_id", "text", *(F.lit(7).alias(c) for c in ("cut", "rest", "doc_key", "id", "at")))
    left = line_dedup.without_repeats(clashing)
    assert left.columns == clashing.columns and {tuple(r)[2:] for r in left.collect()} == {(7,) * 5}
