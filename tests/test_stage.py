"""Staged files whose names Spark's readers skip, on small made-up stages."""

import os

import pytest

from stagecraft.sources import stage


def put(root, name, text='{"id":1}\n'):
    path = os.path.join(root, "call", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


NAMES = ["dt=2026-10-01/_a.jsonl", "dt=2026-10-01/.a.jsonl", "_late/dt=2026-10-01/a.jsonl", "dt=2026-10-02/b c+d%20é.jsonl", "x.jsonl"]


def staged_lines(df):
    return sorted((r.path, r.line_no, r.line) for r in df.collect())


def test_files_of_any_name_are_read(spark, scratch_dir):
    for i, name in enumerate(NAMES):
        put(scratch_dir, name, f'{{"id":{i}}}\n\n{{"id":"é"}}')
    want = sorted((f"call/{name}", n, line) for i, name in enumerate(NAMES) for n, line in [(1, f'{{"id":{i}}}'), (2, ""), (3, '{"id":"é"}')])
    assert staged_lines(stage.read_stage_files(spark, scratch_dir, "call")) == want
    assert sorted((r.path, r.line) for r in stage.read_stage_lines(spark, scratch_dir, "call").collect()) == sorted((p, x) for p, _, x in want)


@pytest.mark.parametrize("name", NAMES[:3])
def test_a_stream_names_the_files_it_would_skip(spark, scratch_dir, name):
    put(scratch_dir, "dt=2026-10-01/b.jsonl")
    put(scratch_dir, name)
    with pytest.raises(ValueError, match=name):
        stage.stream_stage_lines(spark, scratch_dir, "call")


def test_line_numbers_of_files_read_in_many_blocks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stage, "HIDDEN_BLOCK", 40)
    names = ["a.jsonl", "_b.jsonl", "dt=2026-10-01/c.jsonl"]
    lines = [f'{{"id":{i},"text":"{"x" * (i * 7 % 90)}"}}' for i in range(300)]
    for name in names:
        put(scratch_dir, name, "\n".join(lines) + "\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        df = stage.read_stage_files(spark, scratch_dir, "call")
        assert df.rdd.getNumPartitions() > 1
        assert staged_lines(df) == sorted((f"call/{name}", i + 1, line) for name in names for i, line in enumerate(lines))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("line", ["[1]", "{", "", '{"id":1} {"id":2}', "7"])
def test_a_bad_line_fails_whatever_is_selected(spark, scratch_dir, line):
    put(scratch_dir, "a.jsonl", f'{{"id":1}}\n{line}\n{{"id":2}}\n')
    scan = stage.scan_stage(spark, scratch_dir, "call")
    for action in (scan.count, scan.select("path").collect, scan.collect):
        with pytest.raises(Exception, match="not a JSON object"):
            action()


def test_markers_and_uncommitted_files_do_not_stop_a_read(spark, scratch_dir):
    put(scratch_dir, "dt=2026-10-01/b.jsonl")
    put(scratch_dir, "_SUCCESS", "{}")
    put(scratch_dir, "dt=2026-10-01/_empty", "")
    put(scratch_dir, "_temporary/0/a.jsonl")
    put(scratch_dir, ".spark-staging-1/dt=2026-10-01/a.jsonl")
    assert [r.path for r in stage.read_stage_files(spark, scratch_dir, "call").collect()] == ["call/dt=2026-10-01/b.jsonl"]
    assert stage.stream_stage_lines(spark, scratch_dir, "call").isStreaming


def test_rows_of_one_row_group_are_spread_over_the_cores(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.range(40_000).selectExpr("uuid() as line").coalesce(1).write.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", size // 6)
    try:
        pieces = stage.spread(spark.read.parquet(path)).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(pieces) == 40_000 and max(pieces) < 20_000
