"""The merge rules on small batches built here."""

import json

import pytest
from pyspark.sql import functions as F
from stagecraft.operators import merge
from stagecraft.sources.stage import with_records


def lines_df(spark, texts, day="2026-10-01"):
    rows = [(f"call/dt={day}/f.jsonl", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no int, line string").withColumn(
        "landed_at", F.lit(f"{day} 03:00:00").cast("timestamp")).withColumn(
        "modified_at", F.lit(f"{day} 02:00:00").cast("timestamp"))


def batch_of(spark, texts):
    keyed = with_records(lines_df(spark, texts))
    return merge.distinct_records(keyed.select("id", "record"))


def store_df(spark, rows):
    return spark.createDataFrame(rows, "id string, record string")


def as_pairs(df):
    return sorted((r.id, json.loads(r.record) and json.dumps(json.loads(r.record), sort_keys=True))
                  for r in df.collect())


def test_distinct_is_by_whole_record(spark):
    batch = batch_of(spark, ['{"id":1,"a":1}', '{"a":1, "id":1}', '{"id":1,"a":2}'])
    assert batch.count() == 2
    assert {r.lines for r in batch.collect()} == {1, 2}


def test_numeric_and_text_keys_match(spark):
    batch = batch_of(spark, ['{"id":7,"a":1}', '{"id":"7","a":2}', '{"ID":7}', '{"id":" 7"}', '{"id":null}', '{}'])
    keys = sorted((r.id is None, r.id) for r in batch.collect())
    assert [k for _, k in keys] == [" 7", "7", "7", None, None, None]


def test_insert_only_adds_unmatched_and_keyless(spark):
    store = store_df(spark, [("7", '{"id":7}'), (None, '{"x":1}')])
    batch = batch_of(spark, ['{"id":"7","v":2}', '{"id":8,"v":1}', '{"id":8,"v":2}', '{"x":1}'])
    added = merge.new_rows(store.select("id").where("id is not null"), batch)
    got = sorted((r.id or "", r.record) for r in added.collect())
    assert got == [("", '{"x":1}'), ("8", '{"id":8,"v":1}'), ("8", '{"id":8,"v":2}')]


def test_upsert_replaces_whole_record_for_all_rows_sharing_key(spark):
    store = store_df(spark, [("7", '{"id":7,"old":1}'), ("7", '{"id":7,"old":2}'), ("9", '{"id":9}')])
    batch = batch_of(spark, ['{"id":7,"new":1}'])
    preview = merge.merge_preview(store, batch, upsert=True)
    rows = sorted((r.id, r.record, r.action) for r in preview.collect())
    assert rows == [("7", '{"id":7,"new":1}', "update"), ("7", '{"id":7,"new":1}', "update"),
                    ("9", '{"id":9}', "keep")]


def test_conflict_blocks_only_stored_keys(spark):
    store = store_df(spark, [("7", '{"id":7}')])
    batch = batch_of(spark, ['{"id":7,"v":1}', '{"id":7,"v":2}', '{"id":8,"v":1}', '{"id":8,"v":2}'])
    keys = merge.batch_keys(batch)
    blocked = merge.conflicting_keys(store.select("id"), keys)
    assert [r.id for r in blocked.collect()] == ["7"]


DAYS = {1: ['{"id":1,"v":1}', '{"x":1}'], 2: ['{"id":2,"v":1}', '{"id":1,"v":2}', '{"x":1}'], 3: ['{"id":3,"v":1}', '{"id":3,"v":2}']}
