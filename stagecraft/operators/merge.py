"""Deduplication and the two merge rules, as joins.

Rules kept from the warehouse ``MERGE`` the loads replace:

1. The batch is the *distinct records*: deduplication is by whole record, never by key alone.
2. Keys compare as text, so JSON ``7`` and ``"7"`` are one key.
3. A null key never matches (plain ``=``): such a record is inserted each time it is presented.
4. An upsert fails before writing when one stored key matches two or more different records.
5. An update replaces the stored record whole, and an identical record still counts as updated.
6. Store rows are never removed; rows sharing a key are all updated and all kept.

Null keys never take part in a join here: they are split off first and passed straight
through, so however many there are they cannot pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, KEEP, CONFLICT = "insert", "update", "keep", "conflict"


class MergeConflict(RuntimeError):
    """An upsert would give one stored key two or more different records."""


def distinct_records(keyed: DataFrame) -> DataFrame:
    """``(id, record, lines)``: one row per distinct canonical record, with how many lines held it.

    Plans as a partial (map-side) and a final hash aggregate on ``(id, record)``.
    """
    return keyed.groupBy("id", "record").agg(F.count(F.lit(1)).alias("lines"))


def batch_keys(batch: DataFrame) -> DataFrame:
    """Per non-null batch key: how many different records share it, and the record when one."""
    return (
        batch.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("record").alias("_lo"),
            F.max("record").alias("_hi"),
        )
        .select("id", "records", F.when(F.col("records") == 1, F.col("_lo")).alias("new_record"))
    )


def matched_ids(store_ids: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct store ids that equal one of ``keys``' ids.

    The store is the large side and the batch keys the small one, so the store's ids are
    semi-joined against the keys: when the keys are small enough to broadcast (Spark decides
    from their size) the store's id column is scanned once and never shuffled, and the result
    is no larger than the batch.
    """
    return store_ids.select("id").join(keys.select("id"), on="id", how="left_semi").distinct()


def new_rows(store_ids: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch records to insert: null keys, and keys that match no store id."""
    keyless = batch.where(F.col("id").isNull())
    keyed = batch.where(F.col("id").isNotNull())
    unmatched = keyed.join(matched_ids(store_ids, keyed), on="id", how="left_anti")
    return keyless.unionByName(unmatched).select("id", "record")


def conflicting_keys(store_ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Store ids matched by two or more different batch records (these block an upsert)."""
    return keys.where(F.col("records") > 1).join(
        matched_ids(store_ids, keys.where(F.col("records") > 1)), on="id", how="left_semi"
    )


def upserted_store(store: DataFrame, keys: DataFrame) -> DataFrame:
    """The store with each matched row's record replaced, tagged ``action`` update or keep.

    Assumes the conflict guard passed, so every matched key has exactly one new record.
    """
    keyless = store.where(F.col("id").isNull()).select("id", "record", F.lit(KEEP).alias("action"))
    matched = (
        store.where(F.col("id").isNotNull())
        .join(keys.select("id", "new_record"), on="id", how="left")
        .select(
            "id",
            F.coalesce("new_record", "record").alias("record"),
            F.when(F.col("new_record").isNotNull(), F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias("action"),
        )
    )
    return keyless.unionByName(matched)


def merge_preview(store: DataFrame, batch: DataFrame, upsert: bool) -> DataFrame:
    """What a load would do to each resulting row: ``(id, record, action)``.

    ``insert`` for added batch records; ``keep`` for untouched store rows (every store row of an
    insert-only feed); for upserts ``update`` with the new record, or ``conflict`` keeping the
    stored record when two or more different batch records share its key.
    """
    store_ids = store.select("id").where(F.col("id").isNotNull())
    inserts = new_rows(store_ids, batch).withColumn("action", F.lit(INSERT))
    if not upsert:
        return store.select("id", "record", F.lit(KEEP).alias("action")).unionByName(inserts)
    keys = batch_keys(batch)
    keyless = store.where(F.col("id").isNull()).select("id", "record", F.lit(KEEP).alias("action"))
    matched = (
        store.where(F.col("id").isNotNull())
        .join(keys, on="id", how="left")
        .select(
            "id",
            F.when(F.col("records") == 1, F.col("new_record")).otherwise(F.col("record")).alias("record"),
            F.when(F.col("records") > 1, F.lit(CONFLICT))
            .when(F.col("records") == 1, F.lit(UPDATE))
            .otherwise(F.lit(KEEP))
            .alias("action"),
        )
    )
    return keyless.unionByName(matched).unionByName(inserts)
