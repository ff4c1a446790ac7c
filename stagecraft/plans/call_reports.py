"""Calls with what the directory said when they began, and reports on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.functions import records, times
from stagecraft.operators import history, merge
from stagecraft.sources import storage


def _field(path: str, kinds: str) -> Column:
    """A payload field as a variant, null unless its JSON kind matches ``kinds``."""
    value = F.try_variant_get("payload", path, "variant")
    return F.when(F.schema_of_variant(value).rlike(kinds), value)


def directory_entries(versions: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to, extension_name, extension_type, department`` of extension versions."""
    payload = versions.withColumn("payload", records.parse(F.col("record")))
    names = {"extension_name": "$.name", "extension_type": "$.type", "department": "$.contact.department"}
    return payload.select("id", "valid_from", "valid_to", *[F.try_variant_get("payload", p, "string").alias(c) for c, p in names.items()])


def _located(calls: DataFrame, work_dir: str) -> DataFrame:
    """The calls with ``started_at`` and ``extension_id``, written once as later steps read them twice."""
    payload = calls.withColumn("payload", records.parse(F.col("record")))
    text = lambda path: F.try_variant_get("payload", path, "string")
    located = payload.select(
        "id", times.iso_instant(text("$.startTime")).alias("started_at"), text("$.extension.id").alias("extension_id"),
        _field("$.direction", "^STRING").cast("string").alias("direction"), _field("$.result", "^STRING").cast("string").alias("result"),
        F.coalesce(_field("$.duration", "^(BIGINT|DOUBLE|FLOAT|DECIMAL)").cast("double"), F.lit(0.0)).alias("seconds"),
    )
    storage.write_committed(located, work_dir)
    return calls.sparkSession.read.schema(located.schema).parquet(work_dir)


def calls_with_extension(call_lines: DataFrame, versions: DataFrame, work_dir: str) -> DataFrame:
    """Each distinct staged call record with its extension's name, type and department when it began."""
    keyed = records.with_record_and_key(call_lines).where(F.col("record").isNotNull())
    calls = _located(merge.distinct_records(keyed), work_dir)
    columns = ["extension_name", "extension_type", "department"]
    found = history.with_version_at(calls, "extension_id", "started_at", directory_entries(versions), columns)
    return found.select("id", "started_at", "extension_id", *columns)


def department_calls(call_lines: DataFrame, versions: DataFrame, work_dir: str) -> DataFrame:
    """Calls and seconds per day, department, direction and result.

    Each call counts once, by its newest record. Calls without a key or a start time are left out.
    """
    newest = history.newest_records(history.keyed_lines(call_lines))
    calls = _located(newest, work_dir).where(F.col("started_at").isNotNull())
    found = history.with_version_at(calls, "extension_id", "started_at", directory_entries(versions), ["department"])
    return found.groupBy(records.utc_day("started_at").alias("day"), "department", "direction", "result").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("seconds").alias("seconds"))
