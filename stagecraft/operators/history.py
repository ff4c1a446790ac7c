"""What staged records say over time: versions with their periods, and the version valid at a moment.

The stores hold each key's present record only. The staged lines still have every delivery, so the
periods in which each version was valid follow from the times at which the files landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.functions import records

def keyed_lines(lines: DataFrame) -> DataFrame:
    """The lines of ``lines`` (which has ``feed``) that carry a key, with their record.

    The row counter keeps the filter above the parse. Else the filter would parse every line for itself,
    and do so before the lines are spread over the cores.
    """
    keyed = records.with_record_and_key(lines).withColumn("_row", F.monotonically_increasing_id())
    return keyed.where(F.col("id").isNotNull() & (F.col("_row") >= 0)).drop("_row")


def newest_records(keyed: DataFrame) -> DataFrame:
    """``feed, id, record, landed_at``: each key's record that landed last.

    Of lines that landed at the same time, the one with the greatest path, then line number, counts.
    """
    newest = F.max_by(F.struct("record", "landed_at"), F.struct("landed_at", "path", "line_no"))
    return keyed.groupBy("feed", "id").agg(newest.alias("newest")).select("feed", "id", "newest.record", "newest.landed_at")


def versions(keyed: DataFrame) -> DataFrame:
    """``feed, id, version, record, valid_from, valid_to``: every version of each key's record.

    A version is valid from the landing that brought it until the next version's, the last one without
    end, so a key's periods neither overlap nor leave gaps. The same record landing again opens no new
    version, unless another one came between. Lines that land together count as one delivery, by the
    rule of :func:`newest_records`; they are summed up before the windows, so what a window sees of a key
    is bounded by how often its feed was exported.
    """
    landed = keyed.groupBy("feed", "id", "landed_at").agg(F.max_by("record", F.struct("path", "line_no")).alias("record"))
    in_time = Window.partitionBy("feed", "id").orderBy("landed_at")
    before = F.lag("record").over(in_time)
    opened = landed.withColumn("opens", before.isNull() | (before != F.col("record"))).where("opens")
    return opened.select(
        "feed", "id", F.row_number().over(in_time).cast("bigint").alias("version"), "record",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def with_version_at(events: DataFrame, key: str, at: str, periods: DataFrame, columns: list[str]) -> DataFrame:
    """``events`` with the ``columns`` of the version of ``key`` that was valid at the moment ``at``.

    ``periods`` has ``id, valid_from, valid_to`` and ``columns``; an id's periods must not overlap. The
    result has a row for each event, with nulls where no version was valid or key or moment is null.

    Events meet versions by key and day: a version stands for each day on which its key has events and
    it was valid. So a key with very many events is spread over its days, and no event is compared
    with versions from other days. ``events`` is read twice; pass a written table if it is costly.
    """
    day = records.utc_day(at)
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    dated = events.where(placed).withColumn("_day", day)
    active = dated.select(F.col(key).alias("id"), F.col("_day").alias("_on")).distinct()
    starts, ends = records.utc_day("valid_from"), records.utc_day("valid_to")
    daily = periods.join(active, "id").where((starts <= F.col("_on")) & (F.col("valid_to").isNull() | (ends >= F.col("_on"))))
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    right = daily.select(F.col("id").alias("_id"), "_on", "valid_from", "valid_to", *[F.col(c).alias(f"_{c}") for c in columns])
    found = dated.join(right, (F.col(key) == F.col("_id")) & (F.col("_day") == F.col("_on")) & valid, "left")
    found = found.select(*events.columns, *[F.col(f"_{c}").alias(c) for c in columns])
    unplaced = events.where(~placed)
    for c in columns:
        unplaced = unplaced.withColumn(c, F.lit(None).cast(periods.schema[c].dataType))
    return found.unionByName(unplaced)
