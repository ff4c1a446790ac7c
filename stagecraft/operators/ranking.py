"""Consecutive ranks 1..n over a total order, computed without gathering rows in one task.

A window ``row_number()`` with no partition key moves every row into a single task. Instead
the rows are range-partitioned on the order (Spark samples the keys to pick balanced bounds),
each partition numbers its own rows after a local sort, and a tiny table of per-partition
counts, one row per partition, gives each partition its offset. The offsets table is bounded
by the partition count, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _local_ranks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # One call per partition; the partition arrives sorted, possibly in several batches.
    seen = 0
    for pdf in frames:
        n = len(pdf)
        pdf = pdf.copy()
        pdf["_local"] = range(seen + 1, seen + n + 1)
        seen += n
        yield pdf


def with_consecutive_rank(df: DataFrame, order: list[str], rank_col: str = "rank",
                          partitions: int | None = None) -> DataFrame:
    """``df`` plus ``rank_col``: 1..n in ascending order of the ``order`` columns.

    The order must be total (no ties), as a unique column gives. The input is materialised
    once as a checkpoint so both passes see the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
    )
    out_schema = StructType(parted.schema.fields + [StructField("_local", LongType(), False)])
    local = parted.mapInPandas(_local_ranks, out_schema).checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
