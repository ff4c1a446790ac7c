"""Writing records to the stage as JSON Lines files, one folder per feed and landing day.

The export leaves files where the loads look for them: ``<stage>/<feed>/dt=YYYY-MM-DD/``.
Each landing day is written with dynamic partition overwrite, so exporting a day again replaces
that day's files and leaves every other day alone. Spark's text writer does the writing, so the
export is spread over the cluster like any other write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import records
from stagecraft.sources import stage


def export_to_stage(spark: SparkSession, exports: DataFrame, stage_root: str, feeds: list[str]) -> DataFrame:
    """Write ``exports`` (``feed, landed_at, line``) to the stage; return the lines staged now.

    Returns one row per staged line of the given feeds: ``feed, dt, path, line``. A day's lines are dealt
    over as many tasks, and so files, as their size asks for.
    """
    root = stage_root.rstrip("/")
    dated = exports.select("feed", records.utc_day("landed_at").cast("string").alias("dt"), "line")
    for name in feeds:
        (dated.where(F.col("feed") == name).select("dt", F.col("line").alias("value"))
         .hint("rebalance", "dt")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").text(f"{root}/{name}"))
    return reduce(DataFrame.unionByName, [
        stage.read_stage_lines(spark, root, name).select(F.lit(name).alias("feed"), F.col("landing_day").alias("dt"), "path", "line")
        for name in feeds])
