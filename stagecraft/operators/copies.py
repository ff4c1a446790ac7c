"""Listed Python sources that are the same program under other names and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.functions import python_tree

SHAPES_SCHEMA = "position bigint, path string, digest string, shape string, constants array<struct<value: string, line: int, place: int>>"


def shapes(sources: DataFrame) -> DataFrame:
    """``position, path, digest, shape, constants`` of each source that parses and has a statement.

    Write the result before passing it on: the steps below read it more than once.
    """
    parsed = sources.select("position", "path", python_tree.source_shape(F.col("source")).alias("s")).where("s.shape is not null")
    return parsed.select("position", "path", F.sha2("s.shape", 256).alias("digest"), "s.shape", "s.constants")


def copied_sources(shaped: DataFrame) -> DataFrame:
    """``position, path, first_position, paths, constants`` of the sources in groups of copies.

    Copies have equal syntax trees but for names and constants. A group has at least two paths; a path that
    is only listed again is no copy. ``first_position`` names the group, ``paths`` counts its paths.

    Digests that only one path has are put aside first, so the trees' texts, by which groups are made, are
    moved only for sources that are likely copies.
    """
    shared = shaped.groupBy("digest").agg(F.min("path").alias("a"), F.max("path").alias("b")).where("a != b").select("digest")
    likely = shaped.join(shared, "digest", "left_semi")
    each = likely.groupBy("digest", "shape", "path").agg(F.min("position").alias("first"))
    groups = each.groupBy("digest", "shape").agg(F.min("first").alias("first_position"), F.count(F.lit(1)).alias("paths")).where("paths > 1")
    return likely.join(groups, ["digest", "shape"]).select("position", "path", "first_position", "paths", "constants")


def differing_settings(copied: DataFrame) -> DataFrame:
    """``first_position, setting, position, path, value``: the constants in which a group's sources differ.

    Trees of one shape have their constants in the same order, so the n-th of one source is the n-th of all.
    Settings are counted from 1 in the order in which they begin in the group's first source.
    """
    each = copied.select("first_position", "position", "path", F.posexplode("constants").alias("n", "constant"))
    in_first = F.when(F.col("position") == F.col("first_position"), F.struct("constant.line", "constant.place"))
    differing = each.groupBy("first_position", "n").agg(
        F.min("constant.value").alias("a"), F.max("constant.value").alias("b"), F.min(in_first).alias("begins")).where("a != b")
    order = Window.partitionBy("first_position").orderBy("begins", "n")
    settings = differing.select("first_position", "n", F.row_number().over(order).cast("bigint").alias("setting"))
    return each.join(settings, ["first_position", "n"]).select("first_position", "setting", "position", "path", F.col("constant.value").alias("value"))


def import_time_calls(sources: DataFrame) -> DataFrame:
    """``position, path, line, callee``: each call that a listed source makes when it is imported."""
    calls = sources.select("position", "path", F.explode(python_tree.source_calls(F.col("source"))).alias("call"))
    return calls.select("position", "path", "call.line", "call.callee")
