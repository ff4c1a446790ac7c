"""Staged feed lines: from a feed table, or from the JSON Lines files on the stage.

Both give the same row shape, one row per staged line:

    path string, landed_at timestamp, modified_at timestamp, line_no int, line string

``path`` is relative to the stage, ``<feed>/dt=YYYY-MM-DD/<name>.jsonl``; the ``dt`` folder is the
UTC day the file landed on. Everything downstream (dump, batch, merges, profiles) starts here.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions import records
from stagecraft.sources import storage

LINE_COLUMNS = ["path", "landed_at", "modified_at", "line_no", "line"]

# Files are never ignored for their age: exports can carry modification times years old.
NO_FILE_AGE_LIMIT = "36500d"
HIDDEN_BLOCK = 64 << 20  # bytes that one task reads of a file that Spark's readers skip


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of staged lines, as listed by a stage inventory."""
    return spread(spark.read.parquet(path).select(*LINE_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over every core, unless it comes in several pieces for each.

    Parsing JSON is the costly step of every load and report. A table stored as one or two
    unsplittable pieces would parse on one or two cores; a round-robin spread costs one small
    shuffle and lets every core parse. A file cut into about as many pieces as there are cores
    counts as such too: its rows lie in the few pieces where a row group begins, the others are
    empty. Inputs already in many pieces are returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    pieces = df.rdd.getNumPartitions()
    if pieces >= 4 * cores:
        return df
    return df.repartition(cores if pieces < cores else 4 * cores)


def landing_day_of_path(path: Column) -> Column:
    """The landing day a stage path is filed under (its ``dt=`` folder), or null."""
    return F.regexp_extract(path, r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)", 1).try_cast("date")


def _stage_path(uri: Column, stage_uri: str) -> Column:
    """The path relative to the stage of a file as Spark names it, where a space is ``%20``."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).substr(F.lit(len(stage_uri) + 2), F.length(uri))


def _hidden_lines(spark: SparkSession, files: list[storage.HiddenFile]) -> DataFrame:
    """Lines of files that Spark's readers skip, read block by block through a client for the storage.

    A line belongs to the block in which it begins. Same columns as :func:`_placed_lines`.
    """
    blocks = [(f.uri, f.modified_ms, start, min(start + HIDDEN_BLOCK, f.size)) for f in files for start in range(0, f.size, HIDDEN_BLOCK)]

    def lines_of(uri: str, start: int, end: int) -> Iterator[str]:
        fs, path = storage.shared_file(uri)
        with fs.open_input_file(path) as file:
            file.seek(max(0, start - 1))
            reader = io.BufferedReader(file, 1 << 20)
            at = start - 1 + len(reader.readline()) if start else 0
            while at < end and (line := reader.readline()):
                at += len(line)
                yield line.removesuffix(b"\n").decode("utf-8")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, modified, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                lines = enumerate(lines_of(uri, start, end))
                while part := list(itertools.islice(lines, 1000)):
                    yield pa.RecordBatch.from_pylist([{"uri": uri, "modified_ms": modified, "block": start, "at": n, "line": x} for n, x in part])

    rows = spark.createDataFrame(blocks, "uri string, modified_ms long, block long, end long").repartition(len(blocks))
    lines = rows.mapInArrow(read, "uri string, modified_ms long, block long, at long, line string")
    return lines.select("uri", F.timestamp_millis("modified_ms").alias("modified_at"), "block", "at", "line")


def _placed_lines(spark: SparkSession, stage_root: str, prefix: str) -> DataFrame:
    """``path, modified_at, block, at, line`` of every file under the prefix.

    Files are read line by line, so a large one is split over tasks and none is held whole. ``block``
    is where a task's part of the file begins, and ``at`` grows by one from line to line within it.
    """
    top = f"{stage_root.rstrip('/')}/{prefix}"
    stage_uri = storage.qualified(spark, stage_root)
    hidden = storage.hidden_files(spark, top)
    seen = (
        spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(top)
        .select(
            _stage_path(F.col("_metadata.file_path"), stage_uri).alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        )
    )
    if not hidden:
        return seen
    path = F.expr(f"substring(uri, {len(stage_uri) + 2})")
    return seen.unionByName(_hidden_lines(spark, hidden).withColumn("path", path).drop("uri"))


def read_stage_lines(spark: SparkSession, stage_root: str, prefix: str) -> DataFrame:
    """As :func:`read_stage_files` without line numbers, which takes one pass over the files, not two."""
    return _placed_lines(spark, stage_root, prefix).select(
        "path", landing_day_of_path(F.col("path")).alias("landing_day"), "modified_at", F.lit(None).cast("int").alias("line_no"), "line")


def read_stage_files(spark: SparkSession, stage_root: str, prefix: str) -> DataFrame:
    """Every JSON Lines file under ``<stage_root>/<prefix>``, sub-folders included, one row per line.

    Files of any name are read. A missing prefix raises, so a mistyped one is not taken for a quiet
    day. Lines split at LF; a final LF ends the last line rather than starting an empty one. Columns:
    ``path, landing_day, modified_at, line_no, line``.

    A first pass counts the lines of each block of a file, which gives the number of its first line.
    """
    lines = _placed_lines(spark, stage_root, prefix)
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("path").alias("_path"), F.col("block").alias("_block"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("_shift"))
    # Written, so that Spark knows its size and need not shuffle the lines where it is small.
    work = storage.new_work_dir(spark, "blocks")
    storage.write_committed(starts, work)
    starts = spark.read.parquet(work)
    found = lines.join(starts, (F.col("path") == F.col("_path")) & (F.col("block") == F.col("_block")))
    return found.select("path", landing_day_of_path(F.col("path")).alias("landing_day"), "modified_at",
                        (F.col("at") + F.col("_shift")).cast("int").alias("line_no"), "line")


def stream_stage_lines(spark: SparkSession, stage_root: str, prefix: str) -> DataFrame:
    """The lines of the files under a feed's prefix as a stream, ``path, landing_day, line``.

    Files are read line by line, so a large file splits across tasks. Each file is read once,
    in the micro-batch after it appears, however old its modification time; which files were
    read is kept in the stream's checkpoint. Lines split at LF only, and blank ones are lines too.
    A file whose name Spark would skip raises when the stream is set up.
    """
    stage_uri = storage.qualified(spark, stage_root)
    top = f"{stage_root.rstrip('/')}/{prefix}"
    if skipped := [f.name for f in storage.hidden_files(spark, top)]:
        raise ValueError(f"{top}: a stream does not read names that start with _ or .; rename {', '.join(skipped)}")
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", True)
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
        .option("lineSep", "\n")
    )
    return (
        reader.load(top)
        .select(_stage_path(F.col("_metadata.file_path"), stage_uri).alias("path"), F.col("value").alias("line"))
        .select("path", landing_day_of_path(F.col("path")).alias("landing_day"), "line")
    )


def with_records(lines: DataFrame) -> DataFrame:
    """Add ``record`` (canonical JSON, failing the job on a line that is not an object) and
    ``id`` (the merge key)."""
    where = F.concat_ws(":", F.col("path"), F.col("line_no").cast("string"))
    return records.with_record_and_key(lines, "line", where)


def scan_stage(spark: SparkSession, stage_root: str, prefix: str) -> DataFrame:
    """``(path, line_no, record)`` for every line of every file under ``<stage_root>/<prefix>``.

    Fails the job on a line that is not one JSON object, whatever is then selected from the result;
    duplicate lines give duplicate rows.
    """
    found = with_records(read_stage_files(spark, stage_root, prefix))
    # A filter is never pruned. The row counter keeps it above the parse, which would else run twice.
    checked = found.where(F.col("record").isNotNull() & (F.monotonically_increasing_id() >= 0))
    return checked.select("path", "line_no", "record")


def files_landed_between(lines: DataFrame, after, until) -> DataFrame:
    """Lines of the files that landed in ``(after, until]``; modification time plays no part.

    Consecutive windows that meet without overlap take every file exactly once.
    """
    return lines.where((F.col("landed_at") > F.lit(after)) & (F.col("landed_at") <= F.lit(until)))
