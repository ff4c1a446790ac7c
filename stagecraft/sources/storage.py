"""Shared-storage helpers: work folders, commit markers and versioned tables.

Paths may be on any Hadoop file system the cluster reads (HDFS, object stores, local disk in
tests). Directory listing and marker checks go through Hadoop's ``FileSystem`` so they see the
same storage the executors write to.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs keep their written intermediate tables below it, so they survive executor loss. Where the
    setting is missing, the warehouse folder serves, which is shared as well.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its job wrote the success marker)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def claim(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it is there, also when two sessions try at once."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


class HiddenFile(NamedTuple):
    name: str  # below the folder that was searched
    uri: str
    size: int
    modified_ms: int


def hidden_files(spark: SparkSession, path: str) -> list[HiddenFile]:
    """Files below ``path`` that Spark's readers skip: they, or a folder of theirs, are named ``_a`` or ``.a``.

    Success markers, empty files and what a writer has not committed yet hold no records to miss.
    The file system matches the names, so the other files are never listed here.
    """
    fs, top = _fs(spark, path)
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    start = len(str(fs.makeQualified(top).toString()).rstrip("/")) + 1
    found, level = set(), path.rstrip("/")
    while fs.globStatus(as_path(f"{level}/*")):
        for status in fs.globStatus(as_path(f"{level}/[_.]*")):
            if status.getPath().getName().startswith("_") and "=" in status.getPath().getName():
                continue  # a partition folder, which is read
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                file = files.next()
                uri = str(file.getPath().toString())
                name = uri[start:]
                pending = any(part == "_temporary" or part.startswith(".spark-staging-") for part in name.split("/"))
                if file.getLen() and not pending and file.getPath().getName() != SUCCESS:
                    found.add(HiddenFile(name, uri, int(file.getLen()), int(file.getModificationTime())))
        level += "/*"
    return sorted(found)


def shared_file(uri: str):
    """``(client, path)`` by which a task reaches a file or folder on shared storage."""
    import pyarrow.fs as pafs

    if uri.startswith("/"):
        return pafs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that Spark reports in ``_metadata.file_path``."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def write_committed(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` whole, replacing what a failed earlier attempt may have left."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_committed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    if not committed(spark, path):
        raise FileNotFoundError(f"no committed table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
