"""The lint report job: read the listed files, parse each once, report valid then invalid.

The parse is the only expensive step (Python on the executors), so its compact result is
written once as a table in the job's work folder; the diagnostics table and the report are
both computed from that table, and a lost executor never forces a re-parse of finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagecraft.operators import lint
from stagecraft.sources import storage
from stagecraft.sources.source_files import scan_sources

PARSED_SCHEMA = (
    "position bigint, path string, kinds array<string>, error string, "
    "defs array<struct<kind:string,name:string,line:int>>"
)


def lint_listing(spark: SparkSession, listing: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Lint the files a listing ``(position, path)`` names under ``root``.

    Writes ``<work_dir>/parsed`` and ``<work_dir>/syntax_errors`` (one diagnostic per
    unparsable listing row) and returns the report ``(rank, section, position, path)``.
    A missing or undecodable file fails the job before anything is written.
    """
    sources = scan_sources(listing, root)
    parsed_path = f"{work_dir.rstrip('/')}/parsed"
    storage.write_committed(lint.parse_sources(sources), parsed_path)
    parsed = spark.read.schema(PARSED_SCHEMA).parquet(parsed_path)
    storage.write_committed(lint.syntax_errors(parsed), f"{work_dir.rstrip('/')}/syntax_errors")
    return lint.validity_report(lint.classify(parsed))
