"""Keyed stores: a base table plus what loads have written to it since.

A store holds rows ``(id string, record string)``; ``id`` is nullable and not unique. Parquet cannot
be updated in place and overwriting a path that the same plan reads loses data, so every load writes
a new folder and then commits it to the store's log:

    <root>/data/<name>/rows/      rows an insert-only run added, or a whole new version
    <root>/data/<name>/keyless/   the rows without an id that a run added to a new version
    <root>/log/<commit>.<kind>.<run>.<name>

The log alone says what the store holds, and in which order it came. A commit is one empty file, which
appears whole or not at all, so a stop leaves either the store before or the store after. Its number is
claimed first, under ``<root>/claims/``: of two loads that write at once, the second fails.

Runs may be repeated. A run that repeats the latest commit's run (after a stop, say) replaces that
commit. A run that others have followed works on the store as it stands; records without an id,
which match nothing, are then only added if the run had not added them before.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.sources import storage

STORE_SCHEMA = "id string, record string"
APPEND, VERSION = "append", "version"


class Commit(NamedTuple):
    number: int
    kind: str
    run_id: int
    name: str


class Store:
    def __init__(self, spark: SparkSession, base_path: str | None, root: str):
        self.spark = spark
        self.base_path = base_path
        self.root = root.rstrip("/")

    def log(self) -> list[Commit]:
        """The commits that count, in order: one for each run, or more where others came between."""
        commits: list[Commit] = []
        for file in storage.child_files(self.spark, f"{self.root}/log"):
            number, kind, run_id, name = file.split(".")
            commits.append(Commit(int(number), kind, int(run_id), name))
        commits.sort()
        return [c for c, after in zip(commits, [*commits[1:], None]) if after is None or after.run_id != c.run_id]

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMA).parquet(*paths)

    def _base(self) -> DataFrame:
        if self.base_path is None:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.parquet(self.base_path).select("id", "record")

    def _after(self, commits: list[Commit]) -> DataFrame:
        last = max((i for i, c in enumerate(commits) if c.kind == VERSION), default=None)
        parts = [self._base() if last is None else self._rows([f"{self.root}/data/{commits[last].name}/rows"])]
        added = [f"{self.root}/data/{c.name}/rows" for c in commits[0 if last is None else last + 1:]]
        return reduce(DataFrame.unionByName, parts + ([self._rows(added)] if added else []))

    def read(self) -> DataFrame:
        """The store as it stands."""
        return self._after(self.log())

    def before(self, run_id: int) -> DataFrame:
        """The store that run ``run_id`` works on: as it stands, without this run's own latest commit."""
        return self._after([c for c, last in self._earlier(run_id) if not last])

    def _earlier(self, run_id: int) -> list[tuple[Commit, bool]]:
        """All commits, each with whether the run will replace it."""
        commits = self.log()
        return [(c, c is commits[-1] and c.run_id == run_id) for c in commits]

    def keyless_of(self, run_id: int) -> DataFrame | None:
        """The records without an id that earlier commits of the run added and that stay."""
        paths = [f"{self.root}/data/{c.name}/{'rows' if c.kind == APPEND else 'keyless'}"
                 for c, last in self._earlier(run_id) if c.run_id == run_id and not last]
        return self._rows(paths).where(F.col("id").isNull()).select("record").distinct() if paths else None

    def commit(self, rows: DataFrame, run_id: int, kind: str, keyless: DataFrame | None = None) -> None:
        """Write the rows of a run and make them count.

        ``kind`` says whether they are added or are the whole store; then ``keyless`` are those among them
        without an id that the run added.
        """
        number = 1 + max(map(int, storage.child_files(self.spark, f"{self.root}/claims")), default=0)
        name = uuid.uuid4().hex
        storage.write_committed(rows.select("id", "record"), f"{self.root}/data/{name}/rows")
        if kind == VERSION:
            added = keyless if keyless is not None else self.spark.createDataFrame([], STORE_SCHEMA)
            storage.write_committed(added.select("id", "record"), f"{self.root}/data/{name}/keyless")
        storage.claim(self.spark, f"{self.root}/claims/{number:012d}")
        storage.claim(self.spark, f"{self.root}/log/{number:012d}.{kind}.{run_id}.{name}")
