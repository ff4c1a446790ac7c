"""A manifest of a dataset: hash trees that show whether a row is still the one that was published.

Each row is a leaf, a digest of its values. The leaves of one tree (a language, say) stand in order of
their key; every eight consecutive nodes have their digests' digest as parent, up to a single one. The
trees' tops, in order, get such a tree as well, whose top is the root: one digest for the whole dataset.

What is stored are records that lead from a digest to its children's. A leaf's rank, written in base 8,
says which child to take at each level, so requests for leaves descend from the root by their digits,
those with equal first digits together, and collect the children not taken. These siblings, in reverse,
are the leaf's proof: with them anyone who knows the root can check a row without the other rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.llm.tables import written

FAN_OUT = 8
_SEGMENTS = "array<struct<left: string, right: string>>"


def digest(*columns: Column) -> Column:
    """SHA-256, in lower-case hex, of the values as text: length in bytes, colon, value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """``nodes`` with their ``rank`` from 0 in their ``tree``, by ``order``, and the tree's ``size``.

    The rows are dealt out in ranges of tree and order, so a large tree spreads over many tasks. Each
    range counts its rows of each tree, and the counts before it are where its ranks begin.
    """
    spark = nodes.sparkSession
    sorted_rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_rows.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("range", F.shiftright("at", 33))
    ranges = rows.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("tree").alias("of"), F.col("range").alias("in"), "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    joined = rows.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    return joined.select(*nodes.columns, (F.col("at") - F.col("first") + F.col("start")).alias("rank"), "size")


def _grown(nodes: DataFrame, path: str) -> DataFrame:
    """Write the levels above ``nodes`` (``tree, size, rank, digest``); each tree's top, with its ``height``."""
    spark, level, tops = nodes.sparkSession, nodes, []
    size = nodes.agg(F.max("size")).first()[0] or 0
    height = 0
    while True:
        tops.append(level.where("size = 1").select("tree", "digest", F.lit(height).alias("height")))
        if size <= 1:
            return reduce(DataFrame.unionByName, tops)
        size, height = -(-size // FAN_OUT), height + 1
        run = F.floor(F.col("rank") / FAN_OUT).alias("rank")
        parents = level.where("size > 1").groupBy("tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), run).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
        where = f"{path}/height={height}"
        parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(where)
        level = spark.read.parquet(where)


class Manifest:
    """The manifest written under ``path``: leaves, trees, and records of the nodes above them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def leaves(self) -> DataFrame:
        """The leaves' columns as given to :func:`write_manifest`, with ``rank`` and ``size``."""
        return self.spark.read.parquet(f"{self.path}/leaves")

    def trees(self) -> DataFrame:
        """``tree, digest, height, rank``: each tree's top, and the tree's place among all."""
        return self.spark.read.parquet(f"{self.path}/trees")

    def root(self) -> DataFrame:
        """``digest, height`` of the whole; no row for a manifest without leaves."""
        return self.spark.read.parquet(f"{self.path}/root")

    def records(self, kind: str, height: int) -> DataFrame:
        """``parent, children``: the records of one level, each digest once."""
        nodes = self.spark.read.parquet(f"{self.path}/{kind}/height={height}")
        return nodes.select(F.col("digest").alias("parent"), "children").dropDuplicates(["parent"])

    def _descended(self, tops: DataFrame, kind: str, heights: range, asked: DataFrame | None = None) -> DataFrame:
        """What lies below ``tops`` (``tree, rank, digest, height, path``) at the height after the last of ``heights``.

        A lower tree joins the descent at its top's height. Trees below all ``heights`` are left out.
        """
        columns = ["tree", "rank", "digest", "path"]
        nodes = None
        for height in heights:
            here = tops.where(F.col("height") == height).select(*columns)
            nodes = here if nodes is None else nodes.unionByName(here)
            nodes = nodes.join(self.records(kind, height), F.col("digest") == F.col("parent"))
            nodes = nodes.select("tree", "rank", "path", "children", F.posexplode("children").alias("digit", "child")).select(
                "tree", (F.col("rank") * FAN_OUT + F.col("digit")).alias("rank"), F.col("child").alias("digest"),
                F.array_append("path", _segment("children", F.col("digit"))).alias("path"))
            if asked is not None:
                wanted = asked.select("tree", F.floor(F.col("rank") / FAN_OUT ** (height - 1)).alias("rank")).distinct()
                nodes = nodes.join(wanted, nodes["tree"].eqNullSafe(wanted["tree"]) & (nodes["rank"] == wanted["rank"]), "left_semi")
        last = tops.where(F.col("height") == heights.stop).select(*columns)
        return last if nodes is None else nodes.unionByName(last)

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """``leaves`` (rows of :meth:`leaves`, by default all) with ``subroot``, ``root`` and ``path``.

        ``path`` holds for each level, from the leaf to the root, the siblings' digests joined on the
        ``left`` and on the ``right``. See :func:`folded` and :func:`siblings`.
        """
        asked = None if leaves is None else leaves.select("tree", "rank")
        leaves = self.leaves() if leaves is None else leaves
        root = self.root().first()
        if root is None:
            return leaves.select(*leaves.columns, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_SEGMENTS).alias("path"))
        zero = F.lit(0).cast("long").alias("rank")
        whole = self.root().select(F.lit("").alias("tree"), zero, "digest", "height", F.array().cast(_SEGMENTS).alias("path"))
        tops = self._descended(whole, "tops", range(root["height"], 0, -1)).select(F.col("rank").alias("place"), "path")
        trees = self.trees()
        tallest = trees.agg(F.max("height")).first()[0]
        started = written(trees.join(tops, trees["rank"] == tops["place"]).select("tree", zero, "digest", "height", "path"), "trees")
        # The last digit: each leaf takes itself from its run. A tree of one leaf has no run.
        runs = started.where("height = 0").select("tree", "rank", "path", F.lit(None).cast("array<string>").alias("children"))
        if tallest:
            last = self._descended(started, "nodes", range(tallest, 1, -1), asked).join(self.records("nodes", 1), F.col("digest") == F.col("parent"))
            runs = runs.unionByName(last.select("tree", "rank", "path", "children"))
        runs = runs.select(F.col("tree").alias("of"), F.col("rank").alias("run"), "path", "children")
        path = F.when(F.col("children").isNull(), F.col("path")).otherwise(
            F.array_append("path", _segment("children", (F.col("rank") % FAN_OUT).cast("int"))))
        found = leaves.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.floor(F.col("rank") / FAN_OUT) == F.col("run")))
        found = found.select(*leaves.columns, F.reverse(path).alias("path"))
        subroots = trees.select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
        found = found.join(subroots, F.col("tree").eqNullSafe(F.col("of")))
        return found.select(*leaves.columns, "subroot", F.lit(root["digest"]).alias("root"), "path")


def _segment(children: str, digit: Column) -> Column:
    """The children before and after the one taken."""
    left = F.array_join(F.slice(children, F.lit(1), digit), "")
    right = F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def write_manifest(leaves: DataFrame, path: str, order: list[str]) -> Manifest:
    """Write the manifest of ``leaves`` to ``path``, a new folder.

    ``leaves`` has ``tree`` (text, which may be null: such leaves form the first tree), ``leaf`` (see
    :func:`digest`) and any other columns. In a tree they stand by ``order``, nulls first, then by
    ``leaf``; equal rows are leaves of their own. An empty table gives a manifest without a root.
    """
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/given")  # finding the ranges reads the leaves once more, but not what they are digests of
    ranked = _ranked(spark.read.parquet(f"{path}/given"), [*order, "leaf"], f"{path}/sorted")
    ranked.write.parquet(f"{path}/leaves")
    manifest = Manifest(spark, path)
    tops = _grown(manifest.leaves().select("tree", "size", "rank", F.col("leaf").alias("digest")), f"{path}/nodes")
    one = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "height")
    _ranked(one, ["name"], f"{path}/tops-sorted").write.parquet(f"{path}/tops-ranked")
    placed = spark.read.parquet(f"{path}/tops-ranked")
    placed.select(F.col("name").alias("tree"), "digest", "height", "rank").write.parquet(f"{path}/trees")
    _grown(placed.select("tree", "size", "rank", "digest"), f"{path}/tops").select("digest", "height").write.parquet(f"{path}/root")
    return manifest


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof as one text, from the leaf's siblings to the root's children."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")
