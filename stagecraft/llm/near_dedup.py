"""Near-duplicate documents: similarity sketches, banding, and a check on the full shingle sets.

A text's set holds its distinct shingles of a few words. Texts with equal sets are one node. Each
node gets a sketch of fixed length: rounds of hashing throw every shingle into a random bin, and a
bin keeps the least value of the first round that reached it. As many further rounds fill one
given bin each, so no bin stays empty, and the share of equal bins of two sketches estimates their
Jaccard similarity with the concentration of a full MinHash. Nodes that agree on a whole band of
bins are candidates, and their full sets decide.

A band's bucket may hold very many nodes, so it never lists all its pairs. Its nodes are first
compared with one leader. Where that leaves several groups in a bucket, their nodes are paired by
their rarest shingles, of which similar sets must share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm import words
from stagecraft.llm.components import components
from stagecraft.llm.tables import written

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: np.ndarray, owner: np.ndarray, n_sets: int, bins: int) -> np.ndarray:
    """A row of ``bins`` values for each set; ``owner`` tells which set each shingle belongs to.

    A value holds its round in the high bits, so the first round to reach a bin keeps it.
    """
    out = np.full(n_sets * bins, _FREE, dtype=np.uint64)
    shift, width = np.uint64(16), np.uint64(bins)
    for turn in range(2 * bins):
        h = words.mixed(sets + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        into = (h % width).astype(np.int64) if turn < bins else np.full(len(h), turn - bins)
        np.minimum.at(out, owner * bins + into, (np.uint64(turn) << np.uint64(48)) | (h >> shift))
        open_sets = (out.reshape(n_sets, bins) == _FREE).any(axis=1)
        left = open_sets[owner]
        sets, owner = sets[left], owner[left]
        if not len(sets):
            break
    return out.reshape(n_sets, bins)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, ngram: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, n_shingles, node, bands)``: the set's size and digest, and a key for each band."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in words.pieces(batch, "text"):
                hashes, at = words.word_hashes(texts)
                sets = [words.shingles(hashes[a:b], ngram) for a, b in zip(at[:-1], at[1:])]
                sizes = np.array([len(s) for s in sets])
                owner = np.repeat(np.arange(len(sets)), sizes)
                table = sketches(np.concatenate(sets), owner, len(sets), bands * rows).reshape(-1, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), table.shape[:2])
                for k in range(rows):
                    keys = words.mixed(keys * np.uint64(3) + table[:, :, k])
                keys = keys[sizes > 0].reshape(-1).view(np.int64)
                ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "node": pa.array([_digest(s) for s in sets], pa.int64()),
                        "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                    }
                )

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(work, "doc_id long, n_shingles long, node long, bands array<long>")


def _digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _shingle_sets(texts: DataFrame, ngram: int) -> DataFrame:
    """``(node, shingles)`` of ``texts(node, text)``; texts of another node, under a repeated id, go."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts_ in words.pieces(batch, "text"):
                hashes, at = words.word_hashes(texts_)
                sets = [words.shingles(hashes[a:b], ngram) for a, b in zip(at[:-1], at[1:])]
                own = [(n, s.view(np.int64)) for n, s in zip(part.column("node").to_pylist(), sets) if n == _digest(s)]
                yield pa.record_batch(
                    {"node": pa.array([n for n, _ in own], pa.int64()), "shingles": pa.array([s for _, s in own], pa.list_(pa.int64()))}
                )

    return texts.mapInArrow(work, "node long, shingles array<long>").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(a, "a").join(b, "b")
    least = F.least(F.size("sa"), F.size("sb")) * 100 >= percent * F.greatest(F.size("sa"), F.size("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(least).where(common * 100 >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _contested(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``(node, root, apart)`` of the nodes in buckets that hold several components.

    ``apart`` marks nodes outside the most common component of such a bucket.
    """
    placed = written(buckets.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "placed")
    split = placed.groupBy("key").agg(F.min("root").alias("r0"), F.max("root").alias("r1"), F.mode("root").alias("main"), F.count("*").alias("n"))
    split = split.where("r0 < r1 and n > 2").select("key", "main")
    return written(placed.join(split, "key").groupBy("node", "root").agg(F.max(F.expr("root <> main")).alias("apart")), "contested")


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components, one of them apart, that can be similar enough.

    Put all shingles in order, the rarest first. Two sets that overlap enough share one of the first
    few of each: with none of those in common, too few would be left. So only these few are looked up.
    They are rare, unlike the passages that brought many unlike nodes into one bucket.
    """
    each = nodes.join(sets, "node").select("node", "root", "apart", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    order = Window.partitionBy("node").orderBy("held", "shingle")
    # What no other node holds comes first and takes its places.
    place = F.row_number().over(order) + F.col("n") - F.count("*").over(Window.partitionBy("node"))
    first = each.join(shared, "shingle").withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    first = written(first.select("shingle", "node", "root", "apart", "n", "place"), "rare-shingles")
    x, y = (first.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "apart", "n", "place")]) for side in "xy")
    other = F.expr("root_x <> root_y and (not apart_y or node_x < node_y)")
    sized = F.least("n_x", "n_y") * 100 >= percent * F.greatest("n_x", "n_y")
    # At the first shingle that a pair has in common, enough must follow in both.
    follow = (F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y")) + 1) * (100 + percent) >= (F.col("n_x") + F.col("n_y")) * percent
    pairs = x.where("apart_x").join(y, (x["shingle"] == y["shingle"]) & other & sized & follow)
    return pairs.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram: int = 5,
    percent: int = 80,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when 100 * intersection >= ``percent`` * union of their shingle sets, and
    ``component_id`` is the smallest id reachable by links. ``kept`` marks the document with that
    id. A document without words has no shingles, links with nothing and is kept. Equal rows get
    equal results; a document with a null id takes part, and is kept only if no other id is there.
    """
    marks = written(fingerprints(docs, id_col, text_col, ngram, bands, rows), "fingerprints")
    keyed = marks.where("n_shingles > 0").select("node", F.explode("bands").alias("key"))

    # One of four orders by the key's bits, so that a group's buckets share few, but not one leader.
    turn = F.expr("shiftleft(key & 3L, 61) ^ node")
    shared = keyed.groupBy("key").agg(F.min(turn).alias("low"), F.max(turn).alias("high")).where("low < high")
    buckets = written(keyed.join(shared, "key").select("key", "node", F.expr("shiftleft(key & 3L, 61) ^ low").alias("leader")).distinct(), "buckets")

    chosen = marks.join(buckets.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = columns.join(chosen, columns["doc_id"].eqNullSafe(chosen["doc_id"])).select("node", "text")
    sets = written(_shingle_sets(texts, ngram), "shingles")

    pairs = buckets.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    links = written(_confirmed(pairs.distinct(), sets, percent), "links")
    roots = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))

    # A bucket's nodes that its leader has not joined may still be similar to others there.
    more = written(_confirmed(_sharing_rare_shingles(_contested(buckets, roots), sets, percent), sets, percent), "links")
    if not more.isEmpty():
        roots = components(links.union(more).select(F.col("a").alias("u"), F.col("b").alias("v")))

    grouped = marks.join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    empty = grouped.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = grouped.where("n_shingles > 0").join(least, "root").select("doc_id", "n_shingles", "component_id").union(empty)
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
