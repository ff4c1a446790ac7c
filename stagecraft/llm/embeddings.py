"""Near-duplicate vectors by cosine, through an inverted index with product quantisation.

Unit vectors are put on the list of their nearest centre, and what is left of each is coded in a few
subspaces. A vector is compared with the lists that can hold a neighbour: those whose dividing plane
lies within reach. A neighbour lies up to the search radius away, but of that, only about one part in
the square root of the dimensions points at any one plane; reach is several times that part, and never
more than the radius. Within a list, distances are read from a table per query, plus the code's own
error, so that no neighbour is lost there, and the exact cosine decides.

The number of lists grows with the vectors, so that a list stays short and a vector is compared with
about as many others whatever the table's size.

Equal vectors are one node with a count. Lists are cut into blocks, so a crowded list is spread over
many tasks, and a task returns counts and one edge for each vector, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.components import components
from stagecraft.llm.tables import written


ROWS = 1024  # vectors whose distances to all centres are held at once
MOST_LISTS = 4096


@dataclass(frozen=True)
class Index:
    """The lists' centres, and for each subspace the codes' vectors."""

    centres: np.ndarray
    codes: list[np.ndarray]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distances to all centres, and the nearest."""
        d = np.sqrt(np.maximum(1 - 2 * x @ self.centres.T + (self.centres**2).sum(axis=1), 0))
        return d, d.argmin(axis=1)

    def coded(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each residual's code, and how far the code's vector is from it."""
        out, error, at = np.zeros((len(rest), len(self.codes)), dtype=np.uint8), np.zeros(len(rest)), 0
        for j, book in enumerate(self.codes):
            part = rest[:, at : at + book.shape[1]]
            d = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
            out[:, j] = d.argmin(axis=1)
            error += np.maximum(d.min(axis=1), 0)
            at += book.shape[1]
        return out, np.sqrt(error)


def _means(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means, started from spread-out rows; a centre that loses all rows stays."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        square = (centres**2).sum(axis=1)
        near = np.concatenate([(square - 2 * x[i : i + ROWS] @ centres.T).argmin(axis=1) for i in range(0, len(x), ROWS)])
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        n = np.bincount(near, minlength=len(centres))
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


def fit(x: np.ndarray, lists: int, subspaces: int, codes: int) -> Index:
    centres = _means(x, lists)
    index = Index(centres, [])
    rest = x - centres[np.concatenate([index.nearest(x[i : i + ROWS])[1] for i in range(0, len(x), ROWS)])]
    parts = np.array_split(rest, min(subspaces, x.shape[1]), axis=1)
    return Index(centres, [_means(p, codes) for p in parts])


def _compared(x: np.ndarray, y: np.ndarray, centre: np.ndarray, index: Index, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of queries ``x`` and one list's vectors ``y``."""
    code, error = index.coded(y - centre)
    radius = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    rest, far, at = x - centre, np.zeros((len(x), len(y))), 0
    for j, book in enumerate(index.codes):
        part = rest[:, at : at + book.shape[1]]
        table = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
        far += table[:, code[:, j]]
        at += book.shape[1]
    q, m = np.nonzero(far <= (radius + error) ** 2)
    near = np.concatenate([np.einsum("ij,ij->i", x[q[i : i + 65536]], y[m[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    return q[near >= least], m[near >= least]


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.95,
    sample: int = 20_000,
    subspaces: int = 8,
    codes: int = 64,
    block: int = 2048,
    list_size: int = 64,
    reach: float = 4.0,
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when their cosine, in double precision, is ``least`` or more.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the vector with that
    id. Null and zero vectors, and those with a null or non-finite component or another length than
    most, link with nothing and are kept. The index is fitted on at most ``sample`` vectors and
    holds all, in lists of about ``list_size`` (longer beyond ``MOST_LISTS`` of them).

    ``reach`` is how far a vector looks past a dividing plane, in standard deviations of a neighbour's
    step towards it. No link can be missed with up to ``reach`` squared dimensions. With more, one in
    some 30,000 may be at the default of 4, if its vectors differ in no special direction.
    """
    columns = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    size = columns.agg(F.mode(F.when(F.size("vector") > 0, F.size("vector")))).first()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units = [], []
            for v in batch.column("vector"):
                x = np.array(v.as_py() if v.is_valid and len(v) == size else [0.0], dtype=float) + 0.0
                if np.isfinite(x).all() and x.any():
                    x = x / np.abs(x).max()
                    units.append((x / np.linalg.norm(x)).astype("<f8").tobytes())
                    nodes.append(xxhash.xxh3_64_intdigest(units[-1]) - 2**63)
                else:
                    units.append(None)
                    nodes.append(None)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "node": pa.array(nodes, pa.int64()), "unit": pa.array(units, pa.binary())})

    rows = written(columns.mapInArrow(read, "vec_id long, node long, unit binary"), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("n"), F.first("unit").alias("unit"))
    nodes = written(nodes, "vectors")
    fitted = [r[0] for r in nodes.orderBy(F.xxhash64("node")).limit(sample).select("unit").collect()]
    if fitted:
        x = np.frombuffer(b"".join(fitted), "<f8").reshape(len(fitted), -1)
        index = fit(x, max(1, min(MOST_LISTS, nodes.count() // list_size)), subspaces, codes)
        linked = written(_links(nodes, index, least, block, reach), "links")
    else:
        linked = rows.sparkSession.createDataFrame([], "node long, links long, root long")
    roots = components(linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
    counts = nodes.select("node", "n").join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    named = counts.join(roots, "node", "left").select("node", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    placed = rows.join(named, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "root")
    least_ids = placed.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("first"))
    out = placed.join(least_ids, "root", "left").select(
        "vec_id", "n_links", F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("first")).alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(nodes: DataFrame, index: Index, least: float, block: int, reach: float) -> DataFrame:
    """``(node, links, root)``: partial counts of linked vectors, and an edge to the block's component."""
    sent = nodes.sparkSession.sparkContext.broadcast(index)
    radius = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    margin = radius * min(1.0, reach / math.sqrt(index.centres.shape[1]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = sent.value.centres
        square = (centres**2).sum(axis=1)
        apart = np.sqrt(np.maximum(square[:, None] + square - 2 * centres @ centres.T, 1e-12))
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            x = np.frombuffer(b"".join(batch.column("unit").to_pylist()), "<f8").reshape(batch.num_rows, -1)
            d, home = sent.value.nearest(x)
            own = d[np.arange(len(x)), home]
            probed = (d**2 - own[:, None] ** 2) / (2 * apart[home]) <= margin
            probed[np.arange(len(x)), home] = True
            yield pa.record_batch(
                {
                    **{c: batch.column(c) for c in ("node", "n", "unit")},
                    "home": pa.array(home, pa.int32()),
                    "probes": pa.array([np.flatnonzero(p).astype(np.int32) for p in probed], pa.list_(pa.int32())),
                }
            )

    placed = written(nodes.mapInArrow(place, "node long, n long, unit binary, home int, probes array<int>"), "lists")
    # Blocks per list, so that neither the vectors of a block nor its queries outgrow a task.
    sizes = placed.groupBy("home").count().select(F.col("home").alias("list"), F.ceil(F.col("count") / block).alias("blocks"))
    queries = placed.select("node", "unit", F.explode("probes").alias("list"))
    asked = queries.groupBy("list").count().select("list", F.ceil(F.col("count") / block).alias("turns"))
    grid = F.broadcast(sizes.join(asked, "list"))  # at most a row for each centre
    held = placed.withColumnRenamed("home", "list").join(grid, "list").select(
        "list", F.pmod("node", "blocks").alias("block"), F.explode(F.expr("sequence(0L, turns - 1)")).alias("turn"), "node", "n", "unit"
    )
    asking = queries.join(grid, "list").select(
        "list", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.pmod(F.xxhash64("node"), "turns").alias("turn"), "node", F.lit(None).cast("long").alias("n"), "unit"
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x = np.frombuffer(b"".join(table.column("unit").to_pylist()), "<f8").reshape(table.num_rows, -1)
        node, query = table.column("node").to_numpy(), table.column("n").is_null().to_numpy()
        n = table.column("n").fill_null(0).to_numpy()[~query]
        asks, has, centre = node[query], node[~query], sent.value.centres[table.column("list")[0].as_py()]
        total, parent = np.zeros(len(asks), dtype=np.int64), {}

        def top(v: int) -> int:
            while parent.setdefault(v, v) != v:
                parent[v] = parent[parent[v]]
                v = parent[v]
            return v

        for i in range(0, len(asks), 256):
            q, m = _compared(x[query][i : i + 256], x[~query], centre, sent.value, least)
            other = asks[i + q] != has[m]
            q, m = q[other] + i, m[other]
            np.add.at(total, q, n[m])
            for a, b in zip(asks[q].tolist(), has[m].tolist()):
                a, b = top(a), top(b)
                parent[max(a, b)] = min(a, b)
        found = np.flatnonzero(total)
        ends = [(asks[i], total[i], top(int(asks[i]))) for i in found]
        ends += [(v, 0, top(v)) for v in set(parent) - set(asks[found].tolist())]
        return pa.table({"node": pa.array([e[0] for e in ends], pa.int64()), "links": pa.array([e[1] for e in ends], pa.int64()), "root": pa.array([e[2] for e in ends], pa.int64())})

    return held.union(asking).groupBy("list", "block", "turn").applyInArrow(compare, "node long, links long, root long")
