"""Groups of near-duplicate vectors, found by how often their one-dimensional projections collide.

Vectors are projected on many directions, and each joins the sorted lists of those few in
which it lies furthest out, where lists are thin. In each list a vector looks through the
window around its own projection. A pair that meets in enough windows is compared exactly.
Directions are sums of one from each of two small families, so their number grows with the table
while a vector is only multiplied with the families.

A list is handled in blocks of limited size. A block reports how many links each vector has and one
chain of links through every group, never all pairs; each pair counts in the first list
where it meets. Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.components import connected_components
from pledgeflow.operators.lookup import bounded
from pledgeflow.session import cut_lineage, spread
from pledgeflow.sources.tables import read_table

#: Vectors of one list that are compared with each other, or with as many others, in one step.
BLOCK = 2048
#: Share of pairs exactly at the threshold that must meet often enough.
RECALL = 0.95
#: Vectors a list should hold on average, and the largest family of directions.
LIST_SIZE, MAX_FAMILY = 256, 2048

_STEP = 64
_NODE = "node bigint, copies bigint, lists array<int>, heights array<float>, embedding array<float>"


class Projections(NamedTuple):
    """Two families of directions, the lists each vector joins, and what counts as meeting."""

    first: np.ndarray
    second: np.ndarray
    joined: int
    window: float
    collisions: int

    def furthest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lists, projections) of the directions in which each unit vector lies furthest out, by list."""
        a, b = vectors @ self.first, vectors @ self.second
        # The largest sums only have terms among the largest of each family.
        i, j = (np.argpartition(-s, self.joined - 1, 1)[:, : self.joined] for s in (a, b))
        sums = np.take_along_axis(a, i, 1)[:, :, None] + np.take_along_axis(b, j, 1)[:, None, :]
        sums = sums.reshape(len(vectors), -1)
        best = np.argpartition(-sums, self.joined - 1, 1)[:, : self.joined]
        lists = np.take_along_axis(i, best // self.joined, 1) * self.second.shape[1]
        lists += np.take_along_axis(j, best % self.joined, 1)
        order = np.argsort(lists, 1)
        heights = np.take_along_axis(sums, best, 1) / sqrt(2)
        return np.take_along_axis(lists, order, 1), np.take_along_axis(heights, order, 1)


def _meetings(lists: np.ndarray, heights: np.ndarray, other_lists: np.ndarray, other_heights: np.ndarray, window: float):
    """(number of windows, first list) in which each row meets each other row."""
    count = np.zeros((len(lists), len(other_lists)), np.int16)
    first = np.full(count.shape, np.iinfo(np.int32).max, np.int32)
    for t in range(lists.shape[1]):
        same = other_lists[None] == lists[:, t, None, None]
        met = (same & (np.abs(other_heights[None] - heights[:, t, None, None]) <= window)).any(2)
        count += met
        first = np.minimum(first, np.where(met, lists[:, t, None], first))
    return count, first


def calibrated(vectors: int, dimensions: int, threshold: float, recall: float = RECALL) -> Projections:
    """Projections for so many ``vectors``; the least number of meetings is measured on drawn pairs.

    The pairs have exactly the cosine ``threshold``. Vectors join more lists until the share
    ``recall`` of these pairs meets at least once; then the highest count that keeps it is taken.
    """
    family = min(MAX_FAMILY, max(16, 1 << ceil(log2(max(1, sqrt(8 * vectors / LIST_SIZE))))))
    rng = np.random.default_rng(12)
    first, second = rng.standard_normal((2, dimensions, family))
    x, y = rng.standard_normal((2, 1000, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = threshold * x + sqrt(1 - threshold**2) * y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    # Projections of such a pair differ by a normal variable; the window holds two deviations.
    window = 2 * sqrt(2 - 2 * threshold)
    for joined in range(8, family + 1, 4):
        tried = Projections(first, second, joined, window, 1)
        (lists, heights), (others, other_heights) = tried.furthest(x), tried.furthest(y)
        counts = [
            _meetings(lists[k : k + 1], heights[k : k + 1], others[k : k + 1], other_heights[k : k + 1], window)[0][0, 0]
            for k in range(len(x))
        ]
        enough = int(np.quantile(counts, 1 - recall, method="lower"))
        if enough:
            return tried._replace(collisions=enough)
    return tried


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = _matrix(column, np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _listed(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            lists, heights = shared.value.furthest(_unit(part.column("embedding")))
            columns = [
                part.column("node"),
                part.column("copies"),
                pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32())),
                pa.array(list(heights.astype(np.float32)), pa.list_(pa.float32())),
                part.column("embedding"),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "lists", "heights", "embedding"])


def _block_links(key: tuple, rows: pa.Table, shared, threshold: float) -> pa.Table:
    """(node, links, root): links of each node found in one block or between two, and the least node linked."""
    here, one, other = (k.as_py() for k in key)
    space: Projections = shared.value
    rows = rows.sort_by([("height", "ascending"), ("node", "ascending")])
    height, nodes, copies, block = (rows[c].to_numpy() for c in ("height", "node", "copies", "block"))
    lists, heights = _matrix(rows["lists"], np.int32), _matrix(rows["heights"], np.float32)
    vectors = _unit(rows["embedding"])
    linked = np.zeros((len(nodes), len(nodes)), bool)
    for a in range(0, len(nodes), _STEP):
        b = min(a + _STEP, len(nodes))
        end = int(np.searchsorted(height, height[b - 1] + space.window, "right"))
        count, first = _meetings(lists[a:b], heights[a:b], lists[a:end], heights[a:end], space.window)
        found = (count >= space.collisions) & (first == here)
        if one != other:
            found &= block[a:b, None] != block[None, a:end]
        i, j = np.nonzero(np.triu(found, 1))
        near = np.einsum("ij,ij->i", vectors[a + i], vectors[a + j]) >= threshold
        linked[a + i[near], a + j[near]] = True
    linked |= linked.T
    some = np.flatnonzero(linked.any(1))
    linked, nodes, copies = linked[np.ix_(some, some)], nodes[some], copies[some]
    roots = nodes
    while len(nodes):
        lower = np.minimum(roots, np.where(linked, roots[None], np.iinfo(np.int64).max).min(1))
        if (lower == roots).all():
            break
        roots = lower
    return pa.table({"node": nodes, "links": (linked @ copies).astype(np.int64), "root": roots})


def vector_links(vectors: DataFrame, threshold: float = 0.9, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) with its near duplicates.

    Returns vec_id; n_links (other vectors found whose cosine is at least ``threshold``, in
    double precision); component_id (the smallest vec_id reachable by links); kept (whether that
    is its own). About the share ``recall`` of pairs at the threshold is found, and more of
    closer ones; equal vectors always are. Vectors that are null, zero, of another length
    than most or with null or non-finite parts are linked with nothing. Rows with a null
    vec_id are left out.
    """
    spark = vectors.sparkSession
    parts = F.col("embedding")
    usable = F.forall(parts, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(parts, lambda v: v != 0)
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<float>"))
    prints = [F.xxhash64(parts).alias("h1"), F.xxhash64(F.lit(1), parts).alias("h2")]
    same = ["h1", "h2"]
    good = rows.where(usable).select("vec_id", "embedding", *prints)
    nodes = good.groupBy(*same).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")
    )
    nodes = cut_lineage(spread(nodes))
    size, length = nodes.agg(F.count(F.lit(1)), F.mode(F.size("embedding"))).first()
    space = calibrated(size, length or 1, threshold, recall)
    shared = spark.sparkContext.broadcast(space)
    placed = nodes.where(F.size("embedding") == (length or 1)).select("node", "copies", "embedding")
    placed = cut_lineage(placed.mapInArrow(lambda b: _listed(b, shared), _NODE))
    # Pairs that meet often enough first meet in none of their last lists.
    tried = space.joined - space.collisions + 1
    members = placed.select("*", F.posexplode(F.slice("lists", 1, tried)).alias("at", "list"))
    members = members.withColumn("height", F.element_at("heights", F.col("at") + 1)).drop("at")
    crowded = members.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    members = members.join(bounded(crowded), "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = members.groupBy("list", "low", "high").applyInArrow(
        lambda key, table: _block_links(key, table, shared, threshold), "node bigint, links bigint, root bigint"
    )
    found = cut_lineage(found)
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    judged = nodes.select(*same, "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    judged = judged.select(
        *same,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = good.select("vec_id", *same).join(judged, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return vector_links(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
