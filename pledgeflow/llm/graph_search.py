"""Approximate nearest neighbours by cosine over robust-pruned graphs.

Vectors are dealt into shards of bounded size. In each shard every vector becomes a node of
a directed graph: a greedy search for it proposes neighbours, and pruning keeps an edge
only if no kept neighbour is clearly nearer to its end, which leaves short and long edges.
A query walks each shard's graph from a few entry nodes, always keeping the best nodes
seen. The final order is by the exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pledgeflow.session import cut_lineage
from pledgeflow.sources.tables import read_table

NEIGHBOURS = 5
SHARD_VECTORS = 4096
QUERY_BLOCK = 1024
#: Edges of a node, nodes that a walk starts from, and nodes kept while walking for a new node and for a query.
DEGREE, ENTRIES, BEAM, QUERY_BEAM = 32, 48, 64, 160
#: An edge goes if a kept neighbour is this many times nearer to its end (squared distance).
RELAXATION = 1.44
#: Distances below this are noise in single precision, in which graphs are built and walked.
RESOLUTION = 1e-6


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query, best first, and their similarities.

    ``vectors`` and ``queries`` have length 1. Missing edges and missing results are -1.
    """
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    entries = np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # stands for a missing edge
    seen[:, entries] = True
    nodes = np.full((len(queries), beam), -1)
    likeness = np.full((len(queries), beam), -np.inf, np.float32)
    walked = np.ones((len(queries), beam), bool)
    fresh, values = np.tile(entries, (len(queries), 1)), queries @ vectors[entries].T
    while True:
        nodes = np.concatenate([nodes, fresh], axis=1)
        likeness = np.concatenate([likeness, values], axis=1)
        walked = np.concatenate([walked, np.isneginf(values)], axis=1)
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :beam]
        nodes, likeness, walked = nodes[rows, best], likeness[rows, best], walked[rows, best]
        following = np.argmin(walked, axis=1)[:, None]
        if walked[rows, following].all():
            return nodes, likeness
        stay = walked[rows, following]
        walked[rows, following] = True
        fresh = np.where(stay, -1, edges[nodes[rows, following][:, 0]])
        new = ~seen[rows, fresh]
        seen[rows, fresh] = True
        values = np.where(new, np.einsum("qrd,qd->qr", vectors[fresh], queries), -np.inf).astype(np.float32)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each node the kept ones of its ``candidates`` (-1 for none), nearest first, padded with -1."""
    near = np.einsum("nkd,nd->nk", vectors[candidates], vectors[nodes])
    by_id = np.argsort(candidates, axis=1)
    repeated = np.diff(np.take_along_axis(candidates, by_id, 1), axis=1, prepend=-2) == 0
    np.put_along_axis(repeated, by_id, repeated.copy(), 1)
    near[repeated | (candidates < 0) | (candidates == nodes[:, None])] = -np.inf
    # Each node ranks vectors at equal distance in an order of its own, so that together their edges reach all of them.
    own_order = (nodes[:, None] * 40503 + candidates * 9973) % 65521 / 65521 * RESOLUTION
    order = np.argsort(-near - own_order, axis=1, kind="stable")[:, : 3 * degree]
    rows = np.arange(len(nodes))[:, None]
    candidates, near = candidates[rows, order], near[rows, order]
    points = vectors[candidates]
    between = 1 - points @ points.transpose(0, 2, 1)
    alive, out, count = ~np.isneginf(near), np.full((len(nodes), degree), -1), np.zeros(len(nodes), np.int64)
    for k in range(candidates.shape[1]):
        kept = np.flatnonzero(alive[:, k] & (count < degree))
        out[kept, count[kept]] = candidates[kept, k]
        count[kept] += 1
        # Vectors too close to tell apart would all but one be pruned, and then never be reached.
        same = (1 - near[kept] < RESOLUTION) & (count[kept] < degree // 2)[:, None]
        alive[kept] &= same | (RELAXATION * between[kept, k] > 1 - near[kept])
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Edges (node, neighbour) of a graph over vectors of length 1."""
    n, random = len(vectors), np.random.default_rng(3)
    edges = random.integers(0, n, (n, degree))
    for _ in range(2):
        for part in np.array_split(random.permutation(n), n // 512 + 1):
            found, _ = beam_search(vectors, edges, vectors[part])
            edges[part] = robust_prune(vectors, part, np.concatenate([found, edges[part]], axis=1))
            # The new neighbours get an edge back, and are pruned in turn.
            ends, starts = edges[part].ravel(), np.repeat(part, degree)
            order = np.argsort(ends, kind="stable")[np.count_nonzero(ends < 0) :]
            ends, starts = ends[order], starts[order]
            targets, first, counts = np.unique(ends, return_index=True, return_counts=True)
            back = np.full((len(targets), min(int(counts.max(initial=0)), 2 * degree)), -1)
            place = np.arange(len(ends)) - np.repeat(first, counts)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = starts[fits]
            edges[targets] = robust_prune(vectors, targets, np.concatenate([edges[targets], back], axis=1))
    return edges


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _matrix(data: bytes, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(rows, -1)


def _graph_row(rows: pd.DataFrame, copies: int) -> pd.DataFrame:
    """One shard's graph: its vectors, their ids and the edges as bytes."""
    vectors = np.array(rows["vector"].tolist(), np.float64)
    ids = np.full((len(rows), copies), -1, np.int64)
    for row, known in enumerate(rows["ids"]):
        ids[row, : len(known)] = known
    edges = build_graph(_unit(vectors)).astype(np.int32)
    return pd.DataFrame(
        {"shard": [rows["shard"].iloc[0]], "n": [len(rows)], "vectors": [vectors.tobytes()], "ids": [ids.tobytes()], "edges": [edges.tobytes()]}
    )


def _nearest(graph: pd.Series, count: int) -> pd.DataFrame:
    """The ``count`` nearest vectors of one shard to each query of one block."""
    vectors, ids, edges = (_matrix(graph[name], kind, graph["n"]) for name, kind in (("vectors", float), ("ids", np.int64), ("edges", np.int32)))
    queries = np.array([list(vector) for vector in graph["query_vectors"]], np.float64)
    nodes, _ = beam_search(_unit(vectors), edges, _unit(queries), QUERY_BEAM)
    products = np.einsum("qkd,qd->qk", vectors[nodes], queries)
    scores = products / (np.linalg.norm(vectors, axis=1)[nodes] * np.linalg.norm(queries, axis=1)[:, None])
    scores[nodes < 0] = -np.inf
    # Single precision only led the walk. Of all nodes found, the nearest and their ties go on. One may be the query itself.
    least = -np.partition(-scores, min(count, scores.shape[1] - 1), axis=1)[:, min(count, scores.shape[1] - 1), None]
    asked, place = np.nonzero((scores >= least) & (nodes >= 0))
    members = ids[nodes[asked, place]]
    row, copy = np.nonzero(members != -1)
    found = pd.DataFrame(
        {"query_id": np.asarray(graph["query_ids"], np.int64)[asked[row]], "vec_id": members[row, copy], "score": scores[asked, place][row]}
    )
    found = found[found["vec_id"] != found["query_id"]]
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(count)[["query_id", "vec_id", "score"]]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, count: int = NEIGHBOURS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest other rows of every row where ``queries`` holds.

    Nearness is the cosine; ties go to the smaller id. Left out are null ids, and vectors
    that are null, zero, of another length than most, or hold null or non-finite numbers.
    Equal vectors are one node of a graph that keeps as many of their smallest ids as a
    result can need. Ids are not negative. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = cut_lineage(rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))))
    rows = rows.where(F.size("vector") == F.lit(rows.agg(F.mode(F.size("vector"))).first()[0]))

    smallest = Window.partitionBy("vector").orderBy("id")
    kept = rows.select("id", "vector").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= count + 1)
    distinct = cut_lineage(kept.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = distinct.count() // SHARD_VECTORS + 1

    def graph(group: pd.DataFrame) -> pd.DataFrame:
        return _graph_row(group, count + 1)

    graphs = cut_lineage(
        distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(graph, "shard bigint, n int, vectors binary, ids binary, edges binary")
    )
    asking = rows.where("asks")
    block = F.pmod(F.xxhash64("id"), F.lit(asking.count() // QUERY_BLOCK + 1))
    blocks = asking.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("q"))
    blocks = blocks.select(F.col("q.id").alias("query_ids"), F.col("q.vector").alias("query_vectors"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                yield _nearest(pair, count)

    # Spark sees how small the blocks are before they are repeated for every shard, and would broadcast all of them after it.
    found = blocks.hint("merge").join(graphs, "shard").mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
