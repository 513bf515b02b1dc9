"""Approximate nearest neighbours by directed graphs, one for each shard of the vectors.

A graph is built by inserting vectors: a greedy search from the entry points
proposes neighbours, and pruning keeps a near one only if no kept neighbour is
much closer to it, so edges point in different directions.  A query runs a beam
search in every shard, and the best of all shards are returned.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import shared_dir

DEGREE = 32
BEAM = 64
#: Edges kept despite a detour: how much shorter a detour must be to replace an edge (squared distances).
RELAXATION = 1.2**2
ENTRIES = 16
SHARD_ROWS = 8192
BATCH = 512
#: Nodes that a search step expands for each query.
WIDTH = 4
QUERIES_AT_ONCE = 1 << 16


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, squared distances) of the nearest nodes found for each query, nearest first; -1 where there are fewer."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    norms = (points**2).sum(axis=1)
    away = lambda who, nodes: norms[nodes] - 2 * np.einsum("qkd,qd->qk", points[nodes], queries[who])
    seen = np.zeros((n, len(points) + 1), bool)
    nodes = np.full((n, beam), -1)
    near = np.full((n, beam), np.inf, np.float32)
    k = min(len(entries), beam)
    nodes[:, :k], seen[:, entries] = entries[:k], True
    near[:, :k] = away(np.arange(n), nodes[:, :k])
    done = nodes < 0
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active], np.inf, near[active])
        pick = np.argpartition(waiting, WIDTH, axis=1)[:, :WIDTH]
        chosen = np.where(np.isfinite(np.take_along_axis(waiting, pick, 1)), np.take_along_axis(nodes[active], pick, 1), -1)
        done[active[:, None], pick] = True
        found = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        new = (found >= 0) & ~seen[active[:, None], found]
        found = np.where(new, found, -1)
        seen[active[:, None], found] = True
        far = np.where(new, away(active, found), np.inf)
        all_near = np.concatenate([near[active], far], axis=1)
        order = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], axis=1), order, 1) | (nodes[active] < 0)
        active = active[~done[active].all(axis=1)]
    return nodes, near + (queries**2).sum(axis=1)[:, None] * (rows >= 0)


def prune(points: np.ndarray, own: np.ndarray, nodes: np.ndarray, degree: int) -> np.ndarray:
    """Diverse neighbours of the nodes ``own`` among the candidates ``nodes`` (a row each, -1 for none)."""
    nodes = np.sort(np.where(nodes == own[:, None], -1, nodes), axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    places = points[nodes]
    away = np.where(nodes >= 0, ((places - points[own][:, None]) ** 2).sum(axis=2), np.inf)
    norms = (places**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * places @ places.transpose(0, 2, 1)
    kept = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for k in range(degree):
        best = away.argmin(axis=1)
        alive = np.isfinite(away[rows, best])
        if not alive.any():
            break
        kept[alive, k] = nodes[rows, best][alive]
        covered = RELAXATION * between[rows, best] <= away
        covered[rows, best] = True
        away[covered] = np.inf
    return kept


def build_graph(points: np.ndarray, entries: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each node, -1 where there are fewer than ``degree``."""
    n = len(points)
    edges = np.full((n, degree), -1)
    order = np.concatenate([entries, np.setdiff1d(np.random.default_rng(0).permutation(n), entries, assume_unique=True)])
    rounds, at = [], 0
    while at < n:
        step = min(BATCH, max(len(entries), at))
        rounds.append(order[at : at + step])
        at += step
    # A second pass links vectors that came early to those that came late.
    for own in rounds + [order[i : i + BATCH] for i in range(0, n, BATCH)]:
        found, _ = beam_search(points, edges, entries, points[own], beam)
        edges[own] = prune(points, own, np.concatenate([found, edges[own]], axis=1), degree)
        source, target = np.repeat(own, degree), edges[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        away = ((points[source] - points[target]) ** 2).sum(axis=1)
        by_target = np.lexsort((away, target))
        source, target = source[by_target], target[by_target]
        first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else np.zeros(0, int)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        near = place < 2 * degree
        hubs, row = np.unique(target, return_inverse=True)
        back = np.full((len(hubs), 2 * degree), -1)
        back[row[near], place[near]] = source[near]
        for i in range(0, len(hubs), BATCH):
            part = hubs[i : i + BATCH]
            edges[part] = prune(points, part, np.concatenate([edges[part], back[i : i + BATCH]], axis=1), degree)
    return edges


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, v, size) of vectors that have a direction: not null, not zero, and every component a finite number."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(vec_id).alias("id"), values.alias("v"), F.size(vector).alias("size")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` nearest other vectors found, by largest cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; ties go to the smaller id.  Null
    or zero vectors and those with null or non-finite components take no part,
    nor do rows with a null id; vectors of different lengths never meet.  Equal
    vectors are indexed once, with their ``k + 1`` smallest ids, which is all
    that a query can need of them.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    by_value = Window.partitionBy("v").orderBy("id")
    distinct = (
        usable(vectors, vec_id, vector)
        .distinct()
        .withColumn("place", F.row_number().over(by_value))
        .where(F.col("place") <= k + 1)
        .groupBy("v", "size")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .checkpoint()
    )
    shards = max(1, ceil(distinct.count() / SHARD_ROWS))
    asked = usable(queries, vec_id, vector).distinct()
    blocks = max(1, ceil(asked.count() / QUERIES_AT_ONCE))

    def index(table: pa.Table) -> pa.Table:
        points = unit(matrix(table.column("v")))
        middle = int((points @ points.mean(axis=0)).argmax())
        others = np.random.default_rng(1).permutation(len(points))
        entries = np.concatenate([[middle], others[others != middle]])[:ENTRIES]
        edges = build_graph(points, entries)
        entry = np.zeros(len(points), bool)
        entry[entries] = True
        return pa.table(
            {
                **{c: table.column(c) for c in ("shard", "size")},
                "v": table.column("v").cast(pa.list_(pa.float64())),
                "ids": table.column("ids").cast(pa.list_(pa.int64())),
                "node": np.arange(len(points)),
                "entry": entry,
                "edges": pa.array(list(edges), pa.list_(pa.int64())),
            }
        )

    built = (
        distinct.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)))
        .repartition(4 * shards, "size", "shard")
        .groupBy("size", "shard")
        .applyInArrow(index, "shard long, size int, v array<double>, ids array<long>, node long, entry boolean, edges array<long>")
        .checkpoint()
    )

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(graph) and len(block):
            graph = graph.sort_by("node")
            exact, edges = matrix(graph.column("v")), matrix(graph.column("edges")).astype(np.int64)
            points, ids = unit(exact), graph.column("ids").to_pylist()
            lengths = np.linalg.norm(exact, axis=1)
            entries = np.flatnonzero(graph.column("entry").to_numpy())
            asked, names = matrix(block.column("v")), block.column("id").to_pylist()
            for at in range(0, len(asked), BATCH):
                part = asked[at : at + BATCH]
                nodes, _ = beam_search(points, edges, entries, unit(part), 2 * BEAM)
                cosine = np.einsum("qkd,qd->qk", exact[nodes], part) / (lengths[nodes] * np.linalg.norm(part, axis=1)[:, None])
                for name, near, scores in zip(names[at : at + BATCH], nodes.tolist(), cosine.tolist()):
                    best = sorted((-s, i) for node, s in zip(near, scores) if node >= 0 for i in ids[node] if i != name)[:k]
                    found["query_id"] += [name] * len(best)
                    found["vec_id"] += [i for _, i in best]
                    found["score"] += [-s for s, _ in best]
        return pa.table({c: pa.array(v, pa.float64() if c == "score" else pa.int64()) for c, v in found.items()})

    every = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    keys = ["size", "shard", "block"]
    sent = every(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "shard", shards)
    hits = every(built, "block", blocks).groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
