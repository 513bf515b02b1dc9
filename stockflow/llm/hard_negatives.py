"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are exact inner products of whole numbers, found by table lookups.  The
components of an anchor are split into groups of eight, and a table holds the
sum of every subset of each group.  The candidates' components are stored bit by
bit: one byte of a bit plane says which of eight components have that bit, and
so names a subset.  Adding the looked-up sums plane by plane, and doubling
between planes, gives the whole product without a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard at most, and at least where that leaves tasks without work.
SHARD_ROWS, LEAST_ROWS = 1 << 16, 1 << 11
#: Anchors that meet a shard in one task.
ANCHOR_ROWS = 1 << 15
#: Anchors and candidates scored together, so that tables and scores stay in the processor's cache.
TILE, CHUNK = 128, 2048
NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, subset, anchor): the sum of each subset of each eight components; bit ``j`` of a subset is component ``j``."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    table = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for j in range(8):
        table[:, 1 << j : 2 << j] = table[:, : 1 << j] + parts[:, j, None]
    return table


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """(plane, group, row): the bits of each eight components as a byte, from the sign's plane down."""
    planes = int(max(vectors.max(), -vectors.min() - 1, 0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> b & 1).astype(bool), axis=1, bitorder="little").T for b in range(planes)[::-1]])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(row, anchor): the product of each candidate row with each anchor."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for number, plane in enumerate(planes):
        total += total
        for table, subset in zip(sums, plane):
            np.take(table, subset, axis=0, out=found, mode="clip")
            total += found
        if number == 0:  # The sign's plane counts negatively.
            np.negative(total, out=total)
    return total


class Rows:
    """Ids, labels and components of a group of rows in order of their ids, each id once."""

    def __init__(self, table: pa.Table):
        column = table.column("v").combine_chunks()
        vectors = column.flatten().to_numpy().reshape(len(table), -1)
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        self.order, self.ids, self.labels = order, ids[order], labels[order]
        self.vectors = np.pad(vectors[order], ((0, 0), (0, -vectors.shape[1] % 8)))


def scored(anchors: Rows, rows: Rows) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """(anchors, rows, their scores), for a tile of anchors and a chunk of rows at a time."""
    largest = [int(np.abs(x.vectors.astype(float)).max(initial=0)) + 1 for x in (anchors, rows)]
    bound = anchors.vectors.shape[1] * largest[0] * largest[1]
    if bound * len(rows.ids) >= 1 << 62:
        raise OverflowError("components are too large for exact scores")
    planes = bit_planes(rows.vectors)
    for a in range(0, len(anchors.ids), TILE):
        tile = slice(a, a + TILE)
        sums = subset_sums(anchors.vectors[tile].astype(np.int32 if bound < 1 << 30 else np.int64))
        for c in range(0, len(rows.ids), CHUNK):
            chunk = slice(c, c + CHUNK)
            yield tile, chunk, inner_products(sums, planes[:, :, chunk])


class Best:
    """The first ``k`` rows of each anchor so far: higher scores first, ties by smaller id."""

    def __init__(self, anchors: int, rows: Rows, k: int):
        self.rows, self.k = rows, k
        self.keys = np.full((k, anchors), NONE)

    def add(self, tile: slice, chunk: slice, scores: np.ndarray, allowed: np.ndarray) -> None:
        # Score and place in one number; rows are in order of their ids.
        count = len(self.rows.ids)
        places = count - 1 - np.arange(count)[chunk]
        keys = np.where(allowed, scores * np.int64(count) + places[:, None], NONE)
        some = np.flatnonzero(allowed.any(axis=0))
        both = np.concatenate([self.keys[:, tile][:, some], keys[:, some]])
        self.keys[:, tile.start + some] = np.partition(both, -self.k, axis=0)[-self.k :]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor's place, row's id, score) of all rows kept."""
        k, anchor = np.nonzero(self.keys != NONE)
        score, place = np.divmod(self.keys[k, anchor], len(self.rows.ids))
        return anchor, self.rows.ids[len(self.rows.ids) - 1 - place], score


def whole_numbers(vectors: DataFrame, scale: int, vec_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, v, size) of the rows that take part, with every component as ``floor(scale * x)``."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("v"),
        F.size(vector).alias("size"),
    ).where("size > 0")


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels that score no more than it.

    A score is the inner product of the components as ``floor(scale * x)``.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    A row of another label is a hard negative if its score is between
    ``least_percent`` and ``most_percent`` of the positive's.  The first
    ``negatives`` are returned, ranked from 1; ties go to the smaller id, and
    where there are fewer, all are returned.

    Both tables need an id and a label that are whole numbers.  Rows with a null
    id or label, and vectors that are null, empty or hold a null or non-finite
    component take no part.  Of rows that share an id, the one with the smallest
    label, then the smallest vector counts.  Vectors of different lengths never
    meet.  Components so large that a score could pass 64 bits raise an error.
    Every anchor is scored against every row, in blocks; further columns are
    ignored.
    """
    rows = whole_numbers(vectors, scale, vec_id, vector, label)
    asked = whole_numbers(anchors, scale, vec_id, vector, label)
    count = rows.count()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, ceil(count / SHARD_ROWS), min(2 * tasks, ceil(count / LEAST_ROWS)))
    blocks = max(1, ceil(asked.count() / ANCHOR_ROWS))
    keys = ["size", "shard", "block"]
    dealt = lambda df, name, n: df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)))
    every = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    candidates = every(dealt(rows, "shard", shards), "block", blocks).repartition(shards * blocks, *keys).groupBy(*keys)
    meet = lambda df: candidates.cogroup(every(dealt(df, "block", blocks), "shard", shards).repartition(shards * blocks, *keys).groupBy(*keys))

    def near_positives(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            return positive_type.empty_table()
        own, asked = Rows(own), Rows(asked)
        best = Best(len(asked.ids), own, positives)
        for tile, chunk, scores in scored(asked, own):
            same = own.labels[chunk, None] == asked.labels[tile]
            best.add(tile, chunk, scores, same & (own.ids[chunk, None] != asked.ids[tile]))
        anchor, found, score = best.found()
        return pa.table([asked.ids[anchor], found, score], schema=positive_type)

    def near_negatives(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            return negative_type.empty_table()
        near = asked.column("near").combine_chunks()
        own, asked = Rows(own), Rows(asked)
        near = near.take(pa.array(asked.order)).to_pylist()
        limits = np.zeros((positives, 2, len(near)), np.int64)
        limits[:, 1] = -1  # An anchor with fewer positives allows nothing for the others.
        for a, known in enumerate(near):
            for p, positive in enumerate(known):
                limits[p, :, a] = -(-least_percent * positive["score"] // 100), most_percent * positive["score"] // 100
        best = [Best(len(near), own, negatives) for _ in range(positives)]
        for tile, chunk, scores in scored(asked, own):
            other = own.labels[chunk, None] != asked.labels[tile]
            for mine, (low, high) in zip(best, limits[:, :, tile]):
                mine.add(tile, chunk, scores, other & (low <= scores) & (scores <= high))
        parts = []
        for p, mine in enumerate(best):
            anchor, found, score = mine.found()
            positive = [near[a][p] for a in anchor]
            ids, high = ([x[c] for x in positive] for c in ("id", "score"))
            parts.append(pa.table([asked.ids[anchor], pa.array(ids, pa.int64()), found, pa.array(high, pa.int64()), score], schema=negative_type))
        return pa.concat_tables(parts)

    long = lambda *names: pa.schema([(n, pa.int64()) for n in names])
    positive_type = long("anchor_id", "positive_id", "positive_score")
    negative_type = long("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    spelled = lambda schema: ", ".join(f"{n} long" for n in schema.names)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    known = (
        meet(asked)
        .applyInArrow(near_positives, spelled(positive_type))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.array_sort(F.collect_list(F.struct("place", F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))).alias("near"))
    )
    hard = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        meet(asked.join(known, "id"))
        .applyInArrow(near_negatives, spelled(negative_type))
        .withColumn("rank", F.row_number().over(hard))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
