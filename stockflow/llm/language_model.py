"""Score texts by a bigram model with stupid backoff.

Texts are put into blocks.  A block counts its own words and pairs of words,
and sends each distinct one once, with its number, to the part of the count
table that its hash belongs to.  The parts add the numbers up and send them
back in the same order, so a block can score its texts without the keys.
However frequent a word is, it takes one entry for each block.

A pair that the collection has scores by its share of the first word's
occurrences, another one by a discounted share of the second word.  The texts
that are scored are counted too, so each of their pairs has a count.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text_blocks import STEP, Words, blocks, mix

BACKOFF = 0.4
BLOCK_CHARS = 1 << 22
#: Bytes of text for each part of the count table.
PART_BYTES = 1 << 23
#: Keys that stand for any word, and for the start of a text.
ANY, START = np.uint64(0), np.uint64(1)


def small(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as their largest one needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def wide(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, all first bytes before all second ones, so that the shuffle can compress the leading zeros."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


class Grams:
    """Words and pairs of a block: sorted ``keys``, the number ``n`` of each, and their places for every word."""

    def __init__(self, texts: list[str]):
        found = Words(texts)
        count = len(found.hash)
        self.doc = found.doc
        self.opens = np.diff(found.doc, prepend=-1) != 0
        before = np.where(self.opens, START, np.roll(found.hash, 1))
        both = np.concatenate([found.hash, mix(found.hash * STEP + before)])
        keys, at, n = np.unique(both, return_inverse=True, return_counts=True)
        self.keys = np.concatenate([[ANY, START], keys])
        self.n = np.concatenate([[count, self.opens.sum()], n])
        self.word, self.pair = at[:count] + 2, at[count:] + 2

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The score of each word, from the collection's count of each key."""
        word, pair = counts[self.word], counts[self.pair]
        before = np.where(self.opens, counts[1], np.roll(word, 1))
        return np.where(pair > 0, np.log(pair / before), np.log(BACKOFF * word / max(1, counts[0])))


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probability of each text under the bigram counts of all of ``docs``.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum over the words,
    natural logarithm) and ``mean_log_score``.  Case and punctuation don't
    count.  A text without words, or null, has 0, 0 and null.  Rows keep their
    number, and repeated rows count as often as they occur.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = max(1, ceil((source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def split(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, own in blocks(batch.column(1).to_pylist(), BLOCK_CHARS):
                columns = [pa.array([number] * len(own), pa.int64()), pa.array(range(len(own)), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, batch.column(0).slice(first, len(own)), pa.array(own, pa.string())], ["block", "place", "doc", "text"]
                )
                number += 1

    def count_block(key, own):
        grams = Grams(own.sort_by("place").column("text").to_pylist())
        cuts = np.searchsorted(grams.keys, edges)
        keys, n = np.split(grams.keys, cuts), np.split(grams.n, cuts)
        some = [i for i in range(parts) if len(keys[i])]
        return pa.table(
            {
                "part": pa.array(some, pa.int64()),
                "block": pa.array([key[0].as_py()] * len(some), pa.int64()),
                "keys": pa.array([packed(keys[i]) for i in some], pa.binary()),
                "n": pa.array([small(n[i]) for i in some], pa.binary()),
            }
        )

    def add_up(key, own):
        keys = [unpacked(k) for k in own.column("keys").to_pylist()]
        n = np.concatenate([wide(x, len(k)) for x, k in zip(own.column("n").to_pylist(), keys)])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, n).astype(np.int64)[at]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table(
            {
                "block": own.column("block"),
                "part": own.column("part"),
                "size": pa.array([len(k) for k in keys], pa.int32()),
                "n": pa.array([small(x) for x in np.split(total, cuts)], pa.binary()),
            }
        )

    def score_block(key, own, counted):
        own, counted = own.sort_by("place"), counted.sort_by("part")
        grams = Grams(own.column("text").to_pylist())
        counts = np.concatenate([wide(n, k) for n, k in zip(counted.column("n").to_pylist(), counted.column("size").to_pylist())])
        sizes = np.bincount(grams.doc, minlength=len(own))
        sums = np.bincount(grams.doc, grams.scores(counts), minlength=len(own))
        return pa.table({"doc": own.column("doc"), "n_words": pa.array(sizes, pa.int64()), "log_score": pa.array(sums, pa.float64())})

    texts = source.mapInArrow(split, f"block long, place int, doc {kind}, text string").groupBy("block")
    counted = (
        texts.applyInArrow(count_block, "part long, block long, keys binary, n binary")
        .groupBy("part")
        .applyInArrow(add_up, "block long, part long, size int, n binary")
    )
    scored = texts.cogroup(counted.groupBy("block")).applyInArrow(score_block, f"doc {kind}, n_words long, log_score double")
    return scored.select(F.col("doc").alias(doc_id), "n_words", "log_score", (F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("mean_log_score"))
