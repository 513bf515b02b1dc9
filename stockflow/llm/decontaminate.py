"""Find short test items inside long documents.

Test items are put into partitions by their number of distinct shingles.  Each
partition has a MinHash sketch length: the lowest hashes of an item, one more
than an item of that size may miss at the wanted containment.  A document that
holds enough of an item thus always holds one hash of its sketch.  Documents
are probed once against all sketches; those with a hit hand over the shingles
that any item has, and the containment is then counted on the shingles' text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.text_blocks import Words, blocks

#: Slots of the membership maps that tasks receive: 8 MB each, however many items there are.
MAP_BITS = 26
SLOTS_PER_BITMAP = 1 << 15


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def membership_map(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for each slot that a hash of ``column`` falls into; its size is fixed."""
    slot = F.shiftrightunsigned(column, 64 - MAP_BITS) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    found = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for bucket, bits in rows.collect():
        at = (bucket - 1) * SLOTS_PER_BITMAP // 8
        found[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def holds(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = slots(hashes)
    return (found[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def item_shingles(items: DataFrame, item_id: str, item_text: str, words: int) -> DataFrame:
    """(item, shingle, hash): the distinct shingles of each item."""

    def split(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, texts in blocks(batch.column(1).to_pylist()):
                found = Words(texts)
                a, b, h = found.shingles(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(found.doc[a] + first)),
                        pa.array([found.text(x, y) for x, y in zip(a, b)], pa.string()),
                        pa.array(h.view(np.int64)),
                    ],
                    ["item", "shingle", "hash"],
                )

    kind = items.schema[item_id].dataType.simpleString()
    source = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    return source.mapInArrow(split, f"item {kind}, shingle string, hash long").distinct()


def sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """The sketch of each item: its lowest hashes, as many as its size partition asks for."""
    by_item = Window.partitionBy("item")
    upper = F.pow(F.lit(2.0), F.ceil(F.log2("n")))
    ranked = shingles.withColumns(
        {"n": F.count("*").over(by_item), "place": F.row_number().over(by_item.orderBy("hash", "shingle"))}
    )
    missing = F.floor(upper * (1 - threshold) + 1e-9)
    return ranked.where(F.col("place") <= missing + 1).select("item", "hash")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``threshold``.

    Returns ``doc_id``, ``item_id``, ``shared`` and ``item_shingles`` (numbers of
    distinct shingles) and ``containment``.  Case and punctuation don't count.
    A text with fewer words than a shingle is one shingle and only matches a
    text of just these words.  Null and empty texts match nothing, rows with a
    null id are left out, and repeated rows count once.
    """
    spark = docs.sparkSession
    wanted = item_shingles(items, item_id, item_text, words).cache()
    sent = spark.sparkContext.broadcast(
        (membership_map(sketches(wanted, threshold), "hash"), membership_map(wanted, "hash"))
    )

    def probe(batches):
        sketched, known = sent.value
        for batch in batches:
            ids = batch.column(0)
            for first, texts in blocks(batch.column(1).to_pylist()):
                found = Words(texts)
                a, b, h = found.shingles(words)
                candidates = np.unique(found.doc[a[holds(sketched, h)]])
                hit = np.flatnonzero(np.isin(found.doc[a], candidates) & holds(known, h)) if len(candidates) else []
                rows = sorted({(int(found.doc[a[i]]), found.text(a[i], b[i])) for i in hit})
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r[0] + first for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string())],
                    ["doc", "shingle"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    held = source.mapInArrow(probe, f"doc {kind}, shingle string")
    sizes = wanted.groupBy("item").agg(F.count("*").alias("item_shingles"))
    return (
        held.join(wanted.select("item", "shingle"), "shingle")
        .groupBy("doc", "item")
        .agg(F.count_distinct("shingle").alias("shared"))
        .join(sizes, "item")
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= threshold)
        .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "shared", "item_shingles", "containment")
    )
