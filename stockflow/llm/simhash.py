"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within a distance have a value halfway between them.  So every
fingerprint emits all variants within half the distance, and fingerprints that
emit the same variant are linked.  Variants are shuffled by their leading bits:
a fingerprint is sent to each region of values that its variants reach, and its
variants in that region are listed there, sorted and matched.  The number of
leading bits follows the number of fingerprints, so a region keeps its size.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.session import shared_dir

SEED = 42
#: Variants that one region holds on average.
REGION_VARIANTS = 1 << 20
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of the text's word shingles; 0 if it has no words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in found])])
    span = min(words, len(found))
    ends = (starts[span:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), HASHES_AT_ONCE):
        pairs = zip(starts[i : i + HASHES_AT_ONCE].tolist(), ends[i : i + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """(doc, fp): the fingerprint of each document, as a signed long."""

    def compute(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc", "fp"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(compute, f"doc {kind}, fp long")


def masks(bits: int, most: int) -> np.ndarray:
    """Every value of ``bits`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def links_in_region(values: np.ndarray, region: int, region_bits: int, half: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a variant in a region, as one tree for each linked group."""
    low = 64 - region_bits
    top = np.uint64(region << low)
    rest = values & np.uint64((1 << low) - 1)
    used = np.bitwise_count((values ^ rest) ^ top)
    variants, owners = [], []
    for k in range(half + 1):
        own = np.flatnonzero(used == k)
        flips = masks(low, half - k)
        variants.append(((rest[own, None] | top) ^ flips).ravel())
        owners.append((own, len(flips)))
    variants = np.concatenate(variants)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return values[:0], values[:0]
    owner = np.concatenate([np.repeat(own, n) for own, n in owners])
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    hit = np.flatnonzero(shared[at] == variants)
    at, owner = at[hit], owner[hit]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    hub = np.repeat(owner[first], np.diff(np.append(first, len(at))))
    near = (np.bitwise_count(values[hub] ^ values[owner]) <= distance) & (hub != owner)
    pairs = np.unique(np.stack([hub[near], owner[near]], axis=1), axis=0)
    label = np.arange(len(values))
    while len(pairs):
        before = label.copy()
        least = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        for side in (0, 1):
            np.minimum.at(label, pairs[:, side], least)
        label = label[label]
        if (label == before).all():
            break
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that join all fingerprints of ``distinct`` within ``distance`` bits of each other."""
    if distance % 2 or not 0 <= distance <= 8:
        raise ValueError("distance must be even and at most 8")
    half = distance // 2
    variants = distinct.count() * sum(comb(64, k) for k in range(half + 1))
    region_bits = min(30, max(4, ceil(log2(max(variants, 1) / REGION_VARIANTS))))
    reach = F.array(*[F.lit(int(m)) for m in masks(region_bits, half)])
    home = F.shiftrightunsigned("fp", 64 - region_bits)

    def match(key, table):
        values = np.unique(table.column("fp").to_numpy().view(np.uint64))
        a, b = links_in_region(values, key[0].as_py(), region_bits, half, distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        distinct.select("fp", F.explode(F.transform(reach, lambda m: home.bitwiseXOR(m))).alias("region"))
        .groupBy("region")
        .applyInArrow(match, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the group.  A-Z are lower-cased, words are runs of anything
    but ASCII white space, and shingles of ``words`` words count as often as they
    occur; a shorter text is one shingle.  Null and empty texts have fingerprint
    zero and form a group like any other.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, doc_id, text, words).checkpoint()
    smallest = marked.groupBy("fp").agg(F.min("doc").alias("least"))
    groups = connected_components(near_links(smallest.select("fp"), distance))
    grouped = smallest.join(groups, smallest["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = grouped.join(names, "component").select("fp", "component_id")
    return marked.join(labels, "fp").select(
        F.col("doc").alias(doc_id), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
