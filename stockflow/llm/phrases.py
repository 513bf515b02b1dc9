"""Frequent phrases of a collection whose words occur together more often than apart.

Phrases are found by dynamic itemset counting.  The texts are dealt to shards,
which are scanned in turn, over and over.  At first only words are counted.  As
soon as both shorter parts of a phrase have reached the threshold, the phrase is
counted too, from the next scan on and until it has seen every shard once.  So
several lengths share a scan, and rare phrases are never counted.

Tasks look up which phrases have reached the threshold in a table of fixed size,
by their hashes.  Where hashes meet, a few more phrases are counted than needed.
A last scan counts all that were found by their words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.text_blocks import STEP, blocks, mix, powers
from stockflow.session import new_run_dir

BLOCK_CHARS = 1 << 22
SLOT_BITS = 24
#: Marks a slot in which no phrase has reached the threshold.
NEVER = 255
#: The low bits of a counted phrase's hash hold its length, and above it the scan that first counted it.
LENGTH_BITS, SINCE_BITS = 3, 8
LABEL_BITS = LENGTH_BITS + SINCE_BITS

_GAPS = re.compile(r"[.,;:!?\x0a-\x0d]")
#: Lower-cases A to Z, and turns tabs into spaces and what ends a piece into line ends.
_PLAIN = bytes(10 if _GAPS.match(chr(c)) else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(128)) + bytes(range(128, 256))


def slot_shift(slots: np.ndarray) -> np.uint64:
    """How far to shift a hash so that its leading bits name a slot."""
    return np.uint64(65 - len(slots).bit_length())


def unpacked(packed: bytes) -> np.ndarray:
    """The slots, which travel compressed, as most of them are empty."""
    return np.frombuffer(zlib.decompress(packed), np.uint8)


class Words:
    """The words of texts of one language, with their hashes; ``joined`` says which stand in one piece with the next."""

    def __init__(self, language: str, texts: list[str]):
        self.data = "\n".join([language, *texts, ""]).encode("utf-8", "replace").translate(_PLAIN)
        raw = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], (raw != 32) & (raw != 10), [False]])))
        body = len(language.encode("utf-8", "replace")) + 1
        edges = edges[np.searchsorted(edges, body) :]
        self.start, self.end = edges[::2], edges[1::2]
        up, down = powers(len(raw) + 1)
        running = np.concatenate([[np.uint64(0)], np.cumsum(raw * up[: len(raw)], dtype=np.uint64)])
        # Phrases of different languages have different hashes.
        self.hash = mix((running[self.end] - running[self.start]) * down[self.start] + mix(running[body : body + 1]))
        gaps = np.flatnonzero(raw == 10)
        self.joined = np.diff(np.searchsorted(gaps, self.start)) == 0

    def phrases(self, slots: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, first words, hashes, scan since which they count) of all phrases whose shorter parts have reached the threshold."""
        shift = slot_shift(slots)
        hashes = self.hash
        yield 1, np.arange(len(hashes)), hashes, np.zeros(len(hashes), np.uint8)
        since, joined = slots[hashes >> shift], self.joined
        for length in range(2, longest + 1):
            if len(since) < 2:
                break
            known = since < NEVER
            first = np.flatnonzero(known[:-1] & known[1:] & joined)
            found = mix(hashes[first] * STEP + self.hash[first + length - 1])
            counts_since = np.maximum(since[first], since[first + 1])
            yield length, first, found, counts_since
            hashes, since = np.zeros(len(since) - 1, np.uint64), np.full(len(since) - 1, NEVER, np.uint8)
            # Another phrase may have marked the slot before this one was counted at all.
            hashes[first], since[first] = found, np.maximum(slots[found >> shift], counts_since)
            joined = joined[1:]

    def text(self, first: int, length: int) -> bytes:
        """The words of a phrase, joined by single spaces."""
        own = slice(first, first + length)
        return b" ".join(self.data[a:b] for a, b in zip(self.start[own], self.end[own]))


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for at, texts in blocks(batch.column(1).to_pylist(), BLOCK_CHARS):
            own: dict[str, list[str]] = {}
            for language, text in zip(languages[at:], texts):
                own.setdefault(language, []).append(text)
            for language, some in own.items():
                yield language, Words(language, some)


def count_phrases(docs: DataFrame, threshold: int, longest: int, shards: int, lang: str, text: str) -> DataFrame:
    """(lang, phrase, size, f) of all phrases that occur ``threshold`` times in a language, and of its words in all as the empty phrase."""
    spark = docs.sparkSession
    out = new_run_dir(spark, "phrases")
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    source.withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").parquet(f"{out}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{out}/texts")

    def scan(packed: bytes, now: int):
        def counted(batches):
            slots = unpacked(packed)
            for _, words in by_language(batches):
                keys = []
                for length, _, hashes, since in words.phrases(slots, longest):
                    # Words count from the first scan on; everything counts for one round of the shards.
                    due = since.astype(int) + shards > now
                    label = length + (since[due].astype(np.uint64) << np.uint64(LENGTH_BITS))
                    keys.append(hashes[due] >> np.uint64(LABEL_BITS) << np.uint64(LABEL_BITS) | label.astype(np.uint64))
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

        return texts.where(F.col("shard") == now % shards).select("lang", "text").mapInArrow(counted, "key long, n long")

    slots = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    length = F.col("key").bitwiseAND((1 << LENGTH_BITS) - 1)
    since = F.shiftright("key", LENGTH_BITS).bitwiseAND((1 << SINCE_BITS) - 1)
    now, opened, unfinished = 0, 0, None
    while now < opened + shards:
        found = scan(zlib.compress(slots, 1), now)
        if unfinished is not None:
            found = found.union(unfinished)
        found.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{out}/counts-{now}")
        counts = spark.read.schema("key long, n long").parquet(f"{out}/counts-{now}")
        now += 1
        # There are no more of these than slots.
        reached = counts.where(F.col("n") >= threshold).groupBy(F.shiftrightunsigned("key", int(slot_shift(slots))).alias("slot")).agg(F.min(length).alias("length")).toArrow()
        slot = reached.column("slot").to_numpy()
        new = slots[slot] == NEVER
        slots[slot[new]] = now
        if (reached.column("length").to_numpy()[new] < longest).any():
            opened = now
        unfinished = counts.where(since + shards > now)

    packed = zlib.compress(slots, 1)

    def spelled(batches):
        slots = unpacked(packed)
        for language, words in by_language(batches):
            rows = [(b"", 0, len(words.hash))]
            for size, first, hashes, _ in words.phrases(slots, longest):
                often = np.flatnonzero(slots[hashes >> slot_shift(slots)] < NEVER)
                _, at, n = np.unique(hashes[often], return_index=True, return_counts=True)
                rows += [(words.text(i, size), size, k) for i, k in zip(first[often[at]].tolist(), n.tolist())]
            phrase, size, n = zip(*rows)
            phrase = pa.array(phrase, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(rows)), phrase, pa.array(size, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])

    all_found = texts.select("lang", "text").mapInArrow(spelled, "lang string, phrase string, size int, n long")
    exact = all_found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where((F.col("f") >= threshold) | (F.col("size") == 0))
    exact.write.parquet(f"{out}/phrases")
    return spark.read.schema(exact.schema).parquet(f"{out}/phrases")


def collocations(
    docs: DataFrame,
    threshold: int = 100,
    longest: int = 5,
    top: int = 2000,
    within_percent: int = 100,
    shards: int = 3,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur at least ``threshold`` times, by score.

    Texts are lower-cased (A to Z) and split at ``. , ; : ! ?`` and line ends; a
    phrase is a run of words, separated by spaces or tabs, that no such sign
    parts.  Every occurrence counts, overlapping ones too.

    A phrase cut in two scores ``floor(1000 * a * n / (l * r))``, where it occurs
    ``a`` times, its parts ``l`` and ``r`` times, and the language has ``n`` words.
    The lowest-scoring cut counts, of equal ones the first.  A phrase that stands
    within a longer one is dropped if that occurs at least ``within_percent`` as
    often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go to the more frequent, then to the alphabetically first
    phrase.  Null texts are empty, and a null language reads as ``und``; repeated
    rows count again.  Further columns are ignored.
    """
    if not 2 <= longest < 1 << LENGTH_BITS or longest * shards >= NEVER:
        raise ValueError("phrases or rounds are too long")
    found = count_phrases(docs, threshold, longest, shards, lang, text)
    known = found.select("lang", "phrase", "f").where("size > 0")
    words = F.split("phrase", " ")
    run = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    phrases = found.where("size > 1").withColumn("words", words)

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("lang", "phrase", F.col("f").alias("a"), "k", run(F.lit(1), F.col("k")).alias("left"), run(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cut = cut.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    cut = cut.join(found.where("size = 0").select("lang", F.col("f").alias("n")), "lang")
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    cut = cut.withColumns({"above": exact("a") * exact("n") * 1000, "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", run(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer"))
    within = inner.join(known, ["lang", "phrase"]).where(exact("longer") * 100 >= exact("f") * within_percent)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(within, ["lang", "phrase"], "left_anti")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
