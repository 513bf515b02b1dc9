"""Remove byte strings of a given length that also start earlier in the collection.

Equal strings have their smallest short gram at the same place, so this gram is
an anchor that brings them together.  Anchors that occur once need no further
look.  The surroundings of the others are sorted column by column: each round
puts one more byte in front of every row, which updates the order of the rows
and the length that each has in common with the one before it.  Rows with enough
in common hold the same string, and all but the earliest lose it.

This is done inside each block of texts first.  A row that holds nothing new to
its block is settled there, so a passage that very many texts share reaches the
task of its anchor only about once for each block.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text_blocks import blocks, mix, powers

GRAM = 32
#: Longer strings would make the surroundings of an anchor too large to compare.
LONGEST = 4096
#: Bytes of text for each part that anchors are dealt to.
PART_BYTES = 1 << 23
BLOCK_CHARS = 1 << 21


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the smallest gram of every string of ``length`` bytes that lies in one text."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    running = np.concatenate([[np.uint64(0)], np.cumsum(data * up[: len(data)], dtype=np.uint64)])
    count = len(data) - GRAM + 1
    gram = mix((running[GRAM:] - running[:-GRAM]) * down[:count])
    # Hash and place in one number: the least one is the smallest hash, and of equal ones the leftmost.
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.arange(len(least))
    inside = start + length <= ends[np.searchsorted(ends, start, side="right")]
    places = np.unique(least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, gram[places]


def later_strings(rows: np.ndarray, age: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Whether the string at each column of each row also stands in an older row at that column.

    A row is in its text from column ``low`` to ``high``; ``age`` is smaller for
    older rows.
    """
    count, width = rows.shape
    columns = np.ascontiguousarray(rows.T)
    later = np.zeros((count, width - length + 1), bool)
    order, common = np.arange(count), np.zeros(count + 1, np.int16)
    never = np.iinfo(np.int64).max
    for column in range(width - 1, -1, -1):
        sign = columns[column][order]
        moved = np.argsort(sign, kind="stable")
        sign = sign[moved]
        # What two rows have in common is the least of what all rows between them had.
        between = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        kept = np.minimum.reduceat(common, between)[::2] if count > 1 else common[:0]
        common = np.concatenate([[0], np.where(sign[1:] == sign[:-1], kept + 1, 0), [0]]).astype(np.int16)
        order = order[moved]
        if column <= width - length:
            opens = np.flatnonzero(common[:-1] < length)
            whole = (low[order] <= column) & (column + length <= high[order])
            own = np.where(whole, age[order], never)
            oldest = np.repeat(np.minimum.reduceat(own, opens), np.diff(np.append(opens, count)))
            later[order, column] = whole & (own > oldest)
    return later


def by_age(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each row that grows with its text's id and its place in it; equal places have equal numbers."""
    order = np.lexsort((starts, docs))
    newer = (np.diff(docs[order]) != 0) | (np.diff(starts[order]) != 0)
    age = np.empty(len(docs), np.int64)
    age[order] = np.concatenate([[0], np.cumsum(newer)])
    return age


def settled(rows: np.ndarray, age: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Whether every string of a row also stands in an older row around the same gram.

    The oldest row with a string is never settled, so the others can be left out
    when rows are compared with those of other blocks.
    """
    side = length - GRAM
    grams = np.ascontiguousarray(rows[:, side:length]).view(f"V{GRAM}").ravel()
    _, at, n = np.unique(grams, return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[at] > 1)
    done = np.zeros(len(rows), bool)
    if len(again):
        later = later_strings(rows[again], age[again], low[again], high[again], length)
        done[again] = later.sum(axis=1) == high[again].astype(int) - low[again] - length + 1
    return done


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """What is left of each text without strings of ``length`` bytes that start earlier.

    "Earlier" means in a text with a smaller id, or further ahead in the same
    one.  Every byte of such a string goes, also where strings overlap.  Texts
    are read as UTF-8, and no string reaches across two of them; null is empty.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept``, the remaining bytes.  Rows with a null
    id are left out; rows that share an id count as one text read twice.  Ids
    must be whole numbers, and ``length`` from 32 to 4,096.
    """
    if not GRAM <= length <= LONGEST:
        raise ValueError(f"strings must have {GRAM} to {LONGEST} bytes")
    side = length - GRAM
    source = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(total / PART_BYTES))

    def numbered(batches):
        """(block number, ids, texts), numbered alike whenever a task is repeated."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, own in blocks(batch.column(1).to_pylist(), BLOCK_CHARS):
                yield number, batch.column(0).slice(first, len(own)), [t.encode("utf-8", "replace") for t in own]
                number += 1

    def split(batches):
        for number, ids, own in numbered(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(own), pa.int64()), pa.array(range(len(own)), pa.int32()), ids, pa.array(own, pa.binary())],
                ["block", "place", "doc", "data"],
            )

    def joined(own: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends, bytes) of a block's texts."""
        own = own.sort_by("place")
        data = own.column("data").to_pylist()
        ends = np.cumsum([len(x) for x in data])
        return own.column("doc").to_numpy(), ends - [len(x) for x in data], ends, np.frombuffer(b"".join(data), np.uint8)

    def anchored(batches):
        for number, _, own in numbered(batches):
            places, hashes = anchors(np.frombuffer(b"".join(own), np.uint8), np.cumsum([len(x) for x in own]), length)
            home = hashes % np.uint64(parts)
            order = np.argsort(home, kind="stable")
            cuts = np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(order) else []
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([int(home[c[0]]) for c in cuts], pa.int64()),
                    "block": pa.array([number] * len(cuts), pa.int64()),
                    "places": pa.array([places[c].astype(np.uint32).tobytes() for c in cuts], pa.binary()),
                    "hashes": pa.array([hashes[c].tobytes() for c in cuts], pa.binary()),
                }
            )

    def repeated(key, own):
        hashes = [np.frombuffer(h, np.uint64) for h in own.column("hashes").to_pylist()]
        _, at, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        again = np.split(n[at] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        places = [np.frombuffer(p, np.uint32)[a].tobytes() for p, a in zip(own.column("places").to_pylist(), again)]
        return pa.table({"part": own.column("part"), "block": own.column("block"), "places": pa.array(places, pa.binary())})

    def surroundings(key, texts, found):
        block = key[0].as_py()
        ids, starts, ends, data = joined(texts)
        padded = np.concatenate([np.zeros(side, np.uint8), data, np.zeros(side, np.uint8)])
        places = [np.frombuffer(p, np.uint32) for p in found.column("places").to_pylist()]
        part = np.repeat(found.column("part").to_numpy(), [len(p) for p in places])
        at = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)
        doc = np.searchsorted(ends, at, side="right")
        first = at - side
        low = np.maximum(starts[doc] - first, 0).astype(np.uint16)
        high = np.minimum(ends[doc] - first, length + side).astype(np.uint16)
        around = np.lib.stride_tricks.sliding_window_view(padded, length + side)[at] if len(at) else np.zeros((0, length + side), np.uint8)
        own, begin = ids[doc], first - starts[doc]
        done = settled(around, by_age(own, begin), low, high, length) if len(at) else np.zeros(0, bool)
        # Settled rows go to a group of their block's own, which hands them on.
        part = np.where(done, -1 - block, part)
        order = np.argsort(part, kind="stable")
        cuts = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
        columns = {"places": at.astype(np.uint32), "docs": own, "starts": begin, "low": low, "high": high, "rows": around}
        sent = {c: pa.array([b"" if part[x[0]] < 0 and c in ("docs", "starts", "rows") else v[x].tobytes() for x in cuts], pa.binary()) for c, v in columns.items()}
        return pa.table({"part": pa.array([int(part[x[0]]) for x in cuts], pa.int64()), "block": pa.array([block] * len(cuts), pa.int64()), **sent})

    def compared(key, own):
        read = lambda c, kind: np.concatenate([np.frombuffer(x, kind) for x in own.column(c).to_pylist()])
        low, high = read("low", np.uint16), read("high", np.uint16)
        if key[0].as_py() < 0:
            column = np.arange(side + 1)
            later = (low[:, None] <= column) & (column + length <= high[:, None])
        else:
            rows = read("rows", np.uint8).reshape(len(low), -1)
            later = later_strings(rows, by_age(read("docs", np.int64), read("starts", np.int64)), low, high, length)
        places, bits, begin = [], [], 0
        for p in own.column("places").to_pylist():
            mine = later[begin : begin + len(p) // 4]
            begin += len(p) // 4
            some = mine.any(axis=1)
            places.append(np.frombuffer(p, np.uint32)[some].tobytes())
            bits.append(np.packbits(mine[some], axis=1).tobytes())
        return pa.table({"block": own.column("block"), "places": pa.array(places, pa.binary()), "later": pa.array(bits, pa.binary())})

    def removed(key, texts, found):
        if not len(texts):
            return pa.table({c: pa.array([], t) for c, t in zip(names, kinds)})
        ids, starts, ends, data = joined(texts)
        change = np.zeros(len(data) + 1, np.int64)
        for places, bits in zip(found.column("places").to_pylist(), found.column("later").to_pylist()):
            at = np.frombuffer(places, np.uint32).astype(np.int64)
            if len(at):
                row, column = np.nonzero(np.unpackbits(np.frombuffer(bits, np.uint8).reshape(len(at), -1), axis=1))
                begin = np.unique(at[row] - side + column)
                change[begin] += 1
                change[begin + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        rows = []
        for doc, a, b in zip(ids.tolist(), starts.tolist(), ends.tolist()):
            own = gone[a:b]
            kept = data[a:b][~own].tobytes()
            spans = int(np.count_nonzero(np.diff(np.concatenate([[False], own]).astype(np.int8)) == 1))
            rows.append((doc, b - a, b - a - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pa.table({c: pa.array(v, t) for c, v, t in zip(names, zip(*rows), kinds)})

    names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    texts = source.mapInArrow(split, "block long, place int, doc long, data binary")
    again = source.mapInArrow(anchored, "part long, block long, places binary, hashes binary").groupBy("part").applyInArrow(repeated, "part long, block long, places binary")
    around = texts.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(
        surroundings, "part long, block long, places binary, docs binary, starts binary, low binary, high binary, rows binary"
    )
    later = around.groupBy("part").applyInArrow(compared, "block long, places binary, later binary")
    return (
        texts.groupBy("block")
        .cogroup(later.groupBy("block"))
        .applyInArrow(removed, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("doc", doc_id)
    )
