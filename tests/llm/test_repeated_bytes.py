"""Removed bytes against a plain version that remembers every string."""

import hashlib
import random
import re

import numpy as np
import pytest

from stockflow.llm import repeated_bytes


def plain(docs, length=100):
    seen, result = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (part := data[i : i + length]) in seen:
                gone[i : i + length] = b"x" * length
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc] = (len(data), len(data) - len(kept), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return result


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", 5000)
    monkeypatch.setattr(repeated_bytes, "BLOCK_CHARS", 3000)
    rng = random.Random(12)
    words = lambda n: " ".join(rng.choice(["the", "of", "été", "x\n", "river", "stone", "12", "a"]) for _ in range(n))
    shared = [words(rng.randint(15, 60)) for _ in range(8)]
    docs = [(i, "".join(rng.choice([words(20), words(5), rng.choice(shared)]) for _ in range(rng.randint(0, 8)))) for i in range(70)]
    docs += [(100, None), (101, ""), (102, "a" * 400), (103, "ab" * 150), (104, "a" * 99), (105, "a" * 100), (106, docs[5][1]), (107, "\0" * 150), (-5, docs[9][1])]
    rng.shuffle(docs)
    rows = spark.createDataFrame(docs + [(None, shared[0])], "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_bytes.cut_repeats(rows).collect()}
    want = plain(docs)
    assert found == want and sum(r[1] > 0 for r in want.values()) > 30


def test_copies_in_a_block_are_settled_but_for_the_oldest():
    rng = np.random.default_rng(3)
    rows = np.repeat(rng.integers(1, 255, (1, 168), np.uint8), 50, axis=0)
    rows[7, 0] = 0
    low, high = np.zeros(50, np.uint8), np.full(50, 168, np.uint8)
    age = rng.permutation(50)
    left = ~repeated_bytes.settled(rows, age, low, high, 100)
    others = np.delete(np.arange(50), 7)
    assert set(np.flatnonzero(left)) == {7, others[age[others].argmin()]}


def test_empty_table(spark):
    assert repeated_bytes.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("length", [32, 200, 400])
def test_other_lengths(spark, length):
    rng = random.Random(length)
    shared = "".join(rng.choices("abcdefgh ", k=900))
    docs = [(1, shared), (2, "x" + shared[100:800] + "y" + shared[:150]), (3, shared[:length]), (4, shared[1:length])]
    rows = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, block string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_bytes.cut_repeats(rows, length=length).collect()}
    assert found == plain(docs, length)
