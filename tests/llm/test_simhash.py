"""Fingerprints and groups against a plain all-pairs version on invented rows."""

import random
import re
from collections import Counter

import xxhash

from stockflow.llm.simhash import near_duplicates


def plain_fingerprint(text, n):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def texts():
    rng = random.Random(5)
    rows = [None, "", " \t ", "One", "one", "Één ÉÉN\x0btwee", "\xa0 a b c d", "a b c"]
    for _ in range(12):
        base = [rng.choice("red green blue far near old new slow quick of the".split()) for _ in range(rng.randint(60, 200))]
        rows.append(" ".join(base))
        for _ in range(5):
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            rows.append("\n".join(base))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, 4)
    assert max(Counter(r.component_id for r in found.values()).values()) > 2


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
