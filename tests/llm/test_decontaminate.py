"""Leaks against a plain count of shared shingles on invented rows."""

import random
import re

from stockflow.llm.decontaminate import find_leaks


def plain_shingles(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_pairs_equal_plain_containment(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    items = [(i, " ".join(word() for _ in range(rng.randint(5, 60)))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "two words"), (93, items[3][1]), (None, items[4][1]), (3, items[3][1])]
    docs = []
    for i in range(80):
        words = [word() for _ in range(rng.randint(0, 900))]
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(items[:30])[1].split()
            cut = rng.choice([0, 0, 1, 2, 8])
            place = rng.randint(0, len(words))
            words[place:place] = [w.upper() + rng.choice(["", ",", " -"]) for w in part[cut:]]
        docs.append((i, " ".join(words), i))
    docs += [(200, None, 0), (201, "", 0), (202, "Two, words!", 0), (None, items[0][1], 0), docs[0], docs[1]]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.containment for r in found.collect()}
    want = {}
    for d, text, _ in docs:
        for i, item in items:
            own = plain_shingles(item)
            if d is not None and i is not None and own and (part := len(own & plain_shingles(text)) / len(own)) >= 0.8:
                want[d, i] = part
    assert got == want and len(want) > 40 and any(0.8 <= v < 1 for v in want.values())
    assert found.count() == len(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
    assert find_leaks(docs.where("false"), docs.toDF("item_id", "text")).count() == 0
