"""Scores against plain counts, over several parts and blocks."""

import random
from collections import Counter
from math import isclose, log

from stockflow.llm import language_model


def plain(texts):
    words = [[None, *(t or "").lower().split()] for t in texts]
    one = Counter(w for t in words for w in t[1:])
    one[None] = sum(len(t) > 1 for t in words)
    two = Counter(p for t in words for p in zip(t, t[1:]))
    total = sum(len(t) - 1 for t in words)
    value = lambda a, b: log(two[a, b] / one[a]) if two[a, b] else log(0.4 * one[b] / total)
    return [(len(t) - 1, sum(value(a, b) for a, b in zip(t, t[1:]))) for t in words]


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 3000)
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 900)
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "A", "été"]) if rng.random() < 0.4 else "w" + str(int(rng.expovariate(0.02)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 80))) for _ in range(150)] + [None, "", "the", "the " * 400, "once"]
    texts.append(texts[0])
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(3)
    found = {r.doc_id: r for r in language_model.score_texts(rows).collect()}
    assert len(found) == len(texts)
    for i, (n, score) in enumerate(plain(texts)):
        assert found[i].n_words == n and isclose(found[i].log_score, score, abs_tol=1e-6), (i, found[i], score)
        assert (found[i].mean_log_score is None) == (n == 0)


def test_pairs_seen_once_score_by_their_count(spark):
    rows = spark.createDataFrame([(1, "red fox"), (2, "red hen")], "doc_id long, text string")
    assert all(isclose(r.log_score, log(1 / 2) + log(2 / 2), abs_tol=1e-9) for r in language_model.score_texts(rows).collect())


def test_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
