"""Recall and exact scores against brute force."""

import numpy as np

from stockflow.llm import neighbours


def brute(vectors, asked, k):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    lengths = np.linalg.norm(table, axis=1)
    result = {}
    for q in asked:
        score = table @ vectors[q] / (lengths * np.linalg.norm(vectors[q]))
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != q][:k]
        result[q] = [(int(ids[i]), score[i]) for i in order]
    return result


def test_recall_over_shards_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = {i: centres[i % 12] + 0.6 * rng.normal(size=24) for i in range(2000)}
    vectors |= {i: vectors[50] for i in range(2000, 2300)}
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()]
    odd = [(3000, None, 1), (3050, [0.0] * 24, 1), (3100, [float("nan")] * 24, 1), (3150, [None] * 24, 1), (3200, [1.0, float("inf")], 1), (None, [1.0] * 24, 1), (3250, [1.0, 2.0], 1), (3300, [2.0, 1.0], 1), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, v int")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert [x[0] for x in found.pop(3250)] == [3300] and [x[0] for x in found.pop(3300)] == [3250]
    want = brute(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert found.keys() == want.keys()
    same = [dict(found[q]).keys() & dict(want[q]).keys() for q in want]
    assert sum(map(len, same)) / (5 * len(want)) > 0.95
    assert all(np.isclose(dict(found[q])[i], dict(want[q])[i], atol=1e-12) for q, both in zip(want, same) for i in both)
    assert [i for i, _ in found[50]] == [2000, 2001, 2002, 2003, 2004]


def test_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(one, one).count() == 0
    assert neighbours.nearest(one.where("false"), one.where("false")).count() == 0
