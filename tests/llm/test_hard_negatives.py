"""Hard negatives against all scores, worked out one by one."""

from math import floor, isfinite

import numpy as np

from stockflow.llm import hard_negatives as H


def expected(rows, is_anchor, positives=5, negatives=5):
    known = {}
    for i, v, label in rows:
        if None not in (i, v, label) and v and all(x is not None and isfinite(x) for x in v):
            known[i] = min(known.get(i, (label, [floor(256 * x) for x in v])), (label, [floor(256 * x) for x in v]))
    result = []
    for a, (label, v) in known.items():
        if is_anchor(a):
            score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in known.items() if i != a and len(w) == len(v)}
            order = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in order if known[i][0] == label][:positives]:
                near = [n for n in order if known[n][0] != label and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
                result += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:negatives])]
    return sorted(result)


def mined(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as id", "2 as shard", "3 as v")
    return sorted(map(tuple, H.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()))


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high in ((-300, 300), (-4, 1), (0, 1), (-(2**20), 2**20)):
        anchors, rows = rng.integers(low, high, (5, 24)), rng.integers(low, high, (40, 24))
        assert (H.inner_products(H.subset_sums(anchors), H.bit_planes(rows)) == rows @ anchors.T).all()


def test_all_scores_with_shards_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "SHARD_ROWS", 150)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(H, "TILE", 7)
    monkeypatch.setattr(H, "CHUNK", 32)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=11)
    rows = [(i, (centre + rng.normal(size=11)).round(1).tolist(), i % 3) for i in range(400)]
    rows += [(i, rows[30][1], i % 2) for i in range(400, 480)]
    odd = [(500, None, 1), (510, [float("nan")] * 11, 1), (520, [None] * 11, 1), (530, [], 1), (540, rows[0][1], None), (None, rows[0][1], 1)]
    odd += [(550, [1.0, 2.0], 1), (551, [1.0, 2.5], 1), (552, [1.0, 2.2], 0), rows[10], (20, rows[31][1], 0), (20, rows[31][1], 9)]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows + odd]
    found = mined(spark, rows)
    assert found == expected(rows, lambda i: i % 10 == 0)
    assert (550, 551, 1, 552) in {r[:4] for r in found}


def test_few_rows(spark):
    assert mined(spark, [(0, [1.0], 1)]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 0)]) == [(0, 1, 1, 2, 65536, 58880)]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert H.hard_negatives(empty, empty).count() == 0
