"""Candidates, and held-out findings; every credential here is made up for the test."""

import random
import re

from stockflow.llm import secret_scan


def rows(rng, n):
    hexes = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    words = "the reader found another station between mountains and rivers while travelling".split()
    for i in range(n):
        yield (i, 0, hexes(), 'set api token = "', '" and', "conf/app.py", 1)
        yield (i, 0, hexes(), "the sha1 checksum is ", " of it", "conf/app.lock", 0)
        yield (i, 0, "".join(rng.choices(words, k=5)), "see ", " there", "doc/readme.md", 0)


def test_held_out_findings(spark):
    rng = random.Random(9)
    names = "doc_id long, start int, value string, before string, after string, path string, label int"
    texts = spark.createDataFrame([("the reader found another station between mountains and rivers while travelling " * 3,)], "text string")
    usual = secret_scan.learn_words(texts)
    model = secret_scan.train(spark.createDataFrame(list(rows(rng, 60)), names), usual)
    held = secret_scan.with_features(spark.createDataFrame(list(rows(rng, 40)), names), usual)
    assert model.transform(held).where("prediction = label").count() >= 0.97 * held.count()
    assert secret_scan.train(spark.createDataFrame(list(rows(rng, 5)), names).where("label = 0"), usual) is None


def test_candidates_and_odd_rows(spark):
    texts = [None, "", "none here", "é abcdefghij0123456789== x ABCDEFGHIJKLMNOPQ\nend", "a" * 40, "b/" * 20_000 + " "]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)] + [(3, texts[3], "p", 2)], "doc_id long, text string, source string, start int")
    found = sorted((r.doc_id, r.start, r.value) for r in secret_scan.candidates(docs).collect())
    want = [(i, m.start(), m[0]) for i, t in [*enumerate(texts), (3, texts[3])] for m in re.finditer(secret_scan.CANDIDATE, t or "")]
    assert found == sorted(want) and len(want) == 6
    usual = secret_scan.learn_words(docs.where("false"))
    everything = secret_scan.find_secrets(docs, None, usual)
    assert everything.count() == 6 and everything.where("probability is null").count() == 6
