"""Held-out accuracy, spans of mixed texts, and the path against all paths."""

import itertools
import os

import numpy as np

from stockflow.llm import language_id, jobs


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = jobs.language_id_job(spark, root).where("held_out").join(jobs.table(spark, root, "documents"), "doc_id")
    rows = found.select("lang", "lang_pred").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_spans_scripts_and_odd_rows(spark):
    english = "the cat and the dog went to the house with the man"
    french = "le chat et le chien sont dans la maison avec les enfants"
    russian = "кошка и собака пошли домой вместе с хозяином"
    labelled = [(i, t, n) for i, (t, n) in enumerate([(english, "en"), (french, "fr"), (russian, "ru"), (None, "en"), ("x", None)] * 4)]
    model = language_id.train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = [english, russian, f"{french}. {english} {english}", None, "", "12 -- 34 ½ ² Ⅷ", "ΑΒΓ", english]
    rows = spark.createDataFrame([(i % 7, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = sorted(map(tuple, language_id.identify(rows, model).collect()), key=lambda r: r[0])
    assert len(found) == 8 and found[0] == found[1] and found[0][1:3] == ("en", 1.0)
    by_id = {r[0]: r for r in found}
    assert by_id[1][1] == "ru"
    assert by_id[2][1] == "en" and [(s.words, s.lang) for s in by_id[2][3]] == [(12, "fr"), (24, "en")]
    assert [by_id[i][1:] for i in (3, 4, 5)] == [("und", 0.0, [])] * 3
    assert by_id[6][1] in model.languages and by_id[6][2] == 0
    assert language_id.label_block(model, ["the dog ΑΒΓΔΕΖ", "ΑΒΓ кошка"], 10.0)[:2] == (["en", "ru"], [0.5, 5 / 8])


def test_labels_follow_the_best_path_over_single_words(monkeypatch):
    rng = np.random.default_rng(5)
    names = ["a", "b", "c"]
    model = language_id.LanguageModel(names, np.zeros((1, 3)), np.ones((1, 3), bool))
    for _ in range(40):
        scores = np.minimum(rng.normal(-2, 3, (6, 3)), 0)
        scores[:, rng.integers(3)] = -1.0
        monkeypatch.setattr(language_id, "word_scores", lambda model, words: (scores[: len(words)], np.ones(len(words), bool)))
        _, _, spans = language_id.label_block(model, ["p q r s t u"], 2.0)
        path = [names.index(s["lang"]) for s in spans[0] for _ in range(s["words"])]
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert np.isclose(value(path), max(map(value, itertools.product(range(3), repeat=6))))


def test_no_labels(spark):
    none = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert language_id.identify(none, language_id.train(none)).first().lang_pred == "und"


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(4)
    sizes = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(size=(sizes.sum(), 3)) * 2
    found = language_id.best_paths(scores, sizes, 1.5)
    value = lambda s, p: sum(s[i, x] for i, x in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
    for begin, n in zip(np.cumsum(sizes) - sizes, sizes):
        own = scores[begin : begin + n]
        assert np.isclose(value(own, found[begin : begin + n]), max(value(own, p) for p in itertools.product(range(3), repeat=n)))
