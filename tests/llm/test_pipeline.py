"""Each stage of the corpus pipeline on a few rows, and all of them in turn."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of with house river stone from which their".split(), "fr": "le et les avec maison pierre dans quelle leur des".split()}


def text(seed, lang="en", lines=6):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS[lang], k=12)) + f" {lang}{seed}n{i}" for i in range(lines))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", None if t is None else len(t)) for i, t, lang in rows], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("collection"))
    spark.createDataFrame([(1, "which river runs from the old stone house to the sea"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, text(i, lang), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    rows += [(100, None, None), (101, "12 ½", None), (102, "", "en"), (103, text(3, "fr") + " leur", "fr"), (104, text(4), "en"), (104, text(4), "en")]
    rows += [(105, text(105) + "\nWhich river runs from the old stone house to the sea?", "en")]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_language_stage_drops_texts_without_letters(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.keep_known_languages(spark, docs, root)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if i not in (100, 101, 102)]


def test_repeated_lines_are_cut(spark, root):
    docs = table(spark, [(1, text(1), "en"), (2, text(2) + "\n" + text(1), "en"), (3, None, "en")])
    kept = {r.doc_id: r for r in pipeline.drop_repeated_passages(spark, docs, root).collect()}
    assert [kept[i].text for i in (1, 2, 3)] == [text(1), text(2), None]
    assert [kept[i].n_chars for i in (1, 2, 3)] == [len(text(1)), len(text(2)), None]


def test_one_of_each_group_and_of_equal_rows_stays(spark, root):
    long = text(1, lines=60)
    docs = table(spark, [(1, long, "en"), (2, long + " more", "en"), (3, text(3), "en"), (4, text(4), "en"), (4, text(4), "en"), (5, None, "en")])
    assert ids(pipeline.keep_one_of_each_group(spark, docs, root)) == [1, 3, 4, 5]


def test_benchmark_leaks_go(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert set(ids(docs)) - set(ids(pipeline.drop_benchmark_leaks(spark, docs, root))) == {105}


def test_all_stages_in_turn(spark, root):
    found = {r.doc_id: r for r in pipeline.run(spark, root).collect()}
    # Of 103 only its own last line is left, and of 104 nothing.
    assert sorted(found) == [*range(40), 103, 104]
    assert all(r.restored for r in found.values())
    assert found[104].n_pieces == 0 < found[103].n_pieces < found[3].n_pieces / 2


def test_empty_tables(spark, root):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
