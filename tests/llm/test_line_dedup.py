"""Removed lines against a plain version that reads the documents in order."""

import random

from stockflow.llm.line_dedup import drop_repeated_lines


def plain(docs):
    seen, result = {}, {}
    for doc, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        lines = (text or "").split("\n")
        drop = set()
        if len(lines) < 3:
            whole = tuple(x.strip(" ") for x in lines)
            if any(whole) and seen.setdefault(whole, doc) != doc:
                drop = set(range(len(lines)))
        for i in range(len(lines) - 2):
            window = tuple(x.strip(" ") for x in lines[i : i + 3])
            if any(window) and seen.setdefault(window, (doc, i)) != (doc, i):
                drop |= {i, i + 1, i + 2}
        result[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in drop) if drop else text, len(drop))
    return result


def test_equals_plain_version(spark):
    rng = random.Random(2)
    docs = [(i, "\n".join(rng.choice(["", " ", "a", "b ", "b", "c", "long line", "d", "e", "f"]) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "x\n" * 50), (103, docs[7][1]), (104, "\n\n\n\n\n"), (None, docs[7][1])]
    found = drop_repeated_lines(spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, cut_doc int")).collect()
    assert len(found) == len(docs) and found[0].cut_doc == 5
    assert {r.doc_id: (r.text, r.removed_lines) for r in found if r.doc_id is not None} == plain(docs)
    assert [r.text for r in found if r.doc_id is None] == [docs[7][1]]
    assert sum(r.removed_lines for r in found) > 100


def test_whole_short_texts(spark):
    texts = ["one line", "a\nb", " one line", "a\nb ", "b\na", "a", "a\nb\nc", " \n", "", " \n", ""]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.removed_lines for r in found] == [0, 0, 1, 2, 0, 0, 0, 0, 0, 0, 0]
    assert [r.text for r in found] == [*texts[:2], "", "", *texts[4:]]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id(spark):
    rows = [(1, "a\nb\nc"), (5, "a\nb\nc"), (5, "x\ny\nz"), (6, "p\nq\nr"), (6, "p\nq\nr")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "a\nb\nc"), (5, ""), (5, "x\ny\nz"), (6, "p\nq\nr"), (6, "p\nq\nr")]
