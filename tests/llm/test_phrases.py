"""Phrases against a plain count of all of them."""

import random
import re
from collections import Counter

from stockflow.llm import phrases as P


def expected(docs, threshold, longest=5, top=2000):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = [(lang, p) for (lang, p), a in f.items() if a >= threshold and len(p) > 1]
    within = {(lang, p[i:j]) for lang, p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[lang, p] >= f[lang, p[i:j]]}
    rows = {}
    for lang, p in often:
        if (lang, p) not in within:
            a = f[lang, p]
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang in sorted(rows) for i, (s, a, p, l, r) in enumerate(sorted(rows[lang])[:top])]


def table(spark, docs):
    return spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, text string, size int, key int")


def found(spark, docs, **how):
    return [tuple(r) for r in P.collocations(table(spark, docs), **how).orderBy("lang", "rank").collect()]


def test_all_phrases_of_odd_texts(spark):
    rng = random.Random(5)
    sure = ["New York City", "as soon as", "a a a a", "école  \tÉcole", "x\x00y z\x1f", "one two three four five six", "日本 語"]
    signs = [" ", " ", " ", "\t ", ". ", "\n", " ?!", ", ", "\r\n", "\x0b"]
    docs = []
    for number in range(300):
        words = [rng.choice(sure) if rng.random() < 0.3 else rng.choice("abcdefgh") * rng.choice([1, 1, 2]) for _ in range(rng.choice([0, 1, 5, 40]))]
        docs.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice(signs) for w in words)))
    docs += [("en", None), (None, ""), ("fr", "."), ("en", docs[0][1]), ("en", "one two " * 4000)]
    for threshold, shards in ((5, 3), (12, 1)):
        assert found(spark, docs, threshold=threshold, shards=shards) == expected(docs, threshold)
    assert found(spark, docs, threshold=20, top=3, longest=3) == expected(docs, 20, 3, 3)


def test_phrases_that_only_the_last_shard_makes_frequent(spark):
    docs = [("en", "u v w x y") for _ in range(7)] + [("en", f"{i}") for i in range(20)]
    assert [r[2] for r in found(spark, docs, threshold=7, shards=5)] == ["u v w x y"]
    assert found(spark, docs, threshold=8) == []


def test_phrases_that_share_slots(spark, monkeypatch):
    monkeypatch.setattr(P, "SLOT_BITS", 7)
    docs = [("en", f"{i}a {i}b {i}c {i}d {i}e " * 6) for i in range(8)] + [("en", f"word{i}") for i in range(30)]
    assert found(spark, docs, threshold=6) == expected(docs, 6)


def test_no_rows(spark):
    assert found(spark, []) == []
