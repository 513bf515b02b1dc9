"""Label the languages of mixed texts, word by word.

A word's script leaves only the languages written in it.  Its character grams
give each of them a score, and a Viterbi path through the words, with a penalty
for changing language, labels the spans of a text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.text_blocks import blocks, mix

#: First code points of blocks of scripts; a block ends where the next one begins.
SCRIPT_STARTS = np.array(
    [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0],
    np.uint32,
)
SCRIPTS = ["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "georgian", "hangul", "ethiopic", "latin", "greek", "other", "kana", "han", "hangul", "other"]
SCRIPT_NAMES = sorted(set(SCRIPTS))
SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS])

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
BUCKETS = 1 << 15
BLOCK_CHARS = 1 << 22
UNDETERMINED = "und"
#: A language counts as written in a script that at least this share of its words uses.
SCRIPT_SHARE = 0.02
#: What a word can at most count for or against a language.
WORD_LIMIT = 6.0
SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # log-probability by bucket and language
    written: np.ndarray  # by script and language: whether the language uses it


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    found = WORD.findall(text.lower())
    if found and not "".join(found).isalpha():
        # The pattern takes fractions and raised digits for letters.
        found = [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]
    return found


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets of all grams, first gram of each word, script of each word); words include their ends."""
    joined = "\x02" + "\x03\x02".join(words) + "\x03"
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    opens = np.flatnonzero(codes == 2)
    word = np.cumsum(codes == 2) - 1
    found, owner = [], []
    value = np.zeros(len(codes), np.uint64)
    for n in range(LONGEST_GRAM):
        value = value[: len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(1)
        inside = word[: len(value)] == word[n:]
        found.append((mix(value[inside]) % np.uint64(BUCKETS)).astype(np.int64))
        owner.append(word[: len(value)][inside])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=len(words))
    script = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, codes[opens + 1], side="right") - 1]
    return np.concatenate(found)[order], np.concatenate([[0], np.cumsum(sizes)[:-1]]), script


def word_scores(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(scores, known) of words.

    The score by word and language is 0 for the best, down to minus
    ``WORD_LIMIT``, and lower in a foreign script.  A word is known if any
    language uses its script; others score 0 for all.
    """
    grams, first, script = word_grams(words)
    scores = np.add.reduceat(model.grams[grams], first, axis=0)
    written = model.written[script]
    known = written.any(axis=1, keepdims=True)
    scores = np.where(written | ~known, scores, -np.inf)
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)
    return np.where(written | ~known, scores, -2 * WORD_LIMIT) * known, known[:, 0]


def best_paths(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each step, for sequences of ``sizes`` steps that follow each other in ``scores``."""
    order = np.argsort(-sizes, kind="stable")
    begin = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    total = np.zeros((len(sizes), scores.shape[1]))
    came = []
    for t, k in enumerate(active):
        now = total[:k]
        top = now.argmax(axis=1)
        switch = now[np.arange(k), top][:, None] - penalty
        stay = now >= switch
        came.append((top, stay))
        total[:k] = np.where(stay, now, switch) + scores[begin[:k] + t]
    path = np.zeros(len(scores), np.int64)
    state = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        path[begin[:k] + t] = state[:k]
        top, stay = came[t]
        state[:k] = np.where(stay[np.arange(k), state[:k]], state[:k], top)
    return path


def steps(by_word: np.ndarray, words: np.ndarray, doc: np.ndarray, penalty: float) -> np.ndarray:
    """Which words begin a step of the path; words of one step share a language on some best path.

    Neighbouring words that one language fits best can be one step if all others
    together lose more than ``penalty`` on them.  Then a path that changes between
    two others in their midst gains by taking the best one for all of them, though
    that is a change more.
    """
    best = by_word.argmax(axis=1)
    second = np.partition(by_word, -2, axis=1)[:, -2] if by_word.shape[1] > 1 else np.full(len(by_word), -np.inf)
    opens = np.concatenate([[True], (best[words[1:]] != best[words[:-1]]) | (doc[1:] != doc[:-1])])
    sure = np.add.reduceat(second[words], np.flatnonzero(opens)) < -penalty
    return opens | ~sure[np.cumsum(opens) - 1]


def label_block(model: LanguageModel, texts: list[str], penalty: float) -> tuple[list, list, list]:
    """(language, score, spans) of each text."""
    found = [words_of(t) for t in texts]
    sizes = np.array([len(f) for f in found])
    languages, share, spans = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
    if not sizes.sum():
        return languages, share.tolist(), spans
    index: dict[str, int] = {}
    words = np.fromiter((index.setdefault(w, len(index)) for f in found for w in f), np.int64, sizes.sum())
    by_word, known = word_scores(model, list(index))
    letters = np.array([len(w) for w in index])[words]
    doc = np.repeat(np.arange(len(texts)), sizes)
    step = steps(by_word, words, doc, penalty)
    opens = np.flatnonzero(step)
    path = best_paths(np.add.reduceat(by_word[words], opens, axis=0), np.bincount(doc[opens], minlength=len(texts)), penalty)
    path = path[np.cumsum(step) - 1]
    shape = len(texts), len(model.languages)
    weight = np.bincount(doc * shape[1] + path, letters * known[words], minlength=shape[0] * shape[1]).reshape(shape)
    top = weight.argmax(axis=1)
    share = weight.max(axis=1) / np.maximum(np.bincount(doc, letters, minlength=len(texts)), 1)
    at = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])]))
    begin = np.cumsum(sizes) - sizes
    for d, a, n, p in zip(doc[at].tolist(), (at - begin[doc[at]]).tolist(), np.diff(np.append(at, len(words))).tolist(), path[at].tolist()):
        spans[d].append({"first_word": a, "words": n, "lang": model.languages[p]})
    for d in np.flatnonzero(sizes):
        languages[d] = model.languages[top[d]]
    return languages, share.tolist(), spans


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 400) -> LanguageModel:
    """Learn from at most ``rows_per_language`` rows of each non-null ``lang``, chosen by a hash of their id.

    Tasks count grams; what reaches the driver is at most one number for each
    language and bucket.
    """
    keyed = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    by_hash = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    chosen = keyed.select(doc_id, lang).withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= rows_per_language)
    rows = keyed.select(doc_id, F.col(lang).alias("lang"), F.col(text).alias("text")).join(chosen.select(doc_id), doc_id, "left_semi")

    def count(batches):
        for batch in batches:
            for language in batch.column("lang").unique():
                mine = batch.filter(pa.compute.equal(batch.column("lang"), language)).column("text").to_pylist()
                for _, texts in blocks(mine):
                    words = [w for t in texts for w in words_of(t)]
                    if words:
                        grams, _, script = word_grams(words)
                        n = np.concatenate([np.bincount(grams, minlength=BUCKETS), np.bincount(script, minlength=len(SCRIPT_NAMES))])
                        at = np.flatnonzero(n)
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([language.as_py()] * len(at), pa.string()), "slot": at, "n": n[at]})

    counted = rows.select("lang", "text").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counted["slot"], counted["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = counted["n"]
    grams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", penalty: float = 10.0) -> DataFrame:
    """The language of every row's text.

    Returns ``doc_id``, ``lang_pred`` (the language that most letters are in),
    ``score`` (their share of all letters) and ``spans`` (first word, number of
    words, language).  Letters of a script that no learned language uses are in
    none, so a text of only such letters has score 0.  A text that is null or has no
    letter is ``und`` with score 0, as is every text if the model has seen no
    language.  Ties go to the language that comes first in the alphabet.  Rows keep
    their number, and texts are read whole.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        model = sent.value
        for batch in batches:
            done = 0
            for first, texts in blocks(batch.column(1).to_pylist(), BLOCK_CHARS):
                if model.languages:
                    languages, score, spans = label_block(model, texts, penalty)
                else:
                    languages, score, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
                done = first + len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, done - first), pa.array(languages), pa.array(score, pa.float64()), pa.array(spans, SPANS)],
                    ["doc", "lang_pred", "score", "spans"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    result = f"doc {kind}, lang_pred string, score double, spans array<struct<first_word:int,words:int,lang:string>>"
    return docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(label, result).withColumnRenamed("doc", doc_id)
