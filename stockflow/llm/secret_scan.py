"""Find credentials in texts, and drop false findings with a random forest.

Any long run of letters, digits and a few signs is a candidate.  The forest sees
its length, how usual its character pairs are, how often it changes between
kinds of characters, how much of it dictionary words cover, and the words of its
path and neighbourhood.  Everything is DataFrame expressions and Spark's own
forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import shared_dir

CANDIDATE = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}={0,2}"
#: Characters that pairs and triples are told apart by; others share place 0.
SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789"
PLACES = len(SIGNS) + 1
CONTEXT_BUCKETS = 256
NEIGHBOURS = 3
#: Log-probability of a pair that no ordinary word has.
RARE = -10.0


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(doc_id, start, value, before, after, path): each candidate with its place (from 0) and the text around it."""
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), 0)
    between = F.split(text, CANDIDATE, -1)
    rows = docs.where(F.col(text).rlike(CANDIDATE)).select(
        F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), found.alias("found"), between.alias("between")
    )
    steps = F.zip_with("found", F.slice("between", 2, F.size("found")), lambda v, b: F.length(v) + F.length(b))
    starts = F.aggregate(
        steps, F.array(F.length(F.get("between", F.lit(0)))), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))
    )
    # Each step leads past a candidate and the text behind it, which is where the next one starts.
    each = F.transform(
        F.col("found"),
        lambda v, i: F.struct(
            F.get("starts", i).alias("start"),
            v.alias("value"),
            F.right(F.get("between", i), F.lit(60)).alias("before"),
            F.left(F.get("between", i + 1), F.lit(30)).alias("after"),
        ),
    )
    return rows.withColumn("starts", starts).select("doc_id", "path", F.inline(each)).select("doc_id", "start", "value", "before", "after", "path")


def runs(value: Column, length: int) -> Column:
    """For each run of ``length`` characters, its number in a table of all such runs."""
    sign = F.transform(F.split(F.lower(value), ""), lambda c: F.instr(F.lit(SIGNS), c))
    last = F.size(sign) - length
    number = lambda i: sum((F.get(sign, i + k) * PLACES ** (length - 1 - k) for k in range(1, length)), F.get(sign, i) * PLACES ** (length - 1))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), number)).otherwise(F.array().cast("array<int>"))


def split_runs(words: DataFrame, *keep: str) -> DataFrame:
    """(length, at) of each pair and triple of characters in the column ``value``, beside the columns to keep."""
    both = [F.transform(runs(F.col("value"), n), lambda at, n=n: F.struct(F.lit(n).alias("length"), at.alias("at"))) for n in (2, 3)]
    return words.select(*keep, F.inline(F.concat(*both)))


def learn_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """What ordinary words look like: (length, at, weight).

    A pair of characters weighs the log-probability of its second one after the
    first, a triple 1 if a repeated word has it.  There are at most
    ``PLACES ** 2 + PLACES ** 3`` rows, whatever the texts.
    """
    shared_dir(texts.sparkSession)
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), 0)).alias("value")).groupBy("value").count()
    told = split_runs(words, "count").where("length = 2 or count > 1").groupBy("length", "at").agg(F.sum("count").alias("n"))
    first = Window.partitionBy("length", F.floor(F.col("at") / PLACES))
    weight = F.when(F.col("length") == 2, F.log(F.col("n") / F.sum("n").over(first))).otherwise(1.0)
    return told.select("length", "at", weight.alias("weight")).checkpoint()


def with_features(found: DataFrame, usual: DataFrame) -> DataFrame:
    """``found`` with ``features``; a null text around a candidate or a null path counts as empty."""
    weight = lambda n, unseen: F.coalesce(F.avg(F.when(F.col("length") == n, F.coalesce("weight", F.lit(unseen)))), F.lit(unseen))
    shapes = (
        split_runs(found.select("value").distinct(), "value")
        .join(F.broadcast(usual), ["length", "at"], "left")
        .groupBy("value")
        .agg(weight(2, RARE).alias("usual"), weight(3, 0.0).alias("covered"))
    )
    value = F.col("value")
    kinds = value
    for kind, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        kinds = F.regexp_replace(kinds, kind, sign)
    words = lambda c: F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"\w+|[=:]"), 0)
    marked = lambda mark, c: F.transform(c, lambda w: F.concat(F.lit(mark), w))
    before = F.reverse(F.slice(F.reverse(words("before")), 1, NEIGHBOURS))
    context = F.concat(marked("before ", before), marked("after ", F.slice(words("after"), 1, 1)), marked("path ", words("path")))
    shaped = found.join(shapes, "value").withColumns(
        {
            "n": F.length(value).cast("double"),
            "changes": F.length(kinds) / F.length(value),
            "context": context,
        }
    )
    hashed = HashingTF(inputCol="context", outputCol="words", numFeatures=CONTEXT_BUCKETS, binary=True).transform(shaped)
    assembled = VectorAssembler(inputCols=["n", "usual", "changes", "covered", "words"], outputCol="features").transform(hashed)
    return assembled.select(*found.columns, "features")


def train(labelled: DataFrame, usual: DataFrame, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest from findings with ``label`` 1 (a secret) or 0; nothing if there aren't both."""
    rows = with_features(labelled.where("value is not null and label is not null"), usual).withColumn("label", F.col("label").cast("double"))
    # The forest reads its rows many times; written once, they don't need the texts again.
    shared_dir(labelled.sparkSession)
    rows = rows.select("label", "features").checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird")
    return forest.fit(rows)


def find_secrets(
    docs: DataFrame,
    model: RandomForestClassificationModel | None,
    usual: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``probability``.

    Returns ``doc_id``, ``start`` (from 0), ``value`` and ``probability``.
    Without a forest every candidate is returned, with a null probability.  Null
    and empty texts have none; repeated rows are searched each.
    """
    found = candidates(docs, doc_id, text, path)
    if model is None:
        scored = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(with_features(found, usual)).withColumn("probability", vector_to_array("probability")[1])
        scored = scored.where(F.col("probability") >= threshold)
    return scored.select(F.col("doc_id").alias(doc_id), "start", "value", "probability")
