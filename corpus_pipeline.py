"""Clean a document collection for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all rows that the one
before it kept.  :func:`run` writes every stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontaminate, jobs, language_id, line_dedup, pieces, simhash
from stockflow.session import new_run_dir

#: Texts without a language that holds this share of their letters are rejected.
LEAST_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and texts that no single language prevails in."""
    model = language_id.train(docs.where(~jobs.held_out()))
    found = language_id.identify(docs, model)
    rejected = found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SHARE))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat an earlier passage, and count the characters anew."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of several equal rows."""
    ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not ids.isEmpty():
        docs = docs.join(ids, "doc_id", "left_anti").unionByName(docs.join(ids, "doc_id", "left_semi").distinct())
    groups = simhash.near_duplicates(docs, words=4, distance=4)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, jobs.table(spark, root, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each remaining text."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    out = new_run_dir(spark, "corpus")
    docs = jobs.table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
