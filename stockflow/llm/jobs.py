"""Jobs over a table folder; each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontaminate, language_id, language_model, line_dedup, neighbours, phrases, pieces, repeated_bytes, simhash, warc
from stockflow.session import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, root, "documents"), words=4, distance=4)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from those that aren't held out."""
    docs = table(spark, root, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model).withColumn("held_out", held_out())


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of lines that stand in an earlier one."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents"))


def piece_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document, checked by decoding them."""
    return pieces.encode(table(spark, root, "documents"), pieces.default_model())


def web_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read these back and list their records."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).drop("html", "url")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under the bigram counts of all."""
    return language_model.score_texts(table(spark, root, "documents"))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that start earlier."""
    return repeated_bytes.cut_repeats(table(spark, root, "documents"), length=100).drop("kept")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, root, "documents"))
