"""Monthly received and issued quantities kept current from a ledger stream.

The stream aggregates by (month, direction) with no watermark, so a
backdated row, however late, still adds to its own month; the state holds one
row per month and direction.  Each micro-batch publishes the complete monthly
table through an exactly-once batch folder, and the streaming checkpoint
makes a restart resume without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calendar import month_key
from stockflow.sources.tables import ledger_view
from stockflow.streaming.batches import committed_batches, run_once


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Quantity per month and direction (works on batch and streaming frames)."""
    moves = ledger.where(F.col("direction").isin(0, 1))
    return moves.groupBy(month_key("moved_at").alias("month"), "direction").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )


def start_monthly_stream(
    spark: SparkSession, stock_moves_stream: DataFrame, out: str, available_now: bool = True
):
    """Start the stream; the monthly table of every batch lands under ``out``."""
    totals = monthly_totals(ledger_view(stock_moves_stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        run_once(spark, out, batch_id, lambda attempt: batch.write.mode("errorifexists").parquet(f"{attempt}/monthly"))

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_monthly(spark: SparkSession, out: str) -> DataFrame | None:
    """The monthly table of the latest committed batch."""
    batches = committed_batches(spark, out)
    if not batches:
        return None
    return spark.read.parquet(f"{batches[-1][1]}/monthly")
