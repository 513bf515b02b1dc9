"""Ingest jobs: raw stored tables to typed tables.

Each transform keeps one output row per input row (requests: per distinct
request) and changes only what its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calendar import month_key
from stockflow.functions.flags import parse_flag, parse_status
from stockflow.sources.schemas import RAW_SCHEMAS
from stockflow.sources.sinks import write_table
from stockflow.sources.tables import ledger_view, read_table


def typed_spare_parts(spare_parts: DataFrame) -> DataFrame:
    """The part master with ``safety_stock_check`` as a boolean."""
    cols = [f.name for f in RAW_SCHEMAS["spare_parts"].fields]
    return spare_parts.select(
        *[parse_flag(c).alias(c) if c == "safety_stock_check" else F.col(c) for c in cols]
    )


def typed_employees(employees: DataFrame) -> DataFrame:
    """Staff with the working status ``active`` as a boolean."""
    cols = [f.name for f in RAW_SCHEMAS["employees"].fields]
    return employees.select(*[parse_status(c).alias(c) if c == "active" else F.col(c) for c in cols])


def typed_ledger(stock_moves: DataFrame) -> DataFrame:
    """The ledger under the operators' names, with its 'YYYY-MM' month."""
    return ledger_view(stock_moves).withColumn("month", month_key("moved_at"))


def typed_requests(stock_requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered copies are identical and collapse."""
    return stock_requests.dropDuplicates(["request_id"])


def ingest_spare_parts(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Read ``spare_parts`` with its declared schema and write the typed part table."""
    typed = typed_spare_parts(read_table(spark, source_root, "spare_parts"))
    write_table(typed, target)
    return spark.read.schema(typed.schema).parquet(target)


def ingest_employees(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Read ``employees`` with its declared schema and write the typed staff table."""
    typed = typed_employees(read_table(spark, source_root, "employees"))
    write_table(typed, target)
    return spark.read.schema(typed.schema).parquet(target)


def ingest_stock_moves(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Read ``stock_moves`` and write the ledger partitioned by calendar month.

    A rebalance on the month clusters rows so each task writes few month
    folders, while adaptive execution splits a month that is too large for
    one task and merges small ones; later month filters prune whole folders.
    """
    ledger = typed_ledger(read_table(spark, source_root, "stock_moves"))
    write_table(ledger.hint("rebalance", "month"), target, partition_by=["month"])
    return spark.read.schema(ledger.schema).parquet(target).select(*ledger.columns)


def ingest_stock_requests(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Read ``stock_requests``, drop redelivered copies and write one row per request."""
    typed = typed_requests(read_table(spark, source_root, "stock_requests"))
    write_table(typed, target)
    return spark.read.schema(typed.schema).parquet(target)
