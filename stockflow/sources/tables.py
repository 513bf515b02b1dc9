"""Readers for the inventory tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Every reader applies the declared schema, so
column pruning and filter push-down reach the Parquet scan.

The ledger is exposed under the operators' column names::

    id -> movement_id, date -> moved_at, part_id -> material_no,
    im_ex_flag -> direction, empl_id -> employee_id, mc_pos_id -> position_label
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources.schemas import RAW_SCHEMAS

LEDGER_RENAMES = {
    "id": "movement_id",
    "date": "moved_at",
    "part_id": "material_no",
    "quantity": "quantity",
    "im_ex_flag": "direction",
    "empl_id": "employee_id",
    "mc_pos_id": "position_label",
    "reason": "reason",
}

LEDGER_COLUMNS = list(LEDGER_RENAMES.values())


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def ledger_view(stock_moves: DataFrame) -> DataFrame:
    """Rename the stored ledger columns to the operators' names."""
    return stock_moves.select(*[F.col(raw).alias(ours) for raw, ours in LEDGER_RENAMES.items()])


def stored_ledger(ledger: DataFrame) -> DataFrame:
    """Inverse of :func:`ledger_view`: back to the stored column names."""
    return ledger.select(*[F.col(ours).alias(raw) for raw, ours in LEDGER_RENAMES.items()])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The movement ledger under the operators' column names."""
    return ledger_view(read_table(spark, root, "stock_moves"))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a table from a JDBC database and cast it to the declared schema.

    With ``partition_column`` and bounds, Spark splits the scan into
    ``num_partitions`` range queries read in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    raw = reader.load()
    schema = RAW_SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


__all__ = [
    "LEDGER_COLUMNS",
    "LEDGER_RENAMES",
    "ledger_view",
    "read_jdbc_table",
    "read_ledger",
    "read_table",
    "stored_ledger",
    "table_path",
]
