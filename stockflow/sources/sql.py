"""SQL access to the inventory tables.

Tables are registered as temporary views under their stored names, and
caller SQL runs through ``spark.sql`` with named (``:name``) or positional
(``?``) parameters, which Spark binds as literals rather than pasting text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.tables import read_table

INVENTORY_TABLES = [
    "spare_parts",
    "stock_moves",
    "employees",
    "machine_types",
    "machine_groups",
    "machines",
    "machine_positions",
]


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Register each table of ``root`` as a temporary view."""
    for name in names or INVENTORY_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)


def run_query(spark: SparkSession, root: str, sql: str, args: dict | list | None = None) -> DataFrame:
    """Run ``sql`` over the inventory tables with optional parameters."""
    register_views(spark, root)
    return spark.sql(sql, args=args)
