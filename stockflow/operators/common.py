"""Small relational helpers shared by the domain operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_list(df: DataFrame, columns: list[str]) -> DataFrame:
    """A narrow list of the given columns (a projection pushed into the scan)."""
    return df.select(*columns)


def lookup(df: DataFrame, key: str, values, columns: list[str]) -> DataFrame:
    """Rows whose ``key`` equals a value (or any row of a DataFrame of keys).

    A single value becomes a filter pushed into the scan; a DataFrame of keys
    becomes a semi join, so many lookups run as one distributed join.
    """
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(key)), key, "left_semi").select(*columns)
    return df.where(F.col(key) == F.lit(values)).select(*columns)


def split_existing(changes: DataFrame, table: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split change rows into those whose keys exist in ``table`` and new ones."""
    existing = table.select(*keys)
    return changes.join(existing, keys, "left_semi"), changes.join(existing, keys, "left_anti")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
