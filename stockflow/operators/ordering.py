"""Total orders and consecutive row numbers over large DataFrames.

A window without ``partitionBy`` would move every row into one task.  Here the
sort is a range-partitioned ``orderBy`` spread over all tasks; each task counts
its rows, the per-partition counts (one row per partition, so their size is
bounded by the partition count) become offsets, and each row's number is its
partition's offset plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import shared_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order``, which must be a total order.

    The sorted, tagged rows are checkpointed once into the shared folder so the
    counts and the numbers come from the same sort.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("bigint")
    ).drop("_pid", "_rid", "_first", "_offset")


def rank_in_groups(df: DataFrame, group: str, order: list[Column], value: str) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ... in each group), ``running`` (sum of ``value`` so far) and ``total`` of the group.

    ``order`` must be a total order inside a group.  Groups may be of any size:
    each task numbers its part of the sorted rows, and a row per task and group
    says what lies before it.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(group, *order).withColumns({"_pid": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()}).checkpoint()
    parts = tagged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col(group).alias("_group"),
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(whole).alias("total"),
    )
    inside = Window.partitionBy(group, "_pid").orderBy("_rid")
    numbered = tagged.withColumns({"_place": F.row_number().over(inside), "_running": F.sum(value).over(inside)})
    joined = numbered.join(offsets.withColumnRenamed("_pid", "_part"), (F.col(group) == F.col("_group")) & (F.col("_pid") == F.col("_part")))
    return joined.select(
        *df.columns, (F.col("_before") + F.col("_place")).alias("rank"), (F.col("_sum_before") + F.col("_running")).alias("running"), "total"
    )
