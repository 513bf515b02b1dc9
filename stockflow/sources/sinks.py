"""Writing tables and reports.

Writers never delete: they refuse to write into an existing folder, and every
job writes to a fresh run folder.  Reports are written as a folder of CSV part
files, each with a header row, so the export is produced by all tasks in
parallel rather than funnelled through one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.schemas import RAW_SCHEMAS


# CSV fields keep their white space, and quotes inside them are doubled.
AS_IS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new table at ``path``; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Export a report with a header row (CSV) or as Parquet."""
    if fmt == "csv":
        df.write.mode("errorifexists").options(header=True, encoding="UTF-8", **AS_IS).csv(path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")
    return path


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV report written by :func:`export_report`."""
    return spark.read.options(header=True, multiLine=True, **AS_IS).schema(schema).csv(path)


def write_jdbc(df: DataFrame, url: str, name: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a JDBC table with the stored column names."""
    cols = [f.name for f in RAW_SCHEMAS[name].fields] if name in RAW_SCHEMAS else df.columns
    writer = df.select(*cols).write.format("jdbc").option("url", url).option("dbtable", name).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
