"""Shared pieces of the end-to-end jobs: table loading and materialised outputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calendar import add_months, month_key, parse_month, ts
from stockflow.operators.posting import apply_changes
from stockflow.plans.commit import new_attempt, read_commit, write_commit
from stockflow.session import new_run_dir
from stockflow.sources.schemas import RAW_SCHEMAS
from stockflow.sources.sinks import export_report, write_table
from stockflow.sources.tables import ledger_view, table_path


#: The column that tells the versions of a changed row apart from other rows.
KEYS = {"spare_parts": "material_no", "stock_moves": "id", "employees": "employee_id", "machines": "id", "machine_positions": "id"}


def move_month() -> Column:
    """The month folder of a stored ledger row."""
    return F.coalesce(month_key("date"), F.lit("none"))


class Tables:
    """Lazy access to the tables of one table folder.

    A job that changes tables leaves a folder that only holds what it wrote: whole
    tables, and single months of the ledger.  The folder's commit says where
    everything else lies, so every job can read the folder like any other.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def places(self) -> dict:
        """``root`` of the first folder, ``tables`` written anew since, and ``months`` of the ledger written anew."""
        return (read_commit(self.spark, self.root) or {}).get("places") or {"root": self.root, "tables": {}, "months": {}}

    def __getattr__(self, name: str) -> DataFrame:
        if name == "ledger":
            return ledger_view(self.stock_moves)
        if name == "stock_moves" and self.places["months"]:
            return self._first("stock_moves").where(~move_month().isin([*self.places["months"]])).unionByName(self._months(self.places["months"]))
        return self._first(name)

    def _first(self, name: str) -> DataFrame:
        path = self.places["tables"].get(name) or table_path(self.places["root"], name)
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(path)

    def _months(self, months) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS["stock_moves"]).parquet(*[self.places["months"][m] for m in months])

    def moves_in(self, months: list[str]) -> DataFrame:
        """The stored ledger rows of some months; months that were written anew are read by themselves."""
        stored = [m for m in months if m in self.places["months"]]
        rest = sorted(set(months) - set(stored))
        rows = self._months(stored) if stored else None
        if rest or rows is None:
            first = self._first("stock_moves").where(move_month().isin(rest))
            if rest and rest[-1] != "none":
                # A range of times reaches the scan, which a month's text does not.
                first = first.where((F.col("date") >= ts(parse_month(rest[0]))) & (F.col("date") < ts(add_months(parse_month(rest[-1]), 1))))
            rows = first if rows is None else rows.unionByName(first)
        return rows


def change_tables(tables: Tables, out: str, change, result: str = "result") -> DataFrame:
    """Run ``change`` and leave the tables with its changes as the table folder ``out``, all or nothing.

    ``change(keep)`` returns the new versions of changed or added rows by table,
    with the stored columns; a ledger row must stay in its month.  It stores what
    it needs more than once with ``keep(df, name)``, and so its ``result``, which
    is returned.  Of the ledger, only the months of changed rows are written.  If
    ``out`` is committed already, nothing is applied again.
    """
    spark = tables.spark
    done = read_commit(spark, out)
    if done is None:
        attempt = new_attempt(out)
        keep = lambda df, name: materialize(df, f"{attempt}/{name}")
        places = {**tables.places, "tables": dict(tables.places["tables"]), "months": dict(tables.places["months"])}
        for name, rows in change(keep).items():
            path = f"{attempt}/tables/{name}"
            if name == "stock_moves":
                rows = keep(rows, "changed_moves")
                months = [m for (m,) in rows.select(move_month()).distinct().collect()]
                if months:
                    new = apply_changes(tables.moves_in(months), rows, KEYS[name])
                    write_table(new.withColumn("month", move_month()), path, partition_by=["month"])
                places["months"] |= {m: f"{path}/month={m}" for m in months}
            else:
                write_table(apply_changes(getattr(tables, name), rows, KEYS[name]), path)
                places["tables"][name] = path
        done = {"attempt": attempt, "places": places}
        write_commit(spark, out, done)
    return spark.read.parquet(f"{done['attempt']}/{result}")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    The table is read back with the frame's own schema, so an empty result
    (a partitioned write of no rows leaves no files) reads as empty too.
    """
    schema = df.schema
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def export_with_copy(df: DataFrame, out: str, layout=None) -> DataFrame:
    """Write the rows once as Parquet, export them as CSV with a header row
    from that copy (through ``layout`` when given, e.g. sorted), and
    return the Parquet copy."""
    table = materialize(df, f"{out}/rows")
    export_report(layout(table) if layout else table, f"{out}/report_csv")
    return table
