"""Monthly closing: new parts and stock requests, one calendar month at a time.

The inputs are split by month first, so each month reads its own part of them.  It
starts from the tables that the month before left, writes the part table and its
own month of the ledger, and commits both together.  Ledger rows only merge within
a month, so other months are never rewritten.  A closing that was stopped goes on
after the last committed month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calendar import month_key
from stockflow.operators import master_data as MD
from stockflow.operators import posting as P
from stockflow.plans.commit import new_attempt, read_commit, write_commit
from stockflow.plans.common import Tables, change_tables, materialize, move_month, run_dir
from stockflow.sources.tables import ledger_view, stored_ledger

# One walk through each part's forms and requests, month by month, forms first.
MONTHLY_CLOSING_SQL = r"""
WITH RECURSIVE events AS (
  SELECT DISTINCT material_no, date_trunc('month', requested_at) AS month, 0 AS step, requested_at, request_id,
         'new' AS kind, stock AS quantity, price, true AS is_foc
  FROM part_requests
  WHERE action = 'new' AND regexp_matches(material_no, '\S') AND regexp_matches(description, '\S')
    AND machine_type IN (SELECT machine FROM machine_types)
    AND price >= 0 AND coalesce(stock, 0) >= 0 AND coalesce(safety_stock, 0) >= 0
  UNION ALL
  SELECT DISTINCT material_no, date_trunc('month', requested_at), 1, requested_at, request_id, kind, quantity, price, is_foc
  FROM stock_requests
  WHERE quantity >= 1 AND CASE WHEN kind = 'receipt' THEN price >= 0
    ELSE (is_foc OR reason <> '') AND request_id IN (
      SELECT i.request_id FROM issue_positions i JOIN machine_positions p ON p.id = i.position_id) END
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY material_no ORDER BY month, step, requested_at, request_id) AS rn FROM events
),
walk(material_no, rn, known, stock, price) AS (
  SELECT k.material_no, CAST(0 AS BIGINT), p.material_no IS NOT NULL, p.stock, p.price
  FROM (SELECT material_no FROM spare_parts UNION SELECT material_no FROM o) k
  LEFT JOIN spare_parts p ON p.material_no = k.material_no
  UNION ALL
  SELECT w.material_no, o.rn, w.known OR o.kind <> 'issue',
    CASE WHEN o.kind = 'new' THEN CASE WHEN w.known THEN w.stock ELSE o.quantity END
         WHEN o.kind = 'receipt' THEN coalesce(w.stock, 0) + o.quantity
         WHEN o.is_foc OR o.quantity > w.stock THEN w.stock
         ELSE w.stock - o.quantity END,
    CASE WHEN o.kind = 'receipt' OR (o.kind = 'new' AND NOT w.known) THEN o.price ELSE w.price END
  FROM walk w JOIN o ON o.material_no = w.material_no AND o.rn = w.rn + 1
),
closed AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY material_no ORDER BY rn DESC) = 1)
SELECT material_no, CAST(stock AS BIGINT) AS stock, price FROM closed WHERE known
"""


def store_by_month(tables: Tables, out: str) -> dict:
    """Write forms, checked requests and the ledger rows of their months by month, once.

    Returns the commit of ``out``, which is a table folder: each later month reads
    the part of every input that is its own.
    """
    spark = tables.spark
    done = read_commit(spark, out)
    if done is None:
        attempt = new_attempt(out)
        by_month = lambda df, name: materialize(df, f"{attempt}/{name}", partition_by=["month"]).select("month").distinct()
        known = F.col("requested_at").isNotNull()
        month = month_key("requested_at").alias("month")
        checked = P.validate_placed_requests(P.distinct_requests(tables.stock_requests.where(known)), tables.issue_positions, tables.machine_positions)
        months = by_month(checked.select("*", month), "requests").union(by_month(tables.part_requests.where(known).distinct().select("*", month), "forms"))
        months = sorted({m for (m,) in months.collect()})
        moved = by_month(tables.moves_in(months).withColumn("month", move_month()), "moves")
        stored = {m: f"{attempt}/moves/month={m}" for (m,) in moved.collect()}
        done = {"attempt": attempt, "closing": months, "places": tables.places | {"months": tables.places["months"] | stored}}
        write_commit(spark, out, done)
    return done


def close_month(tables: Tables, inputs: str, month: str, out: str) -> None:
    """Run one month on the tables of the month before, and leave the folder ``out`` to the next."""
    own = lambda name: tables.spark.read.parquet(f"{inputs}/{name}").where(F.col("month") == month).drop("month")

    def change(keep):
        forms = keep(MD.register_parts(own("forms"), tables.spare_parts, tables.machine_types), "forms")
        registered, opening = MD.registered_parts(forms), MD.opening_receipts(forms)
        parts = tables.spare_parts.unionByName(registered)
        ledger = ledger_view(tables.moves_in([month])).unionByName(opening)
        posted = P.post_validated(parts, ledger, tables.machine_positions, own("requests"), keep=keep)
        moves = P.apply_changes(opening, keep(posted["ledger_changes"], "ledger_changes"), "movement_id")
        return {"spare_parts": P.apply_changes(registered, keep(posted["part_changes"], "part_changes"), "material_no"), "stock_moves": stored_ledger(moves)}

    change_tables(tables, out, change, "decisions")


def close_months(spark: SparkSession, root: str, out: str) -> str:
    """Close every month that has forms or requests, oldest first.

    Returns the table folder that the last month left, which every other job can
    read.  A further call with the same ``out`` applies nothing twice.
    """
    stored = store_by_month(Tables(spark, root), f"{out}/inputs")
    folder = f"{out}/inputs"
    for month in stored["closing"]:
        close_month(Tables(spark, folder), stored["attempt"], month, f"{out}/{month}")
        folder = f"{out}/{month}"
    return folder


def monthly_closing_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Final balance and price of each part after all months; give a stopped run's ``out`` to finish it."""
    closed = close_months(spark, root, out or run_dir(spark, "monthly_closing"))
    return Tables(spark, closed).spare_parts.select("material_no", "stock", "price")
