"""Ledger analytics jobs and the dashboard refresh.

Job parameters: ``REPORT_MONTH`` for the one-month reports, ``MONTH_RANGE`` for
the month filter, ``PERIOD`` for the calendar filter.  The dashboard series
and monthly sums cover the whole ledger (no month bounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.calendar import month_key
from stockflow.operators import ledger as L
from stockflow.operators.references import REFERENCES, broken_references
from stockflow.operators.trends import monthly_part_turnover
from stockflow.plans.common import Tables, materialize, run_dir

REPORT_MONTH = (2025, 3)
MONTH_RANGE = ("2023-02", "2024-11")
PERIOD = {"year": 2024, "quarter": "Q3"}
REPORTING_YEARS = (2020, 2030)

PRICED_MOVEMENTS_SQL = """
SELECT m.id AS movement_id, m.date AS moved_at, m.part_id AS material_no, m.quantity,
       m.im_ex_flag AS direction, p.price,
       CAST(CAST(m.quantity AS DECIMAL(38,0)) * p.price AS DECIMAL(38,2)) AS value
FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
"""

MONTHLY_QUANTITY_SQL = """
SELECT strftime(date, '%Y-%m') AS month, im_ex_flag AS direction, CAST(sum(quantity) AS BIGINT) AS quantity
FROM stock_moves WHERE im_ex_flag IN (0, 1)
GROUP BY 1, 2
"""

MONTHLY_VALUE_SQL = """
SELECT strftime(m.date, '%Y-%m') AS month, m.im_ex_flag AS direction,
       CAST(coalesce(sum(CAST(m.quantity AS DECIMAL(38,0)) * p.price), 0) AS DECIMAL(38,2)) AS value
FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
WHERE m.im_ex_flag IN (0, 1)
GROUP BY 1, 2
"""

DASHBOARD_SERIES_SQL = """
SELECT strftime(m.date, '%Y-%m') AS month, m.im_ex_flag AS direction,
       CAST(sum(m.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(CAST(m.quantity AS DECIMAL(38,0)) * p.price), 0) AS DECIMAL(38,2)) AS value
FROM stock_moves m LEFT JOIN spare_parts p ON m.part_id = p.material_no
WHERE m.im_ex_flag IN (0, 1)
GROUP BY 1, 2
"""

MONTH_SPINE_SQL = """
WITH b AS (
  SELECT date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi
  FROM stock_moves WHERE im_ex_flag IN (0, 1)
)
SELECT strftime(m, '%Y-%m') AS month
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
WHERE b.lo IS NOT NULL
"""

DAILY_RECEIPTS_SQL = """
SELECT CAST(date AS DATE) AS day, part_id AS material_no, CAST(sum(quantity) AS BIGINT) AS quantity
FROM stock_moves
WHERE im_ex_flag = 1 AND part_id IN (SELECT material_no FROM spare_parts)
GROUP BY 1, 2
"""

RECEIPT_TOTAL_SQL = """
SELECT CAST(coalesce(sum(q), 0) AS BIGINT) AS total FROM (
  SELECT CAST(date AS DATE) AS day, part_id, sum(quantity) AS q
  FROM stock_moves
  WHERE im_ex_flag = 1 AND part_id IN (SELECT material_no FROM spare_parts)
  GROUP BY 1, 2
) WHERE q > 0 AND year(day) = 2025 AND month(day) = 3
"""

_ISSUES_IN_MONTH = """
  m.im_ex_flag = 0 AND m.date >= TIMESTAMP '2025-03-01 00:00:00' AND m.date < TIMESTAMP '2025-04-01 00:00:00'
"""

ISSUES_BY_PART_SQL = f"""
SELECT m.part_id AS material_no, p.description, CAST(sum(m.quantity) AS BIGINT) AS quantity
FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
WHERE {_ISSUES_IN_MONTH}
GROUP BY 1, 2
"""

DAILY_ISSUE_COST_SQL = f"""
SELECT CAST(m.date AS DATE) AS day, m.part_id AS material_no, p.price, CAST(sum(m.quantity) AS BIGINT) AS quantity
FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
WHERE {_ISSUES_IN_MONTH}
GROUP BY 1, 2, 3
ORDER BY 1
"""

ISSUE_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(CAST(m.quantity AS DECIMAL(38,0)) * p.price), 0) AS DECIMAL(38,2)) AS cost
FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
WHERE {_ISSUES_IN_MONTH}
"""

REPORTING_YEARS_SQL = """
SELECT DISTINCT year FROM (
  SELECT CAST(year(day) AS INTEGER) AS year FROM (
    SELECT CAST(date AS DATE) AS day, part_id, sum(quantity) AS q
    FROM stock_moves
    WHERE im_ex_flag = 1 AND part_id IN (SELECT material_no FROM spare_parts)
    GROUP BY 1, 2
  ) WHERE q > 0
  UNION ALL
  SELECT CAST(range AS INTEGER) FROM range(2020, 2031)
)
"""

LEDGER_TIME_BOUNDS_SQL = """
SELECT min(date) AS first_moved_at, max(date) AS last_moved_at FROM stock_moves
"""

RECEIPT_MERGE_TARGETS_SQL = """
SELECT part_id AS material_no, strftime(date, '%Y-%m') AS month, min(id) AS movement_id,
       CAST(count(*) AS BIGINT) AS receipt_rows
FROM stock_moves WHERE im_ex_flag = 1
GROUP BY 1, 2
"""

FILTER_PERIOD_SQL = """
SELECT id AS movement_id FROM stock_moves
WHERE year(date) = 2024 AND quarter(date) = 3
"""

FILTER_MONTHS_SQL = """
SELECT id AS movement_id FROM stock_moves
WHERE strftime(date, '%Y-%m') BETWEEN '2023-02' AND '2024-11'
"""

WITH_CALENDAR_SQL = """
SELECT id AS movement_id, CAST(date AS DATE) AS day, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, strftime(date, '%Y-%m') AS month_key,
       strftime(date, '%Y-%m-%d %H:%M') AS minute_text
FROM stock_moves
"""

WAREHOUSE_KPIS_SQL = """
SELECT
  CAST((SELECT coalesce(sum(stock), 0) FROM spare_parts) AS BIGINT) AS total_stock,
  CAST((SELECT coalesce(sum(CAST(stock AS DECIMAL(38,0)) * price), 0) FROM spare_parts) AS DECIMAL(38,2))
    AS stock_value,
  CAST((SELECT coalesce(sum(quantity), 0) FROM stock_moves WHERE im_ex_flag = 1) AS BIGINT) AS received,
  CAST((SELECT coalesce(sum(quantity), 0) FROM stock_moves WHERE im_ex_flag = 0) AS BIGINT) AS issued,
  CAST((SELECT coalesce(sum(CAST(m.quantity AS DECIMAL(38,0)) * p.price), 0)
        FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
        WHERE m.im_ex_flag = 0) AS DECIMAL(38,2)) AS issued_value
"""

FORMAT_AMOUNTS_SQL = f"""
WITH k AS ({WAREHOUSE_KPIS_SQL})
SELECT format('{{:,}}', total_stock) || ' cái' AS total_stock_text,
       '$' || format('{{:,}}', CAST(round_even(stock_value, 0) AS HUGEINT)) AS stock_value_text,
       format('{{:,}}', received) || ' cái' AS received_text,
       format('{{:,}}', issued) || ' cái' AS issued_text,
       '$' || format('{{:,}}', CAST(round_even(issued_value, 0) AS HUGEINT)) AS issued_value_text
FROM k
"""


def priced_movements_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.priced_movements(t.ledger, t.spare_parts)


def monthly_quantity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.monthly_quantity(t.ledger)


def monthly_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.monthly_value(t.ledger, t.spare_parts)


def month_spine_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.month_spine(t.ledger)


def daily_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.daily_receipts(t.ledger, t.spare_parts)


def receipt_total_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.receipt_total(t.ledger, t.spare_parts, *REPORT_MONTH)


def issues_by_part_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.issues_by_part(t.ledger, t.spare_parts, *REPORT_MONTH)


def daily_issue_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.daily_issue_cost(t.ledger, t.spare_parts, *REPORT_MONTH)


def issue_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.issue_totals(t.ledger, t.spare_parts, *REPORT_MONTH)


def reporting_years_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.reporting_years(t.ledger, t.spare_parts, *REPORTING_YEARS)


def ledger_time_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.ledger_time_bounds(t.ledger)


def receipt_merge_targets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.receipt_merge_targets(t.ledger)


def filter_period_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.filter_period(t.ledger, **PERIOD).select("movement_id")


def filter_months_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.filter_months(t.ledger, *MONTH_RANGE).select("movement_id")


def with_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.ledger_calendar(t.ledger)


def warehouse_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.warehouse_kpis(t.spare_parts, t.ledger)


def format_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.format_amounts(L.warehouse_kpis(t.spare_parts, t.ledger))


def dashboard_refresh(spark: SparkSession, root: str, out: str, start: str | None = None, end: str | None = None):
    """Write the totals row and the monthly series under ``out``; return both."""
    t = Tables(spark, root)
    totals = materialize(L.warehouse_kpis(t.spare_parts, t.ledger), f"{out}/totals")
    series = materialize(L.monthly_series(t.ledger, t.spare_parts, start, end), f"{out}/monthly_series")
    return totals, series


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the dashboard tables in a fresh run folder; returns the monthly series."""
    _, series = dashboard_refresh(spark, root, run_dir(spark, "dashboard_refresh"))
    return series


CONSOLIDATE_LEDGER_SQL = """
WITH k AS (
  SELECT *, CASE WHEN im_ex_flag = 1 THEN date_trunc('month', date) ELSE date_trunc('day', date) END AS period,
         CASE WHEN im_ex_flag = 0 THEN mc_pos_id END AS kp, CASE WHEN im_ex_flag = 0 THEN empl_id END AS ke,
         CASE WHEN im_ex_flag = 0 THEN reason END AS kr,
         CASE WHEN im_ex_flag = 0 AND (part_id IS NULL OR mc_pos_id IS NULL OR empl_id IS NULL
                                       OR reason IS NULL OR date IS NULL) THEN id END AS alone
  FROM stock_moves
)
SELECT min(id) AS movement_id,
       CASE WHEN im_ex_flag = 1 THEN max(date) ELSE arg_min_null(date, id) END AS moved_at,
       part_id AS material_no, CAST(sum(quantity) AS BIGINT) AS quantity, im_ex_flag AS direction,
       arg_min_null(empl_id, id) AS employee_id, arg_min_null(mc_pos_id, id) AS position_label,
       arg_min_null(reason, id) AS reason
FROM k GROUP BY im_ex_flag, part_id, period, kp, ke, kr, alone
"""

BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS reference, CAST({column} AS VARCHAR) AS value, count(*) AS row_count
FROM {table} s WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = s.{column})
GROUP BY {column}"""
    for (table, column), (target, key) in REFERENCES.items()
)

MONTHLY_PART_TURNOVER_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS start
  FROM stock_moves
),
c AS (
  SELECT part_id, date_trunc('month', date) AS start, sum(CASE WHEN im_ex_flag = 0 THEN quantity ELSE 0 END) AS issued,
         sum(CASE WHEN im_ex_flag = 1 THEN quantity WHEN reason IS DISTINCT FROM 'FOC' THEN -quantity ELSE 0 END) AS change
  FROM stock_moves GROUP BY 1, 2
),
e AS (
  SELECT p.material_no, m.start, coalesce(sum(c.issued) FILTER (c.start = m.start), 0) AS issued,
         any_value(p.stock) - coalesce(sum(c.change) FILTER (c.start > m.start), 0) AS closing,
         any_value(p.stock) - coalesce(sum(c.change) FILTER (c.start >= m.start), 0) AS opening
  FROM spare_parts p CROSS JOIN months m LEFT JOIN c ON c.part_id = p.material_no
  WHERE p.stock IS NOT NULL GROUP BY 1, 2
)
SELECT material_no, strftime(start, '%Y-%m') AS month, CAST(issued AS BIGINT) AS issued,
       (opening + closing) / 2 AS average_stock,
       CASE WHEN opening + closing > 0 THEN issued / ((opening + closing) / 2) END AS turnover
FROM e
"""


def consolidate_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with a row per posting key, by month; returns its rows."""
    merged = L.consolidate_ledger(Tables(spark, root).ledger)
    stored = merged.withColumn("month", month_key("moved_at"))
    return materialize(stored, run_dir(spark, "consolidate_ledger"), partition_by=["month"]).drop("month")


def broken_references_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return broken_references({name: getattr(t, name) for pair in REFERENCES.items() for name, _ in pair})


def monthly_part_turnover_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_part_turnover(t.spare_parts, t.ledger)
