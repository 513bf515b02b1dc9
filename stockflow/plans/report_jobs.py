"""Movement history and the receipt and issue report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import reports as R
from stockflow.plans.common import Tables, export_with_copy, run_dir
from stockflow.plans.ledger_jobs import REPORT_MONTH

HISTORY_PERIOD = {"year": None, "quarter": None}
HISTORY_KEYWORD = "vòng bi|bearing"
REPORT_KEYWORD = None

MOVEMENT_HISTORY_SQL = """
SELECT m.id AS movement_id, m.date AS moved_at, m.part_id AS material_no, p.description, m.quantity,
       m.im_ex_flag AS direction, e.name AS employee_name,
       CASE WHEN m.mc_pos_id IN (SELECT mc_pos FROM machine_positions) THEN m.mc_pos_id END AS position_label,
       m.reason
FROM stock_moves m
JOIN spare_parts p ON m.part_id = p.material_no
LEFT JOIN employees e ON e.employee_id = m.empl_id
"""

SEARCH_HISTORY_SQL = """
SELECT m.id AS movement_id
FROM stock_moves m JOIN spare_parts p ON m.part_id = p.material_no
WHERE regexp_matches(m.part_id, 'vòng bi|bearing', 'i') IS TRUE
   OR regexp_matches(p.description, 'vòng bi|bearing', 'i') IS TRUE
"""

RECEIPT_REPORT_SQL = """
WITH bins AS (
  SELECT regexp_replace(material_no, '^\\s+|\\s+$', '', 'g') AS k, arg_min_null(bin, material_no) AS bin
  FROM spare_parts GROUP BY 1
)
SELECT m.id AS movement_id, m.date AS moved_at, m.part_id AS material_no, p.description, m.quantity,
       coalesce(b.bin, 'Chưa xác định') AS bin, e.name AS employee_name, m.reason
FROM stock_moves m
JOIN spare_parts p ON m.part_id = p.material_no
LEFT JOIN bins b ON b.k = regexp_replace(m.part_id, '^\\s+|\\s+$', '', 'g')
LEFT JOIN employees e ON e.employee_id = m.empl_id
WHERE m.im_ex_flag = 1 AND m.date >= TIMESTAMP '2025-03-01 00:00:00' AND m.date < TIMESTAMP '2025-04-01 00:00:00'
ORDER BY m.date DESC, m.id
"""

ISSUE_REPORT_SQL = """
WITH names AS (
  SELECT group_mc_id AS machine_type_id, string_agg(DISTINCT nm, ', ' ORDER BY nm) AS machine_names
  FROM (
    SELECT group_mc_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS nm FROM machines
    WHERE group_mc_id IN (SELECT id FROM machine_groups)
  ) WHERE nm IS NOT NULL
  GROUP BY 1
)
SELECT m.id AS movement_id, m.date AS moved_at, m.part_id AS material_no, p.description, m.quantity,
       'Xuất kho' AS type, p.bin, e.name AS employee_name, n.machine_names, m.mc_pos_id AS position_label
FROM stock_moves m
JOIN spare_parts p ON m.part_id = p.material_no
LEFT JOIN names n ON n.machine_type_id = p.machine_type_id
LEFT JOIN employees e ON e.employee_id = m.empl_id
WHERE m.im_ex_flag = 0 AND m.date >= TIMESTAMP '2025-03-01 00:00:00' AND m.date < TIMESTAMP '2025-04-01 00:00:00'
"""


def movement_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.movement_history(t.ledger, t.spare_parts, t.employees, t.machine_positions, **HISTORY_PERIOD)


def search_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.search_history(t.ledger, t.spare_parts, HISTORY_KEYWORD).select("movement_id")


def receipt_report_export_job(spark: SparkSession, root: str) -> DataFrame:
    """One month's receipts, newest first, written and exported as CSV."""
    t = Tables(spark, root)
    report = R.receipt_report(t.ledger, t.spare_parts, t.employees, *REPORT_MONTH, keyword=REPORT_KEYWORD)
    newest = [F.col("moved_at").desc(), F.col("movement_id").asc()]
    table = export_with_copy(
        report, run_dir(spark, "receipt_report_export"), lambda df: df.orderBy(*newest)
    )
    return table.orderBy(*newest)


def issue_report_export_job(spark: SparkSession, root: str) -> DataFrame:
    """One month's issues with machines and position, written and exported as CSV."""
    t = Tables(spark, root)
    year, month = REPORT_MONTH
    report = R.issue_report(
        t.ledger, t.spare_parts, t.employees, t.machine_groups, t.machines, year, month, REPORT_KEYWORD
    )
    return export_with_copy(report, run_dir(spark, "issue_report_export"))
