"""Ingest jobs: each reads one raw table and writes its typed table into a
fresh run folder, returning the written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.common import run_dir
from stockflow.sources import ingest

_FLAG = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

INGEST_SPARE_PARTS_SQL = f"""
SELECT material_no, description, part_no, machine_type_id, bin, cost_center, price, stock, safety_stock,
  CASE WHEN {_FLAG.format(c='safety_stock_check')} IN ('1', 'yes', 'true') THEN true
       WHEN {_FLAG.format(c='safety_stock_check')} IN ('0', 'no', 'false') THEN false END AS safety_stock_check,
  image_url, import_date, export_date
FROM spare_parts
"""

INGEST_EMPLOYEES_SQL = f"""
SELECT employee_id, name, title, level,
  CASE WHEN starts_with({_FLAG.format(c='active')}, '1') OR {_FLAG.format(c='active')} IN ('yes', 'true') THEN true
       WHEN starts_with({_FLAG.format(c='active')}, '0') OR {_FLAG.format(c='active')} IN ('no', 'false') THEN false
  END AS active,
  birthday, start_date, address, phone_number, email, gender
FROM employees
"""

INGEST_STOCK_MOVES_SQL = """
SELECT id AS movement_id, date AS moved_at, part_id AS material_no, quantity, im_ex_flag AS direction,
       empl_id AS employee_id, mc_pos_id AS position_label, reason, strftime(date, '%Y-%m') AS month
FROM stock_moves
"""

INGEST_STOCK_REQUESTS_SQL = """
SELECT DISTINCT * FROM stock_requests
"""


def ingest_spare_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_spare_parts(spark, root, f"{run_dir(spark, 'ingest_spare_parts')}/spare_parts")


def ingest_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_employees(spark, root, f"{run_dir(spark, 'ingest_employees')}/employees")


def ingest_stock_moves_job(spark: SparkSession, root: str) -> DataFrame:
    ledger = ingest.ingest_stock_moves(spark, root, f"{run_dir(spark, 'ingest_stock_moves')}/ledger")
    return ledger.select(
        "movement_id", "moved_at", "material_no", "quantity", "direction", "employee_id",
        "position_label", "reason", "month",
    )


def ingest_stock_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_stock_requests(spark, root, f"{run_dir(spark, 'ingest_stock_requests')}/stock_requests")
