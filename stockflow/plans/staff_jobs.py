"""Staff jobs: list filters, summaries and staff changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import master_data as MD
from stockflow.operators import staff as S
from stockflow.plans.common import Tables, change_tables, run_dir

STAFF_FILTER = {"keyword": " thị|văn ", "status": "working"}
AS_OF_DATE = dt.date(2026, 1, 1)

FILTER_EMPLOYEES_SQL = """
SELECT employee_id, name, title, level, active, CAST(year(start_date) AS INTEGER) AS start_year
FROM employees
WHERE (regexp_matches(name, 'thị|văn', 'i') IS TRUE OR regexp_matches(employee_id, 'thị|văn', 'i') IS TRUE)
  AND active = '1'
"""

HEADCOUNT_BY_TITLE_SQL = """
SELECT title, CAST(count(*) AS BIGINT) AS headcount FROM employees WHERE title IS NOT NULL GROUP BY 1
"""

GENDER_SHARE_SQL = """
WITH g AS (
  SELECT CASE gender WHEN 'Male' THEN 'Nam' WHEN 'Female' THEN 'Nữ' ELSE gender END AS gender
  FROM employees WHERE gender IS NOT NULL
)
SELECT gender, CAST(count(*) AS BIGINT) AS headcount,
       CAST(100.0 AS DOUBLE) * count(*) / (SELECT count(*) FROM g) AS share
FROM g GROUP BY 1
"""

HIRING_YEAR_BOUNDS_SQL = """
SELECT CAST(coalesce(min(year(start_date)), 2000) AS INTEGER) AS first_year,
       CAST(coalesce(max(year(start_date)), 2026) AS INTEGER) AS last_year
FROM employees
"""

ADD_EMPLOYEES_SQL = """
WITH a AS (
  SELECT request_id, requested_at, regexp_replace(employee_id, '^\\s+|\\s+$', '', 'g') AS employee_id,
         regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name
  FROM staff_requests WHERE action = 'add'
),
c AS (
  SELECT *, (employee_id IS NULL OR employee_id = '' OR name IS NULL OR name = '') AS missing FROM a
),
f AS (
  SELECT employee_id, arg_min(request_id, (requested_at, request_id)) AS first_id
  FROM c WHERE NOT missing GROUP BY 1
)
SELECT c.request_id, c.employee_id,
  CASE WHEN c.missing THEN 'missing_field'
       WHEN c.employee_id IN (SELECT employee_id FROM employees) OR c.request_id <> f.first_id THEN 'duplicate_id'
       ELSE 'accepted' END AS status
FROM c LEFT JOIN f ON f.employee_id = c.employee_id
"""

UPDATE_EMPLOYEES_SQL = """
SELECT employee_id,
       arg_max(name, (requested_at, request_id)) AS name,
       arg_max(title, (requested_at, request_id)) AS title,
       arg_max(level, (requested_at, request_id)) AS level,
       arg_max(active, (requested_at, request_id)) AS active,
       arg_max(request_id, (requested_at, request_id)) AS request_id
FROM staff_requests
WHERE action = 'update' AND employee_id IN (SELECT employee_id FROM employees)
GROUP BY 1
"""


def filter_employees_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.filter_employees(t.employees, **STAFF_FILTER)


def headcount_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    return S.headcount_by_title(Tables(spark, root).employees)


def gender_share_job(spark: SparkSession, root: str) -> DataFrame:
    return S.gender_share(Tables(spark, root).employees)


def hiring_year_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return S.hiring_year_bounds(Tables(spark, root).employees, AS_OF_DATE)


def add_employees_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide the add requests, and leave the staff table with the accepted people as the table folder ``out``."""
    t = Tables(spark, root)

    def change(keep):
        return {"employees": MD.added_staff_rows(keep(MD.add_employees(t.staff_requests, t.employees), "result"))}

    return change_tables(t, out or run_dir(spark, "add_employees"), change).select("request_id", "employee_id", "status")


def update_employees_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the staff edits, and leave the staff table with them as the table folder ``out``."""
    t = Tables(spark, root)

    def change(keep):
        return {"employees": MD.updated_staff_rows(t.employees, keep(MD.update_employees(t.staff_requests, t.employees), "result"))}

    return change_tables(t, out or run_dir(spark, "update_employees"), change)
