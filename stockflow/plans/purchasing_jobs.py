"""Purchasing and picking jobs: parts to order, parts to control most closely, and the day's picking lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import purchasing
from stockflow.plans.common import Tables

REORDER_LIST_SQL = """
WITH last AS (SELECT CAST(max(date) AS DATE) AS day FROM stock_moves),
used AS (
  SELECT part_id, sum(quantity) AS used FROM stock_moves, last
  WHERE im_ex_flag = 0 AND reason IS DISTINCT FROM 'FOC' AND CAST(date AS DATE) BETWEEN last.day - 364 AND last.day
  GROUP BY 1
),
p AS (
  SELECT p.*, CAST(coalesce(used, 0) AS BIGINT) AS used_last_year, (safety_stock - stock) * 365 + coalesce(used, 0) * 30 AS lacking
  FROM spare_parts p LEFT JOIN used ON used.part_id = p.material_no
)
SELECT material_no, stock, safety_stock, used_last_year, CAST((lacking + 364) // 365 AS BIGINT) AS order_quantity,
       CAST((lacking + 364) // 365 * price AS DECIMAL(38,2)) AS cost
FROM p WHERE lacking > 0
"""

ABC_CLASSES_SQL = """
WITH v AS (
  SELECT CAST(year(m.date) AS INTEGER) AS year, p.material_no, CAST(coalesce(sum(m.quantity) * any_value(p.price), 0) AS DECIMAL(38,2)) AS value
  FROM stock_moves m JOIN spare_parts p ON p.material_no = m.part_id
  WHERE m.im_ex_flag = 0 GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER w AS rank, sum(value) OVER (w ROWS UNBOUNDED PRECEDING) AS running, sum(value) OVER (PARTITION BY year) AS total
  FROM v WINDOW w AS (PARTITION BY year ORDER BY value DESC, material_no)
)
SELECT year, material_no, value, rank, CASE WHEN total > 0 THEN 100 * running::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total > 0 AND (running - value) * 100 < total * 80 THEN 'A'
            WHEN total > 0 AND (running - value) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

PICKING_LIST_SQL = r"""
WITH f AS (SELECT DISTINCT request_id, requested_at, material_no, quantity FROM stock_requests WHERE kind = 'issue' AND quantity >= 1),
g AS (
  SELECT CAST(requested_at AS DATE) AS day, material_no, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS forms
  FROM f GROUP BY 1, 2
),
b AS (SELECT material_no, description, bin, coalesce(upper(regexp_replace(bin, '^[ \t]+|[ \t]+$', '', 'g')), '') AS place FROM spare_parts)
SELECT day, g.material_no, description, coalesce(bin, 'Chưa xác định') AS bin, quantity, forms,
       row_number() OVER (PARTITION BY day ORDER BY place = '', place, g.material_no) AS pick_no
FROM g JOIN b ON b.material_no = g.material_no
"""


def reorder_list_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.reorder_list(t.spare_parts, t.ledger)


def abc_classes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.abc_classes(t.spare_parts, t.ledger)


def picking_list_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.picking_list(t.stock_requests, t.spare_parts)
