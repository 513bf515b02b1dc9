"""Machine directory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import machines as M
from stockflow.operators.posting import distinct_requests
from stockflow.plans.common import Tables

DIRECTORY_FILTER = {"group": None, "position": None, "name": None, "position_key": "machine"}
PAIRS_KEY = "machine"

MACHINE_DIRECTORY_SQL = """
SELECT m.id AS machine_id, p.id AS position_id, g.mc_name AS group_name, m.name AS machine_name,
       p.mc_pos AS position_label
FROM machines m
JOIN machine_groups g ON m.group_mc_id = g.id
LEFT JOIN machine_positions p ON p.mc_id = m.id
ORDER BY m.name DESC NULLS LAST, m.id, p.id NULLS LAST
LIMIT 1000
"""

PART_MACHINES_SQL = """
SELECT s.material_no, m.id AS machine_id, p.id AS position_id, t.machine AS machine_type,
       g.mc_name AS group_name, m.name AS machine_name, p.mc_pos AS position_label
FROM spare_parts s
JOIN machine_types t ON s.machine_type_id = t.id
JOIN machine_groups g ON g.id = t.id
JOIN machines m ON m.group_mc_id = g.id
LEFT JOIN machine_positions p ON p.mc_id = m.id
"""

MACHINE_POSITION_PAIRS_SQL = """
SELECT p.id AS position_id, m.id AS machine_id, m.name AS machine_name, p.mc_pos AS position_label
FROM machine_positions p JOIN machines m ON m.id = p.mc_id
"""

RESOLVE_POSITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, machine_name, mc_pos FROM stock_requests
  WHERE kind = 'issue' AND machine_name IS NOT NULL AND mc_pos IS NOT NULL
),
lk AS (
  SELECT lower(regexp_replace(m.name, '^\\s+|\\s+$', '', 'g')) AS mk,
         lower(regexp_replace(p.mc_pos, '^\\s+|\\s+$', '', 'g')) AS pk,
         min(p.id) AS position_id
  FROM machine_positions p JOIN machines m ON p.mc_id = m.id
  GROUP BY 1, 2
)
SELECT r.request_id, lk.position_id
FROM r LEFT JOIN lk
  ON lk.mk = lower(regexp_replace(r.machine_name, '^\\s+|\\s+$', '', 'g'))
 AND lk.pk = lower(regexp_replace(r.mc_pos, '^\\s+|\\s+$', '', 'g'))
"""


def machine_directory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.machine_directory(t.machines, t.machine_groups, t.machine_positions, **DIRECTORY_FILTER, limit=M.MACHINE_LIST_LIMIT)


def part_machines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.part_machines(t.spare_parts, t.machine_types, t.machine_groups, t.machines, t.machine_positions)


def machine_position_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.machine_position_pairs(t.machines, t.machine_positions, PAIRS_KEY)


def resolve_positions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    picks = distinct_requests(t.stock_requests).where(
        (F.col("kind") == "issue") & F.col("machine_name").isNotNull() & F.col("mc_pos").isNotNull()
    )
    return M.resolve_positions(picks, t.machines, t.machine_positions).select("request_id", "position_id")


ISSUE_FORM_CHOICES_SQL = """
WITH n AS (
  SELECT id, group_mc_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM machines WHERE trim(name) <> ''
),
o AS (
  SELECT DISTINCT group_mc_id AS machine_type_id, name FROM n
  WHERE group_mc_id IN (SELECT id FROM machine_types) AND group_mc_id IN (SELECT id FROM machine_groups)
),
l AS (
  SELECT DISTINCT lower(n.name) AS key, p.mc_pos FROM n JOIN machine_positions p ON p.mc_id = n.id WHERE p.mc_pos IS NOT NULL
)
SELECT machine_type_id, name AS machine_name, mc_pos AS position_label,
       row_number() OVER (PARTITION BY machine_type_id ORDER BY name, mc_pos) AS choice_no
FROM o LEFT JOIN l ON l.key = lower(o.name)
"""

MACHINE_ISSUE_COST_SQL = """
WITH l AS (SELECT mc_pos, arg_min_null(mc_id, id) AS mc_id FROM machine_positions GROUP BY 1)
SELECT m.id AS machine_id, CAST(year(s.date) AS INTEGER) AS year, CAST(sum(s.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(s.quantity * p.price), 0) AS DECIMAL(38,2)) AS value
FROM stock_moves s JOIN spare_parts p ON p.material_no = s.part_id
LEFT JOIN l ON l.mc_pos = s.mc_pos_id LEFT JOIN machines m ON m.id = l.mc_id
WHERE s.im_ex_flag = 0 GROUP BY 1, 2
"""


def issue_form_choices_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.issue_form_choices(t.machine_types, t.machine_groups, t.machines, t.machine_positions)


def machine_issue_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.machine_issue_cost(t.ledger, t.spare_parts, t.machines, t.machine_positions)
