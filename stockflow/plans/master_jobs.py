"""Master-data jobs: registering and editing parts, adding machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import master_data as MD
from stockflow.plans.common import Tables, change_tables, run_dir
from stockflow.sources.tables import stored_ledger


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


REGISTER_PARTS_SQL = f"""
WITH n AS (SELECT * FROM part_requests WHERE action = 'new'),
t AS (SELECT machine, min(id) AS tid FROM machine_types GROUP BY 1),
c AS (
  SELECT n.*, t.tid,
    CASE WHEN n.material_no IS NULL OR {_trim('n.material_no')} = ''
              OR n.description IS NULL OR {_trim('n.description')} = '' THEN 'missing_field'
         WHEN t.tid IS NULL THEN 'unknown_machine_type'
         WHEN n.price IS NULL OR n.price < 0 OR n.stock < 0 OR n.safety_stock < 0 THEN 'negative_amount'
    END AS pre
  FROM n LEFT JOIN t ON t.machine = n.machine_type
),
f AS (
  SELECT material_no, arg_min(request_id, (requested_at, request_id)) AS first_id
  FROM c WHERE pre IS NULL GROUP BY 1
)
SELECT c.request_id, c.material_no,
  CASE WHEN c.pre IS NOT NULL THEN c.pre
       WHEN c.material_no IN (SELECT material_no FROM spare_parts) OR c.request_id <> f.first_id THEN 'duplicate'
       ELSE 'accepted' END AS status,
  c.tid AS machine_type_id,
  CASE WHEN c.part_no IS NULL OR {_trim('c.part_no')} = '' THEN 'Không có' ELSE c.part_no END AS part_no,
  c.stock
FROM c LEFT JOIN f ON f.material_no = c.material_no
"""

EDIT_PARTS_SQL = """
WITH e AS (
  SELECT * FROM part_requests
  WHERE action = 'edit' AND material_no IN (SELECT material_no FROM spare_parts)
    AND stock IS NOT NULL AND stock - coalesce(quantity_out, 0) >= 0
)
SELECT material_no,
  arg_max_null(description, (requested_at, request_id)) AS description,
  arg_max_null(part_no, (requested_at, request_id)) AS part_no,
  arg_max_null(machine_type_id, (requested_at, request_id)) AS machine_type_id,
  arg_max_null(bin, (requested_at, request_id)) AS bin,
  arg_max_null(cost_center, (requested_at, request_id)) AS cost_center,
  arg_max_null(price, (requested_at, request_id)) AS price,
  CAST(arg_max_null(stock - coalesce(quantity_out, 0), (requested_at, request_id)) AS BIGINT) AS stock,
  arg_max_null(safety_stock, (requested_at, request_id)) AS safety_stock,
  arg_max_null(safety_stock_check, (requested_at, request_id)) AS safety_stock_check,
  arg_max_null(request_id, (requested_at, request_id)) AS request_id
FROM e GROUP BY material_no
"""

ADD_MACHINES_SQL = f"""
WITH g AS (SELECT mc_name, min(id) AS gid FROM machine_groups GROUP BY 1),
r AS (
  SELECT request_id, {_trim('machine_name')} AS machine_name, group_name, {_trim('mc_pos')} AS position_label
  FROM machine_requests
),
d AS (
  SELECT r.request_id,
    CASE WHEN r.machine_name IS NULL OR r.machine_name = '' OR r.position_label IS NULL OR r.position_label = ''
         THEN 'missing_field'
         WHEN g.gid IS NULL THEN 'unknown_group' ELSE 'accepted' END AS status,
    r.machine_name, g.gid AS group_id, r.position_label
  FROM r LEFT JOIN g ON g.mc_name = r.group_name
)
SELECT request_id, status, machine_name, group_id,
       CAST(CASE WHEN status = 'accepted' THEN 1 END AS BIGINT) AS dept_id, position_label
FROM d
"""


def register_parts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide new-part forms, and leave the part table and the ledger with the
    accepted parts and their opening receipts as the table folder ``out``."""
    t = Tables(spark, root)

    def change(keep):
        decisions = keep(MD.register_parts(t.part_requests, t.spare_parts, t.machine_types), "result")
        return {"spare_parts": MD.registered_parts(decisions), "stock_moves": stored_ledger(MD.opening_receipts(decisions))}

    decisions = change_tables(t, out or run_dir(spark, "register_parts"), change)
    return decisions.select("request_id", "material_no", "status", "machine_type_id", "part_no", "stock")


def edit_parts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply part edits, and leave the part table with them as the table folder ``out``."""
    t = Tables(spark, root)

    def change(keep):
        return {"spare_parts": MD.edited_part_rows(t.spare_parts, keep(MD.edit_parts(t.part_requests, t.spare_parts), "result"))}

    return change_tables(t, out or run_dir(spark, "edit_parts"), change)


def add_machines_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide new-machine forms, and leave both machine tables with one machine
    and one position per accepted form as the table folder ``out``."""
    t = Tables(spark, root)

    def change(keep):
        decisions = keep(MD.add_machines(t.machine_requests, t.machine_groups), "result")
        return {"machines": MD.new_machine_rows(decisions), "machine_positions": MD.new_position_rows(decisions)}

    return change_tables(t, out or run_dir(spark, "add_machines"), change)
