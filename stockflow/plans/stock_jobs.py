"""Stock page jobs over the part master.

Job parameters: the report time ``AS_OF`` and, for the filtered views, the
stock page filter ``STOCK_FILTER`` (a lower-case Vietnamese keyword, so the
case-insensitive Unicode search is exercised, with the default stock range).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import posting, stock
from stockflow.operators.mixed_changes import post_with_edits
from stockflow.plans.common import Tables, change_tables, export_with_copy, run_dir
from stockflow.sources.tables import stored_ledger

AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
STOCK_FILTER = {"keyword": " ống dẫn khí ", "min_stock": 0, "max_stock": 100000, "machine_type": None}
SEARCH_KEYWORD = "vòng bi|bearing"
MATCH_KEYWORD = "10000008[0-4][0-9]"
LAST_INBOUND_RANGE = ("2024-01", "2025-06")

_STOCK_VIEW_SELECT = """
  p.material_no, p.part_no, p.description, t.machine AS machine_type, p.bin, p.cost_center,
  p.price, p.stock, p.safety_stock,
  CASE WHEN lower(regexp_replace(p.safety_stock_check, '^\\s+|\\s+$', '', 'g')) IN ('1','yes','true') THEN true
       WHEN lower(regexp_replace(p.safety_stock_check, '^\\s+|\\s+$', '', 'g')) IN ('0','no','false') THEN false END
    AS safety_stock_check,
  p.image_url, p.import_date, p.export_date,
  CAST(date_diff('day', CAST(p.import_date AS DATE),
       CAST(coalesce(p.export_date, TIMESTAMP '2026-01-01 00:00:00') AS DATE)) AS INTEGER) AS storage_days
"""

STOCK_VIEW_SQL = f"""
SELECT {_STOCK_VIEW_SELECT}
FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
"""

_STOCK_FILTER_SQL = """
  (regexp_matches(p.material_no, 'ống dẫn khí', 'i') IS TRUE
   OR regexp_matches(p.part_no, 'ống dẫn khí', 'i') IS TRUE
   OR regexp_matches(p.description, 'ống dẫn khí', 'i') IS TRUE
   OR regexp_matches(p.bin, 'ống dẫn khí', 'i') IS TRUE
   OR regexp_matches(p.cost_center, 'ống dẫn khí', 'i') IS TRUE)
  AND p.stock BETWEEN 0 AND 100000
"""

STOCK_LIST_EXPORT_SQL = f"""
SELECT {_STOCK_VIEW_SELECT}
FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
WHERE {_STOCK_FILTER_SQL}
"""

SEARCH_PARTS_SQL = """
SELECT material_no FROM spare_parts
WHERE regexp_matches(material_no, 'vòng bi|bearing', 'i') IS TRUE
   OR regexp_matches(part_no, 'vòng bi|bearing', 'i') IS TRUE
   OR regexp_matches(description, 'vòng bi|bearing', 'i') IS TRUE
   OR regexp_matches(bin, 'vòng bi|bearing', 'i') IS TRUE
   OR regexp_matches(cost_center, 'vòng bi|bearing', 'i') IS TRUE
"""

MATCH_PARTS_SQL = """
SELECT material_no FROM spare_parts
WHERE regexp_full_match(material_no, '10000008[0-4][0-9]', 'i') IS TRUE
   OR regexp_full_match(description, '10000008[0-4][0-9]', 'i') IS TRUE
"""

LOW_STOCK_SQL = """
SELECT p.material_no, p.part_no, p.description, p.stock, p.safety_stock, t.machine AS machine_type,
       p.bin, p.cost_center, p.price, p.import_date, p.export_date
FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
WHERE p.stock < p.safety_stock
"""

STOCK_STATUS_SQL = """
SELECT material_no,
       CASE WHEN stock < safety_stock THEN 'Under Safety Stock' ELSE 'Above Safety Stock' END AS status
FROM spare_parts
"""

STOCK_KPIS_SQL = f"""
SELECT
  CAST(count(*) FILTER (WHERE {_STOCK_FILTER_SQL}) AS BIGINT) AS item_count,
  CAST(coalesce(sum(p.stock) FILTER (WHERE {_STOCK_FILTER_SQL}), 0) AS BIGINT) AS total_stock,
  CAST(coalesce(sum(CAST(p.stock AS DECIMAL(38,0)) * p.price) FILTER (WHERE {_STOCK_FILTER_SQL}), 0)
       AS DECIMAL(38,2)) AS total_value,
  CAST(count(DISTINCT t.machine) FILTER (WHERE {_STOCK_FILTER_SQL}) AS BIGINT) AS machine_type_count,
  CAST(count(*) FILTER (WHERE p.stock < p.safety_stock) AS BIGINT) AS low_stock_count
FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
"""

LOW_STOCK_ALERT_SQL = f"""
SELECT * FROM (
  SELECT CAST(count(*) AS BIGINT) AS shortage_count
  FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
  WHERE {_STOCK_FILTER_SQL} AND p.stock < p.safety_stock
) WHERE shortage_count > 0
"""

RANK_STOCK_SQL = """
SELECT material_no, stock,
       CAST(row_number() OVER (ORDER BY stock DESC NULLS LAST, material_no ASC) AS BIGINT) AS rank
FROM spare_parts
"""

TOP_STOCK_PART_SQL = f"""
SELECT coalesce((
  SELECT p.material_no
  FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
  WHERE {_STOCK_FILTER_SQL} AND p.stock IS NOT NULL
  ORDER BY p.stock DESC, p.material_no ASC LIMIT 1), 'N/A') AS material_no
"""

PART_DETAILS_SQL = """
WITH typed AS (
  SELECT p.*, t.machine AS machine_type
  FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
)
SELECT material_no, 'Material No' AS attribute, material_no AS value FROM typed
UNION ALL SELECT material_no, 'Part No', part_no FROM typed
UNION ALL SELECT material_no, 'Description', description FROM typed
UNION ALL SELECT material_no, 'Machine Type', machine_type FROM typed
UNION ALL SELECT material_no, 'Location (bin)', bin FROM typed
UNION ALL SELECT material_no, 'Cost Center', cost_center FROM typed
UNION ALL SELECT material_no, 'Stock', CAST(stock AS VARCHAR) FROM typed
UNION ALL SELECT material_no, 'Safety Stock', CAST(safety_stock AS VARCHAR) FROM typed
UNION ALL SELECT material_no, 'Safety Stock Check',
  CASE WHEN lower(regexp_replace(safety_stock_check, '^\\s+|\\s+$', '', 'g')) IN ('1','yes','true') THEN 'Yes' ELSE 'No' END FROM typed
UNION ALL SELECT material_no, 'Price', CAST(price AS VARCHAR) FROM typed
UNION ALL SELECT material_no, 'Image',
  CASE WHEN image_url IS NULL OR image_url = '' THEN 'No Image' ELSE image_url END FROM typed
"""

FILTER_OPTIONS_SQL = """
SELECT DISTINCT option, value FROM (
  SELECT 'machine_type' AS option, t.machine AS value FROM machine_types t
    WHERE t.id IN (SELECT machine_type_id FROM spare_parts WHERE machine_type_id IS NOT NULL)
  UNION ALL SELECT 'title', title FROM employees
  UNION ALL SELECT 'level', level FROM employees
  UNION ALL SELECT 'address', address FROM employees
  UNION ALL SELECT 'position_label', mc_pos FROM machine_positions
) WHERE value IS NOT NULL
"""

LAST_INBOUND_SQL = """
SELECT material_no, description, stock, price, safety_stock, import_date,
       max(import_date) OVER (PARTITION BY material_no) AS last_inbound_date
FROM spare_parts
WHERE strftime(import_date, '%Y-%m') BETWEEN '2024-01' AND '2025-06'
QUALIFY stock > 0
"""


SORT_STOCK_LIST_SQL = """
SELECT p.material_no, row_number() OVER (ORDER BY p.description ASC NULLS FIRST, p.material_no) AS rank
FROM spare_parts p JOIN machine_types t ON p.machine_type_id = t.id
"""

STOCK_AGE_BUCKETS_SQL = """
WITH d AS (
  SELECT stock, price, date_diff('day', CAST(import_date AS DATE),
         CAST(coalesce(export_date, TIMESTAMP '2026-01-01 00:00:00') AS DATE)) AS days
  FROM spare_parts
)
SELECT CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'restocked' WHEN days <= 30 THEN '0-30'
            WHEN days <= 90 THEN '31-90' WHEN days <= 365 THEN '91-365' ELSE 'over 365' END AS age_bucket,
       count(*) AS part_count, CAST(coalesce(sum(stock), 0) AS BIGINT) AS stock,
       CAST(coalesce(sum(stock * price), 0) AS DECIMAL(38,2)) AS value
FROM d GROUP BY 1
"""


def sort_stock_list_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.sort_stock_list(t.spare_parts, t.machine_types)


def stock_age_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_age_buckets(Tables(spark, root).spare_parts, AS_OF)


def stock_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed parts with type name and storage days as of ``AS_OF``."""
    t = Tables(spark, root)
    return stock.stock_view(t.spare_parts, t.machine_types, AS_OF)


def stock_list_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The filtered stock list, written once and exported as CSV with a header."""
    t = Tables(spark, root)
    view = stock.stock_view(t.spare_parts, t.machine_types, AS_OF)
    listed = stock.filter_stock(view, **STOCK_FILTER)
    return export_with_copy(listed, run_dir(spark, "stock_list_export"))


def search_parts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.search_parts(t.spare_parts, SEARCH_KEYWORD).select("material_no")


def match_parts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.match_parts(t.spare_parts, MATCH_KEYWORD).select("material_no")


def low_stock_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.low_stock(t.spare_parts, t.machine_types)


def stock_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.with_stock_status(t.spare_parts)


def stock_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.stock_kpis(t.spare_parts, t.machine_types, **STOCK_FILTER)


def low_stock_alert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.low_stock_alert(t.spare_parts, t.machine_types, **STOCK_FILTER)


def rank_stock_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.rank_stock(t.spare_parts)


def top_stock_part_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.top_stock_part(t.spare_parts, t.machine_types, **STOCK_FILTER)


def part_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.part_details(t.spare_parts, t.machine_types)


def filter_options_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.filter_options(t.spare_parts, t.machine_types, t.employees, t.machine_positions)


def last_inbound_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.last_inbound(t.spare_parts, *LAST_INBOUND_RANGE)


# One walk through each part's edits and requests in order.
STOCK_PAGE_AFTER_CHANGES_SQL = r"""
WITH RECURSIVE events AS (
  SELECT material_no, requested_at, 0 AS step, request_id, 'edit' AS kind, stock - coalesce(quantity_out, 0) AS quantity, price, true AS is_foc
  FROM part_requests WHERE action = 'edit' AND stock - coalesce(quantity_out, 0) >= 0
  UNION ALL
  SELECT DISTINCT material_no, requested_at, 1, request_id, kind, quantity, price, is_foc
  FROM stock_requests
  WHERE quantity >= 1 AND CASE WHEN kind = 'receipt' THEN price >= 0
    ELSE (is_foc OR reason <> '') AND request_id IN (
      SELECT i.request_id FROM issue_positions i JOIN machine_positions p ON p.id = i.position_id) END
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY material_no ORDER BY requested_at, step, request_id) AS rn FROM events
),
walk(material_no, rn, known, stock, price, edit_id, import_date, export_date) AS (
  SELECT k.material_no, CAST(0 AS BIGINT), p.material_no IS NOT NULL, p.stock, p.price, CAST(NULL AS BIGINT), p.import_date, p.export_date
  FROM (SELECT material_no FROM spare_parts UNION SELECT material_no FROM o) k
  LEFT JOIN spare_parts p ON p.material_no = k.material_no
  UNION ALL
  SELECT w.material_no, o.rn, w.known OR o.kind = 'receipt',
    CASE WHEN o.kind = 'edit' THEN CASE WHEN w.known THEN o.quantity END
         WHEN o.kind = 'receipt' THEN coalesce(w.stock, 0) + o.quantity
         WHEN o.is_foc OR o.quantity > w.stock THEN w.stock
         ELSE w.stock - o.quantity END,
    CASE WHEN o.kind = 'receipt' OR (o.kind = 'edit' AND w.known) THEN o.price ELSE w.price END,
    CASE WHEN o.kind = 'edit' AND w.known THEN o.request_id ELSE w.edit_id END,
    CASE WHEN o.kind = 'receipt' THEN o.requested_at ELSE w.import_date END,
    CASE WHEN o.kind = 'issue' AND w.stock IS NOT NULL AND (o.is_foc OR o.quantity <= w.stock) THEN o.requested_at ELSE w.export_date END
  FROM walk w JOIN o ON o.material_no = w.material_no AND o.rn = w.rn + 1
),
closed AS (SELECT * FROM walk WHERE known QUALIFY row_number() OVER (PARTITION BY material_no ORDER BY rn DESC) = 1),
now AS (
  SELECT c.material_no, c.stock, c.price, c.import_date, c.export_date,
    unnest(CASE WHEN c.edit_id IS NULL
      THEN struct_pack(part_no := p.part_no, description := p.description, machine_type_id := p.machine_type_id, bin := p.bin,
                       cost_center := p.cost_center, safety_stock := p.safety_stock)
      ELSE struct_pack(part_no := e.part_no, description := e.description, machine_type_id := e.machine_type_id, bin := e.bin,
                       cost_center := e.cost_center, safety_stock := e.safety_stock) END)
  FROM closed c LEFT JOIN spare_parts p ON p.material_no = c.material_no LEFT JOIN part_requests e ON e.request_id = c.edit_id
)
SELECT material_no, part_no, description, t.machine AS machine_type, bin, cost_center, price, CAST(stock AS BIGINT) AS stock,
       safety_stock, import_date, export_date
FROM now JOIN machine_types t ON t.id = now.machine_type_id
"""


def stock_page_after_changes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply part edits and stock requests in the order submitted, leave the tables
    as the table folder ``out``, and show the stock page that is read from there."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "stock_page")

    def change(keep):
        requests = posting.distinct_requests(t.stock_requests)
        checked = keep(posting.validate_placed_requests(requests, t.issue_positions, t.machine_positions), "checked")
        posted = post_with_edits(t.spare_parts, t.ledger, t.machine_positions, t.part_requests, checked, keep)
        return {"spare_parts": posted["part_changes"], "stock_moves": stored_ledger(posted["ledger_changes"])}

    change_tables(t, out, change, "decisions")
    now = Tables(spark, out)
    return stock.with_machine_type(now.spare_parts, now.machine_types).select(
        "material_no", "part_no", "description", "machine_type", "bin", "cost_center", "price", "stock",
        "safety_stock", "import_date", "export_date",
    )
