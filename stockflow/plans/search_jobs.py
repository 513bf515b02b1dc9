"""Search-log, picker-label and SQL jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import searches as SR
from stockflow.plans.common import Tables
from stockflow.sources.sql import run_query

SEARCH_COUNTS_SQL = """
WITH keys AS (
  SELECT DISTINCT material_no, k FROM (
    SELECT material_no, lower(material_no) AS k FROM spare_parts
    UNION ALL SELECT material_no, lower(description) FROM spare_parts
  ) WHERE k IS NOT NULL
)
SELECT s.session_id, keys.material_no, CAST(count(*) AS BIGINT) AS searches
FROM part_searches s JOIN keys ON keys.k = lower(s.keyword)
WHERE s.keyword IS NOT NULL AND s.keyword <> ''
GROUP BY 1, 2
"""

# A parameterised report run through the SQL entry point: quantity issued
# per part since a given time, for one direction.
ISSUED_SINCE_QUERY = """
SELECT part_id AS material_no, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS movements
FROM stock_moves
WHERE im_ex_flag = :direction AND date >= :since
GROUP BY part_id
"""
ISSUED_SINCE_ARGS = {"direction": 0, "since": "2025-01-01 00:00:00"}

ISSUED_SINCE_SQL = """
SELECT part_id AS material_no, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS movements
FROM stock_moves
WHERE im_ex_flag = 0 AND date >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY part_id
"""


def search_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SR.search_counts(t.part_searches, t.spare_parts)


def picker_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SR.picker_labels(t.spare_parts, t.employees)


def run_query_job(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per part since a time, through the parameterised SQL entry point."""
    args = dict(ISSUED_SINCE_ARGS)
    query = ISSUED_SINCE_QUERY.replace(":since", "CAST(:since AS TIMESTAMP_NTZ)")
    return run_query(spark, root, query, args)
