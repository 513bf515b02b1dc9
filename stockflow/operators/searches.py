"""Search-log analytics and picker labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import label


def search_counts(searches: DataFrame, parts: DataFrame) -> DataFrame:
    """Per session and part: how many exact searches found the part.

    A search finds a part when its keyword, lower-cased, equals the whole
    lower-cased material number or description.  Each part contributes its
    distinct lower-cased keys, so a part is found at most once per search, and
    the match is an equi-join on the key (no pairwise comparison).
    """
    keys = parts.select(
        "material_no",
        F.explode(F.array_distinct(F.array(F.lower("material_no"), F.lower("description")))).alias("_key"),
    ).where(F.col("_key").isNotNull())
    asked = searches.where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).select(
        "session_id", F.lower("keyword").alias("_key")
    )
    found = asked.join(keys, "_key", "inner")
    return found.groupBy("session_id", "material_no").agg(F.count(F.lit(1)).cast("bigint").alias("searches"))


# Stock shown after the part label on the issue form ("on hand").
ON_HAND_LABEL = "Tồn"


def picker_labels(parts: DataFrame, employees: DataFrame) -> DataFrame:
    """Display labels of the form pickers, one row per (picker, key).

    * ``issue_part``:   'material_no - description (Tồn: stock)'
    * ``receipt_part``: 'part_no - material_no - description'
    * ``employee``:     'employee_id - name'

    ``key`` carries the value the picker hands to the posting operators, so
    no operator has to parse a key back out of a label.
    """
    issue_part = parts.select(
        F.lit("issue_part").alias("picker"),
        F.col("material_no").alias("key"),
        F.concat(
            label("material_no", "description"),
            F.lit(f" ({ON_HAND_LABEL}: "),
            F.coalesce(F.col("stock").cast("string"), F.lit("")),
            F.lit(")"),
        ).alias("label"),
    )
    receipt_part = parts.select(
        F.lit("receipt_part").alias("picker"),
        F.col("material_no").alias("key"),
        label("part_no", "material_no", "description").alias("label"),
    )
    staff = employees.select(
        F.lit("employee").alias("picker"),
        F.col("employee_id").alias("key"),
        label("employee_id", "name").alias("label"),
    )
    return issue_part.unionByName(receipt_part).unionByName(staff)
