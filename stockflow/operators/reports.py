"""Enriched movement histories and the receipt and issue reports.

Each report is one pass over the ledger joined to bounded per-part lookups:
the part attributes (one row per part), employee names (one row per
employee) and position labels reduced to distinct labels, so no join can
repeat a ledger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calendar import in_month, in_period
from stockflow.functions.text import contains_pattern, is_blank, strip_ws
from stockflow.operators.ledger import ISSUE, RECEIPT

# Placeholder shown for a part whose storage bin is unknown ("undetermined").
UNKNOWN_BIN = "Chưa xác định"
# Movement type shown on the issue report ("goods issue").
ISSUE_TYPE = "Xuất kho"

HISTORY_COLUMNS = [
    "movement_id",
    "moved_at",
    "material_no",
    "description",
    "quantity",
    "direction",
    "employee_name",
    "position_label",
    "reason",
]


def _employee_names(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", F.col("name").alias("employee_name"))


def _keyword_filter(df: DataFrame, keyword: str | None) -> DataFrame:
    """Untrimmed keyword as a regular expression on material_no or description."""
    if is_blank(keyword):
        return df
    return df.where(contains_pattern("material_no", keyword) | contains_pattern("description", keyword))


def movement_history(
    ledger: DataFrame,
    parts: DataFrame,
    employees: DataFrame,
    positions: DataFrame,
    year: int | None = None,
    quarter: str | int | None = None,
    fan_out: bool = False,
) -> DataFrame:
    """Ledger rows of known parts with description, employee name and position.

    ``position_label`` is the ledger label when some position carries exactly
    that label.  Labels shared by several positions count once unless
    ``fan_out`` asks for one row per matching position.
    """
    moves = ledger
    if year is not None or quarter is not None:
        moves = moves.where(in_period("moved_at", year=year, quarter=quarter))
    known = moves.join(parts.select("material_no", "description"), "material_no", "inner")
    named = known.join(_employee_names(employees), "employee_id", "left")
    labels = positions.select(F.col("mc_pos").alias("position_label"), F.col("mc_pos").alias("_label"))
    if not fan_out:
        labels = labels.distinct()
    placed = named.join(labels, "position_label", "left")
    return placed.select(
        "movement_id",
        "moved_at",
        "material_no",
        "description",
        "quantity",
        "direction",
        "employee_name",
        F.col("_label").alias("position_label"),
        "reason",
    )


def search_history(ledger: DataFrame, parts: DataFrame, keyword: str | None) -> DataFrame:
    """Ledger rows of known parts matching the untrimmed keyword in number or description."""
    known = ledger.join(parts.select("material_no", "description"), "material_no", "inner")
    return _keyword_filter(known, keyword)


def _bins_by_clean_key(parts: DataFrame) -> DataFrame:
    """For each material number stripped of outer white space: the bin of the
    smallest matching material number."""
    return parts.groupBy(strip_ws("material_no").alias("_key")).agg(
        F.min_by("bin", "material_no").alias("_bin")
    )


RECEIPT_REPORT_COLUMNS = [
    "movement_id",
    "moved_at",
    "material_no",
    "description",
    "quantity",
    "bin",
    "employee_name",
    "reason",
]


def receipt_report(
    ledger: DataFrame,
    parts: DataFrame,
    employees: DataFrame,
    year: int,
    month: int,
    keyword: str | None = None,
) -> DataFrame:
    """One month's receipts of known parts, newest first, with bin and employee."""
    month_rows = ledger.where((F.col("direction") == RECEIPT) & in_month("moved_at", year, month))
    known = month_rows.join(parts.select("material_no", "description"), "material_no", "inner")
    binned = known.withColumn("_key", strip_ws("material_no")).join(_bins_by_clean_key(parts), "_key", "left")
    named = binned.join(_employee_names(employees), "employee_id", "left")
    report = named.select(
        "movement_id",
        "moved_at",
        "material_no",
        "description",
        "quantity",
        F.coalesce(F.col("_bin"), F.lit(UNKNOWN_BIN)).alias("bin"),
        "employee_name",
        "reason",
    )
    return _keyword_filter(report, keyword).orderBy(F.col("moved_at").desc(), F.col("movement_id").asc())


def machine_names_by_type(machine_groups: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine type id (= group id): the sorted, distinct, trimmed names of
    machines in an existing group, joined with ', '."""
    in_group = machines.join(
        machine_groups.select(F.col("id").alias("group_mc_id")), "group_mc_id", "left_semi"
    )
    names = in_group.select("group_mc_id", strip_ws("name").alias("name")).where(F.col("name").isNotNull())
    grouped = names.groupBy("group_mc_id").agg(F.array_sort(F.collect_set("name")).alias("_names"))
    return grouped.select(
        F.col("group_mc_id").alias("machine_type_id"),
        F.array_join("_names", ", ").alias("machine_names"),
    )


ISSUE_REPORT_COLUMNS = [
    "movement_id",
    "moved_at",
    "material_no",
    "description",
    "quantity",
    "type",
    "bin",
    "employee_name",
    "machine_names",
    "position_label",
]


def issue_report(
    ledger: DataFrame,
    parts: DataFrame,
    employees: DataFrame,
    machine_groups: DataFrame,
    machines: DataFrame,
    year: int | None = None,
    month: int | None = None,
    keyword: str | None = None,
    fan_out: bool = False,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Issues of known parts with bin, employee, compatible machines and position.

    Compatible machine names are reduced to one text per machine type before
    they meet the ledger, so every issue stays one row.  ``fan_out=True``
    instead repeats each issue once per compatible machine and position (and
    needs ``positions``), as a per-machine listing does.
    """
    moves = ledger.where(F.col("direction") == ISSUE)
    if year is not None and month is not None:
        moves = moves.where(in_month("moved_at", year, month))
    elif year is not None or month is not None:
        raise ValueError("year and month must be given together")
    if fan_out:
        if positions is None:
            raise ValueError("fan_out needs the positions table")
        in_group = machines.join(machine_groups.select(F.col("id").alias("group_mc_id")), "group_mc_id", "left_semi")
        fitted = in_group.join(
            positions.select(F.col("mc_id").alias("id")), "id", "left"
        ).select(F.col("group_mc_id").alias("machine_type_id"), strip_ws("name").alias("machine_names"))
        part_info = parts.select("material_no", "description", "bin", "machine_type_id").join(
            fitted, "machine_type_id", "left"
        )
    else:
        part_info = parts.select("material_no", "description", "bin", "machine_type_id")
    known = moves.join(part_info, "material_no", "inner")
    if not fan_out:
        # The texts are long: they join the issues last, from one row for each type.
        known = known.join(machine_names_by_type(machine_groups, machines), "machine_type_id", "left")
    named = known.join(_employee_names(employees), "employee_id", "left")
    report = named.select(
        "movement_id",
        "moved_at",
        "material_no",
        "description",
        "quantity",
        F.lit(ISSUE_TYPE).alias("type"),
        "bin",
        "employee_name",
        "machine_names",
        "position_label",
    )
    return _keyword_filter(report, keyword)
