"""Declared schemas of the raw inventory tables.

Reading with a declared schema keeps types stable whatever the files hold and
lets Spark skip schema inference.  Column names are those of the stored tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SPARE_PARTS = _schema(
    ("material_no", StringType()),
    ("description", StringType()),
    ("part_no", StringType()),
    ("machine_type_id", LongType()),
    ("bin", StringType()),
    ("cost_center", StringType()),
    ("price", PRICE),
    ("stock", LongType()),
    ("safety_stock", LongType()),
    ("safety_stock_check", StringType()),
    ("image_url", StringType()),
    ("import_date", TimestampNTZType()),
    ("export_date", TimestampNTZType()),
)

STOCK_MOVES = _schema(
    ("id", LongType()),
    ("date", TimestampNTZType()),
    ("part_id", StringType()),
    ("quantity", LongType()),
    ("im_ex_flag", IntegerType()),
    ("empl_id", StringType()),
    ("mc_pos_id", StringType()),
    ("reason", StringType()),
)

STOCK_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
    ("kind", StringType()),
    ("material_no", StringType()),
    ("quantity", LongType()),
    ("price", PRICE),
    ("employee_id", StringType()),
    ("machine_name", StringType()),
    ("mc_pos", StringType()),
    ("reason", StringType()),
    ("is_foc", BooleanType()),
)

ISSUE_POSITIONS = _schema(("request_id", LongType()), ("position_id", LongType()))

EMPLOYEES = _schema(
    ("employee_id", StringType()),
    ("name", StringType()),
    ("title", StringType()),
    ("level", StringType()),
    ("active", StringType()),
    ("birthday", DateType()),
    ("start_date", DateType()),
    ("address", StringType()),
    ("phone_number", StringType()),
    ("email", StringType()),
    ("gender", StringType()),
)

MACHINE_TYPES = _schema(("id", LongType()), ("machine", StringType()))

MACHINE_GROUPS = _schema(("id", LongType()), ("mc_name", StringType()))

MACHINES = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("group_mc_id", LongType()),
    ("dept_id", LongType()),
)

MACHINE_POSITIONS = _schema(
    ("id", LongType()),
    ("mc_id", LongType()),
    ("mc_pos", StringType()),
)

PART_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("action", StringType()),
    ("material_no", StringType()),
    ("description", StringType()),
    ("machine_type", StringType()),
    ("machine_type_id", LongType()),
    ("part_no", StringType()),
    ("bin", StringType()),
    ("cost_center", StringType()),
    ("price", PRICE),
    ("stock", LongType()),
    ("safety_stock", LongType()),
    ("safety_stock_check", BooleanType()),
    ("quantity_out", LongType()),
    ("employee_id", StringType()),
)

STAFF_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("requested_at", TimestampNTZType(), True),
        StructField("action", StringType(), True),
    ]
    + list(EMPLOYEES.fields)
)

MACHINE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("machine_name", StringType()),
    ("group_name", StringType()),
    ("mc_pos", StringType()),
)

PART_SEARCHES = _schema(
    ("search_id", LongType()),
    ("session_id", StringType()),
    ("searched_at", TimestampNTZType()),
    ("keyword", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "spare_parts": SPARE_PARTS,
    "stock_moves": STOCK_MOVES,
    "stock_requests": STOCK_REQUESTS,
    "issue_positions": ISSUE_POSITIONS,
    "employees": EMPLOYEES,
    "machine_types": MACHINE_TYPES,
    "machine_groups": MACHINE_GROUPS,
    "machines": MACHINES,
    "machine_positions": MACHINE_POSITIONS,
    "part_requests": PART_REQUESTS,
    "staff_requests": STAFF_REQUESTS,
    "machine_requests": MACHINE_REQUESTS,
    "part_searches": PART_SEARCHES,
}
