"""Master-data changes from submitted forms: new and edited parts, new and
edited staff, new machines.

Requests in a batch behave as if applied one by one in (requested_at,
request_id) order.  "First accepted wins" and "last edit wins" are written as
``min_by`` / ``max_by`` aggregations per key, which Spark combines map-side,
so a key repeated in many requests never gathers into one buffered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import strip_ws
from stockflow.operators.posting import REQUEST_ROW_IDS
from stockflow.sources.schemas import RAW_SCHEMAS

MISSING_FIELD = "missing_field"
UNKNOWN_MACHINE_TYPE = "unknown_machine_type"
NEGATIVE_AMOUNT = "negative_amount"
DUPLICATE = "duplicate"
DUPLICATE_ID = "duplicate_id"
UNKNOWN_GROUP = "unknown_group"
ACCEPTED = "accepted"

# Part number stored when a new part has none ("none").
NO_PART_NO = "Không có"
# Reason of the opening receipt of a newly registered part ("new material added").
NEW_PART_REASON = "Thêm vật liệu mới"
# Department of machines added from the form.
DEFAULT_DEPT_ID = 1

# A new row's id is one of these numbers plus its form's id: above all stored ids
# and, in the ledger, above the rows of stock requests.
FORM_ROW_IDS = 2 * REQUEST_ROW_IDS
MACHINE_FORM_IDS = 10**15


def _order_key():
    return F.struct(F.col("requested_at"), F.col("request_id"))


def _blank(col) -> F.Column:
    return col.isNull() | (strip_ws(col) == "")


def register_parts(part_requests: DataFrame, spare_parts: DataFrame, machine_types: DataFrame) -> DataFrame:
    """Decide each 'new' part request; one row per request.

    Adds request_id, material_no, status, machine_type_id, part_no, stock plus
    the remaining request columns needed to write accepted parts.
    """
    new = part_requests.where(F.col("action") == "new").drop("machine_type_id")
    types = machine_types.groupBy(F.col("machine").alias("machine_type")).agg(
        F.min("id").alias("machine_type_id")
    )
    typed = new.join(types, "machine_type", "left")
    status = (
        F.when(_blank(F.col("material_no")) | _blank(F.col("description")), F.lit(MISSING_FIELD))
        .when(F.col("machine_type_id").isNull(), F.lit(UNKNOWN_MACHINE_TYPE))
        .when(
            F.col("price").isNull()
            | (F.col("price") < 0)
            | (F.col("stock") < 0)
            | (F.col("safety_stock") < 0),
            F.lit(NEGATIVE_AMOUNT),
        )
    )
    checked = typed.withColumn("_pre", status)
    firsts = (
        checked.where(F.col("_pre").isNull())
        .groupBy("material_no")
        .agg(F.min_by("request_id", _order_key()).alias("_first"))
    )
    existing = spare_parts.select("material_no", F.lit(True).alias("_exists"))
    decided = checked.join(firsts, "material_no", "left").join(existing, "material_no", "left")
    final = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_exists").isNotNull() | (F.col("request_id") != F.col("_first")), F.lit(DUPLICATE))
        .otherwise(F.lit(ACCEPTED))
    )
    part_no = F.when(_blank(F.col("part_no")), F.lit(NO_PART_NO)).otherwise(F.col("part_no"))
    return decided.select(
        "request_id",
        "material_no",
        final.alias("status"),
        "machine_type_id",
        part_no.alias("part_no"),
        "stock",
        "requested_at",
        "description",
        "bin",
        "cost_center",
        "price",
        "safety_stock",
        "safety_stock_check",
        "employee_id",
    )


def registered_parts(decisions: DataFrame) -> DataFrame:
    """Accepted registrations as part rows, received at their request time."""
    accepted = decisions.where(F.col("status") == ACCEPTED)
    return accepted.select(
        "material_no",
        "description",
        "part_no",
        "machine_type_id",
        "bin",
        "cost_center",
        "price",
        "stock",
        "safety_stock",
        F.col("safety_stock_check").cast("string").alias("safety_stock_check"),
        F.lit(None).cast("string").alias("image_url"),
        F.col("requested_at").alias("import_date"),
        F.lit(None).cast("timestamp_ntz").alias("export_date"),
    )


def opening_receipts(decisions: DataFrame) -> DataFrame:
    """A receipt ledger row for each accepted part whose opening stock is above 0."""
    opened = decisions.where((F.col("status") == ACCEPTED) & (F.col("stock") > 0))
    return opened.select(
        (F.lit(FORM_ROW_IDS) + F.col("request_id")).alias("movement_id"),
        F.col("requested_at").alias("moved_at"),
        "material_no",
        F.col("stock").alias("quantity"),
        F.lit(1).alias("direction"),
        "employee_id",
        F.lit(None).cast("string").alias("position_label"),
        F.lit(NEW_PART_REASON).alias("reason"),
    )


EDIT_COLUMNS = [
    "description",
    "part_no",
    "machine_type_id",
    "bin",
    "cost_center",
    "price",
    "safety_stock",
    "safety_stock_check",
]


def edit_parts(part_requests: DataFrame, spare_parts: DataFrame) -> DataFrame:
    """The winning accepted edit per part: attributes overwritten, stock set to
    the edited stock minus the quantity taken out.  Keys never change."""
    edits = part_requests.where(F.col("action") == "edit")
    known = edits.join(spare_parts.select("material_no"), "material_no", "left_semi")
    new_stock = F.col("stock") - F.coalesce(F.col("quantity_out"), F.lit(0))
    valid = known.where(F.col("stock").isNotNull() & (new_stock >= 0)).withColumn("_new_stock", new_stock)
    winner = valid.groupBy("material_no").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in EDIT_COLUMNS], F.col("_new_stock"), F.col("request_id")),
            _order_key(),
        ).alias("_w")
    )
    return winner.select(
        "material_no",
        *[F.col(f"_w.{c}").alias(c) for c in EDIT_COLUMNS[:6]],
        F.col("_w._new_stock").cast("bigint").alias("stock"),
        F.col("_w.safety_stock").alias("safety_stock"),
        F.col("_w.safety_stock_check").alias("safety_stock_check"),
        F.col("_w.request_id").alias("request_id"),
    )


def edited_part_rows(spare_parts: DataFrame, edits: DataFrame) -> DataFrame:
    """Part rows after the edits, other columns unchanged (stored column types)."""
    current = spare_parts.join(edits.select("material_no"), "material_no", "left_semi")
    joined = current.alias("p").join(edits.alias("e"), "material_no", "inner")
    cols = []
    for f in RAW_SCHEMAS["spare_parts"].fields:
        if f.name == "material_no":
            cols.append(F.col("material_no"))
        elif f.name in EDIT_COLUMNS or f.name == "stock":
            cols.append(F.col(f"e.{f.name}").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"p.{f.name}").alias(f.name))
    return joined.select(*cols)


STAFF_TEXT = ["employee_id", "name", "title", "level", "active", "address", "phone_number", "email", "gender"]


def add_employees(staff_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Decide each 'add' request after trimming text; one row per request.

    Returns request_id, employee_id, status and the trimmed staff columns.
    """
    adds = staff_requests.where(F.col("action") == "add")
    trimmed = adds.select(
        "request_id",
        "requested_at",
        *[strip_ws(c).alias(c) if c in STAFF_TEXT else F.col(c) for c in [f.name for f in RAW_SCHEMAS["employees"].fields]],
    )
    pre = F.when(_blank(F.col("employee_id")) | _blank(F.col("name")), F.lit(MISSING_FIELD))
    checked = trimmed.withColumn("_pre", pre)
    firsts = (
        checked.where(F.col("_pre").isNull())
        .groupBy("employee_id")
        .agg(F.min_by("request_id", _order_key()).alias("_first"))
    )
    existing = employees.select("employee_id", F.lit(True).alias("_exists"))
    decided = checked.join(firsts, "employee_id", "left").join(existing, "employee_id", "left")
    status = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_exists").isNotNull() | (F.col("request_id") != F.col("_first")), F.lit(DUPLICATE_ID))
        .otherwise(F.lit(ACCEPTED))
    )
    staff_cols = [f.name for f in RAW_SCHEMAS["employees"].fields]
    return decided.select("request_id", "employee_id", status.alias("status"), *[c for c in staff_cols if c != "employee_id"])


def added_staff_rows(decisions: DataFrame) -> DataFrame:
    """Accepted new staff as rows of the staff table."""
    staff_cols = [f.name for f in RAW_SCHEMAS["employees"].fields]
    return decisions.where(F.col("status") == ACCEPTED).select(*staff_cols)


def update_employees(staff_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """The last 'update' per existing employee: name, title, level and active."""
    updates = staff_requests.where(F.col("action") == "update").join(
        employees.select("employee_id"), "employee_id", "left_semi"
    )
    winner = updates.groupBy("employee_id").agg(
        F.max_by(F.struct("name", "title", "level", "active", "request_id"), _order_key()).alias("_w")
    )
    return winner.select(
        "employee_id",
        F.col("_w.name").alias("name"),
        F.col("_w.title").alias("title"),
        F.col("_w.level").alias("level"),
        F.col("_w.active").alias("active"),
        F.col("_w.request_id").alias("request_id"),
    )


def updated_staff_rows(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Staff rows with the updated fields replaced, other columns unchanged."""
    joined = employees.alias("s").join(updates.alias("u"), "employee_id", "inner")
    cols = []
    for f in RAW_SCHEMAS["employees"].fields:
        if f.name == "employee_id":
            cols.append(F.col("employee_id"))
        elif f.name in ("name", "title", "level", "active"):
            cols.append(F.col(f"u.{f.name}").alias(f.name))
        else:
            cols.append(F.col(f"s.{f.name}").alias(f.name))
    return joined.select(*cols)


def add_machines(machine_requests: DataFrame, machine_groups: DataFrame) -> DataFrame:
    """Decide each new-machine request; one row per request."""
    groups = machine_groups.groupBy(F.col("mc_name").alias("group_name")).agg(F.min("id").alias("group_id"))
    req = machine_requests.select(
        "request_id",
        "requested_at",
        strip_ws("machine_name").alias("machine_name"),
        "group_name",
        strip_ws("mc_pos").alias("position_label"),
    )
    joined = req.join(groups, "group_name", "left")
    status = (
        F.when(_blank(F.col("machine_name")) | _blank(F.col("position_label")), F.lit(MISSING_FIELD))
        .when(F.col("group_id").isNull(), F.lit(UNKNOWN_GROUP))
        .otherwise(F.lit(ACCEPTED))
    )
    decided = joined.withColumn("status", status)
    return decided.select(
        "request_id",
        "status",
        "machine_name",
        "group_id",
        F.when(F.col("status") == ACCEPTED, F.lit(DEFAULT_DEPT_ID).cast("bigint")).alias("dept_id"),
        "position_label",
    )


def new_machine_rows(decisions: DataFrame) -> DataFrame:
    """Machine rows for accepted requests; their ids follow from those of the requests."""
    accepted = decisions.where(F.col("status") == ACCEPTED)
    return accepted.select(
        (F.lit(MACHINE_FORM_IDS) + F.col("request_id")).alias("id"),
        F.col("machine_name").alias("name"),
        F.col("group_id").alias("group_mc_id"),
        "dept_id",
    )


def new_position_rows(decisions: DataFrame) -> DataFrame:
    """One position per accepted machine, pointing at the new machine id."""
    accepted = decisions.where(F.col("status") == ACCEPTED)
    return accepted.select(
        (F.lit(MACHINE_FORM_IDS) + F.col("request_id")).alias("id"),
        (F.lit(MACHINE_FORM_IDS) + F.col("request_id")).alias("mc_id"),
        F.col("position_label").alias("mc_pos"),
    )
