"""Stock reporting over the part master.

Parts are joined to their machine type by ``machine_type_id = id``; the type
table is a small dimension, so Spark's size-checked broadcast join keeps the
part scan free of shuffles.  Filters are composed as column predicates, so one
scan of the parts serves the list, its cards and the shortage banner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import in_month_range, storage_days
from stockflow.functions.flags import is_short, parse_flag, stock_status
from stockflow.functions.money import VALUE_TYPE, line_value, zero_sum
from stockflow.functions.text import any_column_matches, equals_pattern, is_blank
from stockflow.operators.ordering import number_rows

# Columns searched by the stock page, the issue-form picker and the receipt-form picker.
STOCK_SEARCH_COLUMNS = ["material_no", "part_no", "description", "bin", "cost_center"]
ISSUE_PICKER_COLUMNS = ["description", "material_no", "bin"]
RECEIPT_PICKER_COLUMNS = ["material_no", "description"]

# Default stock range of the stock page filter.
DEFAULT_MIN_STOCK = 0
DEFAULT_MAX_STOCK = 100000

STOCK_VIEW_COLUMNS = [
    "material_no",
    "part_no",
    "description",
    "machine_type",
    "bin",
    "cost_center",
    "price",
    "stock",
    "safety_stock",
    "safety_stock_check",
    "image_url",
    "import_date",
    "export_date",
    "storage_days",
]


def with_machine_type(parts: DataFrame, machine_types: DataFrame) -> DataFrame:
    """Parts with a known machine type and its name as ``machine_type``."""
    types = machine_types.select(
        F.col("id").alias("machine_type_id"), F.col("machine").alias("machine_type")
    )
    return parts.join(types, "machine_type_id", "inner")


def stock_view(parts: DataFrame, machine_types: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Typed parts with their type name and days in storage as of ``as_of``."""
    typed = with_machine_type(parts, machine_types)
    return typed.select(
        "material_no",
        "part_no",
        "description",
        "machine_type",
        "bin",
        "cost_center",
        "price",
        "stock",
        "safety_stock",
        parse_flag("safety_stock_check").alias("safety_stock_check"),
        "image_url",
        "import_date",
        "export_date",
        storage_days("import_date", "export_date", as_of).alias("storage_days"),
    )


def stock_filter(
    keyword: str | None = None,
    min_stock: int | None = DEFAULT_MIN_STOCK,
    max_stock: int | None = DEFAULT_MAX_STOCK,
    machine_type: str | None = None,
    columns: list[str] | None = None,
) -> Column:
    """The stock page filter as one predicate.

    A blank keyword keeps everything; otherwise the trimmed keyword is a
    case-insensitive regular expression searched in ``columns``.  The stock
    range is inclusive and drops NULL stock; ``None`` removes a bound.
    """
    cond = F.lit(True)
    if not is_blank(keyword):
        cond = cond & any_column_matches(columns or STOCK_SEARCH_COLUMNS, keyword.strip())
    if min_stock is not None or max_stock is not None:
        cond = cond & F.col("stock").isNotNull()
    if min_stock is not None:
        cond = cond & (F.col("stock") >= F.lit(min_stock))
    if max_stock is not None:
        cond = cond & (F.col("stock") <= F.lit(max_stock))
    if machine_type is not None:
        cond = cond & (F.col("machine_type") == F.lit(machine_type))
    return cond


def filter_stock(view: DataFrame, **filters) -> DataFrame:
    """Rows of the stock view passing :func:`stock_filter`."""
    return view.where(stock_filter(**filters))


def search_parts(
    parts: DataFrame,
    keyword: str | None,
    columns: list[str] | None = None,
    literal: bool = False,
) -> DataFrame:
    """Parts whose chosen columns contain the trimmed keyword, ignoring case."""
    if is_blank(keyword):
        return parts
    return parts.where(any_column_matches(columns or STOCK_SEARCH_COLUMNS, keyword.strip(), literal))


def match_parts(parts: DataFrame, keyword: str | None) -> DataFrame:
    """Parts whose whole material_no or whole description matches the keyword."""
    if keyword is None or keyword == "":
        return parts
    return parts.where(equals_pattern("material_no", keyword) | equals_pattern("description", keyword))


LOW_STOCK_COLUMNS = [
    "material_no",
    "part_no",
    "description",
    "stock",
    "safety_stock",
    "machine_type",
    "bin",
    "cost_center",
    "price",
    "import_date",
    "export_date",
]


def low_stock(parts: DataFrame, machine_types: DataFrame) -> DataFrame:
    """The shortage list: typed parts with stock strictly below safety stock."""
    typed = with_machine_type(parts, machine_types)
    return typed.where(is_short("stock", "safety_stock")).select(*LOW_STOCK_COLUMNS)


def with_stock_status(parts: DataFrame) -> DataFrame:
    """Every part with its 'Under/Above Safety Stock' label."""
    return parts.select("material_no", stock_status("stock", "safety_stock").alias("status"))


def stock_kpis(parts: DataFrame, machine_types: DataFrame, **filters) -> DataFrame:
    """The stock page cards in one aggregation over the typed parts.

    Count, stock, value and distinct types cover the filtered parts; the
    shortage count covers all typed parts.
    """
    typed = with_machine_type(parts, machine_types)
    passes = stock_filter(**filters)
    return typed.agg(
        F.count_if(passes).cast("bigint").alias("item_count"),
        zero_sum(F.when(passes, F.col("stock"))).alias("total_stock"),
        zero_sum(F.when(passes, line_value("stock", "price")), VALUE_TYPE).alias("total_value"),
        F.count_distinct(F.when(passes, F.col("machine_type"))).cast("bigint").alias("machine_type_count"),
        F.count_if(is_short("stock", "safety_stock")).cast("bigint").alias("low_stock_count"),
    )


def low_stock_alert(parts: DataFrame, machine_types: DataFrame, **filters) -> DataFrame:
    """One row with the number of filtered shortages, or no row when there are none."""
    typed = with_machine_type(parts, machine_types)
    passes = stock_filter(**filters) & is_short("stock", "safety_stock")
    counted = typed.agg(F.count_if(passes).cast("bigint").alias("shortage_count"))
    return counted.where(F.col("shortage_count") > 0)


def rank_stock(parts: DataFrame) -> DataFrame:
    """Every part numbered by stock, highest first, NULL stock last, ties by material_no."""
    ranked = number_rows(
        parts.select("material_no", "stock"),
        [F.col("stock").desc_nulls_last(), F.col("material_no").asc()],
        "rank",
    )
    return ranked.select("material_no", "stock", "rank")


SORT_COLUMNS = [c for c in STOCK_VIEW_COLUMNS if c not in ("image_url", "storage_days")]


def sort_stock_list(
    parts: DataFrame, machine_types: DataFrame, column: str = "description", descending: bool = False
) -> DataFrame:
    """The place of each typed part when the stock list is sorted by ``column``.

    NULL is the lowest value; ties go by material_no, ascending either way.
    """
    if column not in SORT_COLUMNS:
        raise ValueError(f"the stock list can't be sorted by {column!r}")
    typed = with_machine_type(parts, machine_types)
    value = parse_flag(column) if column == "safety_stock_check" else F.col(column)
    listed = typed.select("material_no", value.alias("_value"))
    first = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_first()
    return number_rows(listed, [first, F.col("material_no").asc()], "rank").select("material_no", "rank")


def stock_age_buckets(parts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Number, stock and value of all parts by their days in storage, to review slow movers.

    'restocked' parts were received after their last issue; 'unknown' ones have no receipt.
    """
    days = storage_days("import_date", "export_date", as_of)
    bucket = (
        F.when(days.isNull(), "unknown")
        .when(days < 0, "restocked")
        .when(days <= 30, "0-30")
        .when(days <= 90, "31-90")
        .when(days <= 365, "91-365")
        .otherwise("over 365")
    )
    return parts.groupBy(bucket.alias("age_bucket")).agg(
        F.count("*").alias("part_count"),
        zero_sum("stock").alias("stock"),
        zero_sum(line_value("stock", "price"), VALUE_TYPE).alias("value"),
    )


def top_stock_part(parts: DataFrame, machine_types: DataFrame, **filters) -> DataFrame:
    """The filtered part with the most stock (smallest material_no among ties), or 'N/A'."""
    typed = with_machine_type(parts, machine_types)
    candidates = typed.where(stock_filter(**filters) & F.col("stock").isNotNull())
    best = F.min_by("material_no", F.struct((-F.col("stock")).alias("s"), F.col("material_no").alias("m")))
    return candidates.agg(F.coalesce(best, F.lit("N/A")).alias("material_no"))


# Attribute names of the part detail card, in display order.
DETAIL_ATTRIBUTES = [
    "Material No",
    "Part No",
    "Description",
    "Machine Type",
    "Location (bin)",
    "Cost Center",
    "Stock",
    "Safety Stock",
    "Safety Stock Check",
    "Price",
    "Image",
]

NO_IMAGE = "No Image"


def part_details(parts: DataFrame, machine_types: DataFrame) -> DataFrame:
    """Eleven (attribute, value) rows per typed part, values as text."""
    typed = with_machine_type(parts, machine_types)
    flag = F.when(parse_flag("safety_stock_check") == F.lit(True), F.lit("Yes")).otherwise(F.lit("No"))
    image = F.when(F.coalesce(F.col("image_url"), F.lit("")) == "", F.lit(NO_IMAGE)).otherwise(F.col("image_url"))
    values = [
        F.col("material_no"),
        F.col("part_no"),
        F.col("description"),
        F.col("machine_type"),
        F.col("bin"),
        F.col("cost_center"),
        F.col("stock").cast("string"),
        F.col("safety_stock").cast("string"),
        flag,
        F.col("price").cast("decimal(38,2)").cast("string"),
        image,
    ]
    wide = typed.select(
        F.col("material_no").alias("_key"),
        *[v.cast("string").alias(name) for v, name in zip(values, DETAIL_ATTRIBUTES)],
    )
    long = wide.unpivot("_key", DETAIL_ATTRIBUTES, "attribute", "value")
    return long.select(F.col("_key").alias("material_no"), "attribute", "value")


def filter_options(
    parts: DataFrame, machine_types: DataFrame, employees: DataFrame, positions: DataFrame
) -> DataFrame:
    """(option, value) pairs offered by the list filters; NULLs left out."""
    used_types = machine_types.join(
        parts.select(F.col("machine_type_id").alias("id")).distinct(), "id", "left_semi"
    ).select(F.lit("machine_type").alias("option"), F.col("machine").alias("value"))
    staff = [
        employees.select(F.lit(c).alias("option"), F.col(c).alias("value")) for c in ("title", "level", "address")
    ]
    labels = positions.select(F.lit("position_label").alias("option"), F.col("mc_pos").alias("value"))
    out = used_types
    for frame in staff + [labels]:
        out = out.unionByName(frame)
    return out.where(F.col("value").isNotNull()).distinct()


def last_inbound(parts: DataFrame, start: str, end: str) -> DataFrame:
    """Parts last received in [start, end] that still hold stock.

    ``last_inbound_date`` is the latest ``import_date`` per material number;
    with unique part numbers that is the row's own.
    """
    considered = parts.where(in_month_range("import_date", start, end))
    latest = F.max("import_date").over(Window.partitionBy("material_no"))
    return considered.withColumn("last_inbound_date", latest).where(F.col("stock") > 0).select(
        "material_no", "description", "stock", "price", "safety_stock", "import_date", "last_inbound_date"
    )
