"""Ledger analytics: receipts and issues by day, month and part, and totals.

Inputs use the ledger column names of :func:`stockflow.sources.tables.ledger_view`
(movement_id, moved_at, material_no, quantity, direction, employee_id,
position_label, reason).

Scale notes.  The ledger is by far the largest table and one part number can
hold a large share of its rows.  Every operator that values movements at the
current part price aggregates the ledger by part first (Spark combines the
partial sums map-side, so a hot part becomes one row per group before any
shuffle) and only then joins the much smaller result to the parts.  Price is a
property of the part, so ``sum(quantity * price) = price * sum(quantity)``
within a part, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calendar import in_month, in_month_range, month_key, month_start, with_calendar
from stockflow.functions.money import VALUE_TYPE, line_value, zero_sum

RECEIPT = 1
ISSUE = 0


def receipts(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("direction") == RECEIPT)


def issues(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("direction") == ISSUE)


def _part_prices(parts: DataFrame) -> DataFrame:
    return parts.select("material_no", "price")


def priced_movements(ledger: DataFrame, parts: DataFrame) -> DataFrame:
    """Ledger rows of known parts with the part's current price and their value."""
    joined = ledger.join(_part_prices(parts), "material_no", "inner")
    return joined.select(
        "movement_id",
        "moved_at",
        "material_no",
        "quantity",
        "direction",
        "price",
        line_value("quantity", "price").alias("value"),
    )


def monthly_quantity(ledger: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Quantity per 'YYYY-MM' month and direction, orphans included."""
    moves = ledger.where(F.col("direction").isin(RECEIPT, ISSUE) & in_month_range("moved_at", start, end))
    sums = moves.groupBy(month_start("moved_at").alias("month"), "direction").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )
    return sums.withColumn("month", month_key("month"))


def part_month_quantities(ledger: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Quantity per part, month (its first day) and direction: the ledger reduced before any join."""
    moves = ledger.where(F.col("direction").isin(RECEIPT, ISSUE) & in_month_range("moved_at", start, end))
    return moves.groupBy("material_no", month_start("moved_at").alias("month"), "direction").agg(
        F.sum("quantity").alias("quantity")
    )


def monthly_value(
    ledger: DataFrame, parts: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Value at current prices per month and direction, over known parts only."""
    reduced = part_month_quantities(ledger, start, end).join(_part_prices(parts), "material_no", "inner")
    sums = reduced.groupBy("month", "direction").agg(
        zero_sum(line_value("quantity", "price"), VALUE_TYPE).alias("value")
    )
    return sums.withColumn("month", month_key("month"))


def monthly_series(
    ledger: DataFrame, parts: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Quantity (orphans included) and value (known parts) per month and direction.

    One ledger scan: the per-part reduction feeds both sums; a left join keeps
    orphan parts for the quantity while their price, being unknown, adds no value.
    """
    reduced = part_month_quantities(ledger, start, end)
    priced = reduced.join(_part_prices(parts), "material_no", "left")
    sums = priced.groupBy("month", "direction").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        zero_sum(line_value("quantity", "price"), VALUE_TYPE).alias("value"),
    )
    return sums.withColumn("month", month_key("month"))


def month_spine(ledger: DataFrame) -> DataFrame:
    """Every 'YYYY-MM' month from the first to the last movement, gaps included."""
    moves = ledger.where(F.col("direction").isin(RECEIPT, ISSUE))
    bounds = moves.agg(
        F.trunc(F.to_date(F.min("moved_at")), "MM").alias("lo"),
        F.trunc(F.to_date(F.max("moved_at")), "MM").alias("hi"),
    )
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.select(month_key("m").alias("month"))


def consolidate_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger as postings keep it: a receipt row per part and month, an issue
    row per part, position, employee, reason and day.

    A merged row has the lowest id of its group and that row's other fields; a
    receipt moves to the latest time.  An issue with a NULL among its five
    fields stays alone.  Consolidating again changes nothing.
    """
    is_receipt = F.col("direction") == RECEIPT
    day = F.to_date("moved_at")
    issue_key = ["position_label", "employee_id", "reason"]
    complete = F.col("material_no").isNotNull() & day.isNotNull()
    for name in issue_key:
        complete = complete & F.col(name).isNotNull()
    groups = ledger.where(F.col("direction").isin(RECEIPT, ISSUE)).groupBy(
        "direction",
        "material_no",
        F.when(is_receipt, F.trunc(day, "MM")).otherwise(day).alias("_period"),
        *[F.when(~is_receipt, F.col(c)).alias(f"_{c}") for c in issue_key],
        F.when(~is_receipt & ~complete, F.col("movement_id")).alias("_alone"),
    )
    merged = groups.agg(
        F.min("movement_id").alias("movement_id"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.max("moved_at").alias("_latest"),
        F.min_by(F.struct("moved_at", *issue_key), "movement_id").alias("_first"),
    )
    return merged.select(
        "movement_id",
        F.when(is_receipt, F.col("_latest")).otherwise(F.col("_first.moved_at")).alias("moved_at"),
        "material_no",
        "quantity",
        "direction",
        *[F.col(f"_first.{c}").alias(c) for c in ("employee_id", "position_label", "reason")],
    )


def daily_receipts(ledger: DataFrame, parts: DataFrame) -> DataFrame:
    """Quantity received per calendar day and known part."""
    daily = receipts(ledger).groupBy(F.to_date("moved_at").alias("day"), "material_no").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )
    return daily.join(parts.select("material_no"), "material_no", "left_semi").select(
        "day", "material_no", "quantity"
    )


def receipt_total(ledger: DataFrame, parts: DataFrame, year: int, month: int) -> DataFrame:
    """One month's receipts, counting only (day, part) groups with a positive sum."""
    in_scope = ledger.where(in_month("moved_at", year, month))
    daily = daily_receipts(in_scope, parts).where(F.col("quantity") > 0)
    return daily.agg(zero_sum("quantity").alias("total"))


def _counted_issues(ledger: DataFrame, year: int, month: int, month_end: str) -> DataFrame:
    return issues(ledger).where(in_month("moved_at", year, month, month_end))


def issues_by_part(
    ledger: DataFrame, parts: DataFrame, year: int, month: int, month_end: str = "full_day"
) -> DataFrame:
    """One month's quantity issued per known part, with its description."""
    per_part = _counted_issues(ledger, year, month, month_end).groupBy("material_no").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )
    return per_part.join(parts.select("material_no", "description"), "material_no", "inner").select(
        "material_no", "description", "quantity"
    )


def daily_issue_cost(
    ledger: DataFrame, parts: DataFrame, year: int, month: int, month_end: str = "full_day"
) -> DataFrame:
    """One month's quantity issued per day and known part, with its price, by day."""
    daily = _counted_issues(ledger, year, month, month_end).groupBy(
        F.to_date("moved_at").alias("day"), "material_no"
    ).agg(F.sum("quantity").cast("bigint").alias("quantity"))
    joined = daily.join(_part_prices(parts), "material_no", "inner")
    return joined.select("day", "material_no", "price", "quantity").orderBy("day", "material_no")


def issue_totals(
    ledger: DataFrame, parts: DataFrame, year: int, month: int, month_end: str = "full_day"
) -> DataFrame:
    """One month's issued quantity and cost at current prices, FOC included."""
    per_part = _counted_issues(ledger, year, month, month_end).groupBy("material_no").agg(
        F.sum("quantity").alias("quantity")
    )
    joined = per_part.join(_part_prices(parts), "material_no", "inner")
    return joined.agg(
        zero_sum("quantity").alias("quantity"),
        zero_sum(line_value("quantity", "price"), VALUE_TYPE).alias("cost"),
    )


def reporting_years(ledger: DataFrame, parts: DataFrame, first: int = 2020, last: int = 2030) -> DataFrame:
    """Years with positive (day, part) receipt groups, together with first..last."""
    spark = ledger.sparkSession
    positive = daily_receipts(ledger, parts).where(F.col("quantity") > 0)
    years = positive.select(F.year("day").cast("int").alias("year"))
    fixed = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.unionByName(fixed).distinct()


def ledger_time_bounds(ledger: DataFrame) -> DataFrame:
    """First and last movement time."""
    return ledger.agg(
        F.min("moved_at").alias("first_moved_at"), F.max("moved_at").alias("last_moved_at")
    )


def receipt_merge_targets(ledger: DataFrame) -> DataFrame:
    """Per part and month with receipts: the lowest receipt id, where new receipts merge."""
    return receipts(ledger).groupBy("material_no", month_key("moved_at").alias("month")).agg(
        F.min("movement_id").alias("movement_id"),
        F.count(F.lit(1)).cast("bigint").alias("receipt_rows"),
    )


def filter_period(ledger: DataFrame, **period) -> DataFrame:
    """Ledger rows in an optional calendar period (year, quarter, month, month_end)."""
    from stockflow.functions.calendar import in_period

    return ledger.where(in_period("moved_at", **period))


def filter_months(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """Ledger rows whose month lies in the inclusive range [start, end]."""
    return ledger.where(in_month_range("moved_at", start, end))


def ledger_calendar(ledger: DataFrame) -> DataFrame:
    """Calendar fields of each ledger row."""
    return with_calendar(ledger, "moved_at").select(
        "movement_id", "day", "year", "month", "month_key", "minute_text"
    )


def warehouse_kpis(parts: DataFrame, ledger: DataFrame) -> DataFrame:
    """All-time totals in one row, without a cross join.

    Parts, ledger sums and the issued value are stacked as rows of one frame of
    contributions and summed once; each source is scanned once.
    """
    null_long = F.lit(None).cast("bigint")
    null_value = F.lit(None).cast(VALUE_TYPE)
    from_parts = parts.select(
        F.col("stock").cast("bigint").alias("total_stock"),
        line_value("stock", "price").alias("stock_value"),
        null_long.alias("received"),
        null_long.alias("issued"),
        null_value.alias("issued_value"),
    )
    by_part = ledger.where(F.col("direction").isin(RECEIPT, ISSUE)).groupBy("material_no").agg(
        F.sum(F.when(F.col("direction") == RECEIPT, F.col("quantity"))).alias("received"),
        F.sum(F.when(F.col("direction") == ISSUE, F.col("quantity"))).alias("issued"),
    )
    from_ledger = by_part.join(_part_prices(parts), "material_no", "left").select(
        null_long.alias("total_stock"),
        null_value.alias("stock_value"),
        F.col("received").cast("bigint").alias("received"),
        F.col("issued").cast("bigint").alias("issued"),
        line_value("issued", "price").alias("issued_value"),
    )
    both = from_parts.unionByName(from_ledger)
    return both.agg(
        zero_sum("total_stock").alias("total_stock"),
        zero_sum("stock_value", VALUE_TYPE).alias("stock_value"),
        zero_sum("received").alias("received"),
        zero_sum("issued").alias("issued"),
        zero_sum("issued_value", VALUE_TYPE).alias("issued_value"),
    )


def format_amounts(kpis: DataFrame) -> DataFrame:
    """The five dashboard totals as display text."""
    from stockflow.functions.money import format_count, format_dollars

    return kpis.select(
        format_count("total_stock").alias("total_stock_text"),
        format_dollars("stock_value").alias("stock_value_text"),
        format_count("received").alias("received_text"),
        format_count("issued").alias("issued_text"),
        format_dollars("issued_value").alias("issued_value_text"),
    )
