"""Month-end stock rebuilt from today's balances and the movements since.

The ledger is first reduced to one row per part and month, so a part with a
large share of the movements costs no more than any other afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import month_key, month_start, ts
from stockflow.functions.money import zero_sum
from stockflow.operators.ledger import ISSUE, RECEIPT
from stockflow.operators.posting import FOC_REASON, ISSUE_KIND, RECEIPT_KIND


def _months(first: dt.datetime | None, last: dt.datetime | None) -> Column:
    """The first day of every month from ``first`` to ``last``; none if there is no time."""
    if first is None:
        return F.array().cast("array<date>")
    start, end = (F.trunc(F.to_date(ts(t)), "MM") for t in (first, last))
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def _monthly_changes(ledger: DataFrame) -> DataFrame:
    """(material_no, start, issued, change): issues and stock change per part and month.

    Free-of-charge issues count as issued but never reduced stock.
    """
    is_issue = F.col("direction") == ISSUE
    change = (
        F.when(F.col("direction") == RECEIPT, F.col("quantity"))
        .when(is_issue & ~F.col("reason").eqNullSafe(FOC_REASON), -F.col("quantity"))
    )
    return ledger.where("moved_at is not null").groupBy("material_no", month_start("moved_at").alias("start")).agg(
        zero_sum(F.when(is_issue, F.col("quantity"))).alias("issued"), zero_sum(change).alias("change")
    )


def monthly_part_turnover(parts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Quantity issued against average stock, for each part with known stock and each month of the ledger.

    The average is that of the stock at both ends of the month; ``turnover`` is
    NULL where it isn't above 0.
    """
    span = ledger.agg(F.min("moved_at"), F.max("moved_at")).first()
    listed = parts.where("stock is not null").select("material_no", "stock", F.explode(_months(*span)).alias("start"))
    joined = listed.join(_monthly_changes(ledger), ["material_no", "start"], "left").fillna(0, ["issued", "change"])
    later = Window.partitionBy("material_no").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1)
    at_end = F.col("stock") - F.coalesce(F.sum("change").over(later), F.lit(0))
    average = F.col("average_stock")
    return joined.withColumn("average_stock", at_end - F.col("change") / 2).select(
        "material_no",
        month_key("start").alias("month"),
        "issued",
        "average_stock",
        F.when(average > 0, F.col("issued") / average).alias("turnover"),
    )


def shortage_history(parts: DataFrame, ledger: DataFrame, requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """How many parts were below their safety stock at the end of each month.

    ``accepted`` are the requests that changed today's stock.  A part adds 1 to
    the month in which it falls short and takes 1 off when it recovers, so only
    months with changes are looked at for each part.
    """
    times = ledger.select("moved_at").union(requests.select("requested_at"))
    span = times.agg(F.min("moved_at"), F.max("moved_at")).first()
    months = _months(*span)
    considered = parts.where("stock is not null and safety_stock is not null").select("material_no", "stock", "safety_stock")
    quantity = (
        F.when(F.col("kind") == RECEIPT_KIND, F.col("quantity"))
        .when((F.col("kind") == ISSUE_KIND) & ~F.col("is_foc"), -F.col("quantity"))
    )
    posted = accepted.groupBy("material_no", month_start("requested_at").alias("start")).agg(zero_sum(quantity).alias("change"))
    none = F.lit(0).cast("bigint")
    # Today's stock holds the ledger's changes already, but not those of the requests.
    changes = (
        _monthly_changes(ledger).select("material_no", "start", "change", F.col("change").alias("held"))
        .union(posted.select("material_no", "start", "change", none))
        .union(considered.select("material_no", F.get(months, F.lit(0)), none, none))
    )
    merged = changes.groupBy("material_no", "start").agg(F.sum("change").alias("change"), F.sum("held").alias("held"))
    part = Window.partitionBy("material_no")
    so_far = part.orderBy("start")
    at_end = F.col("stock") - F.sum("held").over(part) + F.sum("change").over(so_far)
    short = merged.join(considered, "material_no").withColumn("short", (at_end < F.col("safety_stock")).cast("int"))
    turns = short.select("start", (F.col("short") - F.coalesce(F.lag("short").over(so_far), F.lit(0))).alias("turn"))
    by_month = turns.groupBy("start").agg(F.sum("turn").alias("turn"))
    listed = parts.sparkSession.range(1).select(F.explode(months).alias("start"))
    # One row for each month: small enough for a single task.
    return listed.join(by_month, "start", "left").select(
        month_key("start").alias("month"),
        F.coalesce(F.sum("turn").over(Window.orderBy("start")), F.lit(0)).cast("bigint").alias("short_parts"),
    )
