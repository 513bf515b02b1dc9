"""What to order, what to control most closely, and what to take from which bin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import ts
from stockflow.functions.money import line_value
from stockflow.operators.ledger import issues
from stockflow.operators.ordering import rank_in_groups
from stockflow.operators.posting import FOC_REASON, ISSUE_KIND

YEAR_DAYS = 365
UNKNOWN_BIN = "Chưa xác định"


def reorder_list(parts: DataFrame, ledger: DataFrame, days: int = 30) -> DataFrame:
    """Parts that the use expected in ``days`` takes below safety stock, with the quantity to buy and its cost.

    Use is expected to go on as in the last 365 days of the ledger; free issues
    don't count, as they never reduce stock.  Parts with NULL stock or safety
    stock are left out; a NULL price gives a NULL cost.
    """
    last = ledger.agg(F.max("moved_at")).first()[0] or dt.datetime(1970, 1, 1)
    end = dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1)
    lately = (F.col("moved_at") >= ts(end - dt.timedelta(days=YEAR_DAYS))) & (F.col("moved_at") < ts(end))
    charged = issues(ledger).where(lately & ~F.col("reason").eqNullSafe(F.lit(FOC_REASON)))
    used = charged.groupBy("material_no").agg(F.sum("quantity").alias("_used"))
    # In 365ths of a unit, so that nothing is rounded.
    lacking = (F.col("safety_stock") - F.col("stock")) * YEAR_DAYS + F.col("used_last_year") * days
    return (
        parts.join(used, "material_no", "left")
        .withColumn("used_last_year", F.coalesce("_used", F.lit(0)))
        .withColumn("_lacking", lacking)
        .where(F.col("_lacking") > 0)
        .withColumn("order_quantity", F.expr(f"(_lacking + {YEAR_DAYS - 1}) div {YEAR_DAYS}"))
        .select("material_no", "stock", "safety_stock", "used_last_year", "order_quantity", line_value("order_quantity", "price").cast("decimal(38,2)").alias("cost"))
    )


def abc_classes(parts: DataFrame, ledger: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Each year's issued parts by value at current prices, with their class.

    The parts ranked before a part decide: it is an A part while they hold less
    than ``a_share`` percent of the year's value, a B part below ``b_share``, and
    a C part after that, or if the year has no value.
    """
    quantities = issues(ledger).groupBy(F.year("moved_at").alias("year"), "material_no").agg(F.sum("quantity").alias("quantity"))
    value = F.coalesce(line_value("quantity", "price"), F.lit(0)).cast("decimal(38,2)")
    valued = quantities.join(parts.select("material_no", "price"), "material_no").select("year", "material_no", value.alias("value"))
    ranked = rank_in_groups(valued, "year", [F.desc("value"), F.col("material_no")], "value")
    some = F.col("total") > 0
    before = (F.col("running") - F.col("value")) * 100
    return ranked.select(
        "year",
        "material_no",
        "value",
        F.col("rank").cast("bigint").alias("rank"),
        F.when(some, 100 * F.col("running").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(some & (before < F.col("total") * a_share), "A").when(some & (before < F.col("total") * b_share), "B").otherwise("C").alias("abc_class"),
    )


def picking_list(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """What each day's issue forms take, numbered in the order of the bins.

    Bins are compared without outer white space and in upper case; parts without
    a bin come last.  Stock is not checked.
    """
    forms = requests.where((F.col("kind") == ISSUE_KIND) & (F.col("quantity") >= 1)).distinct()
    taken = forms.groupBy(F.to_date("requested_at").alias("day"), "material_no").agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("forms"))
    place = F.coalesce(F.upper(F.regexp_replace("bin", r"^[ \t]+|[ \t]+$", "")), F.lit(""))
    walk = Window.partitionBy("day").orderBy(place == "", place, "material_no")
    return taken.join(parts.select("material_no", "description", "bin"), "material_no").select(
        "day",
        "material_no",
        "description",
        F.coalesce("bin", F.lit(UNKNOWN_BIN)).alias("bin"),
        "quantity",
        "forms",
        F.row_number().over(walk).cast("bigint").alias("pick_no"),
    )
