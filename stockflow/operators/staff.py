"""Staff list filters and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.flags import recode_gender
from stockflow.functions.text import contains_pattern, contains_text, is_blank

# Stored working-status codes: '1' working, '0' left.
WORKING = "1"
LEFT = "0"

# Hiring-year bounds used when no start date is known.
DEFAULT_FIRST_YEAR = 2000


def filter_employees(
    employees: DataFrame,
    keyword: str | None = None,
    status: str | None = None,
    title: str | None = None,
    start_years: list[int] | None = None,
    addresses: list[str] | None = None,
    email_keyword: str | None = None,
) -> DataFrame:
    """Staff passing every given filter; blank or missing filters keep all."""
    df = employees.withColumn("start_year", F.year("start_date").cast("int"))
    if not is_blank(keyword):
        kw = keyword.strip()
        df = df.where(contains_pattern("name", kw) | contains_pattern("employee_id", kw))
    if not is_blank(status):
        if status == "working":
            df = df.where(F.col("active") == F.lit(WORKING))
        elif status == "left":
            df = df.where(F.col("active") == F.lit(LEFT))
        else:
            raise ValueError(f"status must be 'working' or 'left', not {status!r}")
    if not is_blank(title):
        df = df.where(F.col("title") == F.lit(title))
    if start_years:
        df = df.where(F.col("start_year").isin([int(y) for y in start_years]))
    if addresses:
        df = df.where(F.col("address").isin(list(addresses)))
    if not is_blank(email_keyword):
        df = df.where(contains_text("email", email_keyword.strip()))
    return df.select("employee_id", "name", "title", "level", "active", "start_year")


def headcount_by_title(employees: DataFrame) -> DataFrame:
    """Staff per exact, non-NULL title, former staff included."""
    return (
        employees.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).cast("bigint").alias("headcount"))
    )


def gender_share(employees: DataFrame) -> DataFrame:
    """Count and percentage per recoded, non-NULL gender.

    The total comes from a one-row aggregate joined on a constant key, so the
    per-gender counts are never gathered into a single partition.
    """
    recoded = employees.select(recode_gender("gender").alias("gender")).where(F.col("gender").isNotNull())
    counts = recoded.groupBy("gender").agg(F.count(F.lit(1)).cast("bigint").alias("headcount"))
    total = recoded.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k", "inner")
    return joined.select(
        "gender",
        "headcount",
        (F.lit(100.0) * F.col("headcount") / F.col("_total")).cast("double").alias("share"),
    )


def hiring_year_bounds(employees: DataFrame, as_of: dt.date) -> DataFrame:
    """First and last hiring year; 2000 and the year of ``as_of`` when none is known."""
    years = employees.agg(
        F.min(F.year("start_date")).alias("lo"), F.max(F.year("start_date")).alias("hi")
    )
    return years.select(
        F.coalesce(F.col("lo"), F.lit(DEFAULT_FIRST_YEAR)).cast("int").alias("first_year"),
        F.coalesce(F.col("hi"), F.lit(as_of.year)).cast("int").alias("last_year"),
    )
