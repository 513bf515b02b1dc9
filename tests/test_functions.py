import datetime as dt
from decimal import Decimal

import pytest

from stockflow.functions import calendar, money, text


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_ws_removes_tabs_and_spaces(spark):
    assert one(spark, text.strip_ws("v"), "\t a b \n", "v string") == "a b"
    assert one(spark, text.strip_ws("v"), None, "v string") is None


def test_contains_pattern_folds_vietnamese_case(spark):
    assert one(spark, text.contains_pattern("v", "ống dẫn"), "Ống dẫn khí", "v string") is True
    assert one(spark, text.contains_pattern("v", "ống"), None, "v string") is False


def test_equals_pattern_is_whole_value(spark):
    assert one(spark, text.equals_pattern("v", "bearing"), "Bearing", "v string") is True
    assert one(spark, text.equals_pattern("v", "bearing"), "Bearing 6204", "v string") is False
    assert one(spark, text.equals_pattern("v", "bearing"), "bearing ", "v string") is False


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 7, 5, 59),)], "moved_at timestamp_ntz")
    row = calendar.with_calendar(df).first()
    assert row["day"] == dt.date(2024, 3, 9)
    assert (row["year"], row["month"]) == (2024, 3)
    assert row["month_key"] == "2024-03"
    assert row["minute_text"] == "2024-03-09 07:05"


def test_quarter_must_be_named():
    with pytest.raises(ValueError):
        calendar.in_period("moved_at", quarter="Q5")


def test_month_end_midnight(spark):
    rows = [(dt.datetime(2025, 1, 31, 0, 0),), (dt.datetime(2025, 1, 31, 0, 1),), (dt.datetime(2025, 1, 1),)]
    df = spark.createDataFrame(rows, "moved_at timestamp_ntz")
    assert df.where(calendar.in_month("moved_at", 2025, 1)).count() == 3
    assert df.where(calendar.in_month("moved_at", 2025, 1, "midnight")).count() == 2


def test_format_amounts_round_half_even(spark):
    df = spark.createDataFrame(
        [(Decimal("2.50"),), (Decimal("3.50"),), (Decimal("-1234.40"),), (Decimal("1234567.49"),)],
        "v decimal(38,2)",
    )
    got = [r["t"] for r in df.select(money.format_dollars("v").alias("t")).collect()]
    assert got == ["$2", "$4", "$-1,234", "$1,234,567"]
    assert one(spark, money.format_count("v"), 12345, "v bigint") == "12,345 cái"


def test_storage_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 10, 8), None), (dt.datetime(2025, 2, 5, 9), dt.datetime(2025, 1, 31, 15)), (None, None)],
        "i timestamp_ntz, e timestamp_ntz",
    )
    got = [r["d"] for r in df.select(calendar.storage_days("i", "e", dt.datetime(2025, 3, 1)).alias("d")).collect()]
    assert got == [50, -5, None]


def test_line_value_is_exact_decimal(spark):
    df = spark.createDataFrame([(3, Decimal("0.10")), (None, Decimal("1.00"))], "q bigint, p decimal(18,2)")
    got = [r["v"] for r in df.select(money.line_value("q", "p").alias("v")).collect()]
    assert got == [Decimal("0.30"), None]
    assert df.select(money.line_value("q", "p")).schema[0].dataType.simpleString() == "decimal(38,2)"


def test_label_field_round_trip(spark):
    df = spark.createDataFrame([("M1", "Bearing")], "a string, b string")
    lab = df.select(text.label("a", "b").alias("l"))
    assert lab.first()["l"] == "M1 - Bearing"
    assert lab.select(text.label_field("l", 1)).first()[0] == "M1"


def test_defaults_and_lenient_parsing(spark):
    df = spark.createDataFrame([(" 12 ", "2025-01-02 03:04:05"), ("x", "not a time"), (None, None), ("", "")], "s string, t string")
    got = [(r["i"], r["d"], r["ts"]) for r in df.select(
        text.lenient_int("s", 0).alias("i"),
        text.with_default("s", "none", blank=True).alias("d"),
        text.lenient_time("t").alias("ts"),
    ).collect()]
    assert got == [
        (12, " 12 ", dt.datetime(2025, 1, 2, 3, 4, 5)),
        (0, "x", None),
        (0, "none", None),
        (0, "none", None),
    ]
