"""Interrupted commits, exports with odd text, tables in folders, and session time zones."""

import datetime as dt
import os

from stockflow.functions.calendar import minute_text
from stockflow.plans import commit
from stockflow.sources.sinks import export_report, read_report


def test_commit_after_an_interrupted_one(spark, scratch):
    os.makedirs(f"{scratch}/out/_commit/_temporary/0")
    assert commit.read_commit(spark, f"{scratch}/out") is None
    commit.write_commit(spark, f"{scratch}/out", {"attempt": "b"})
    assert commit.read_commit(spark, f"{scratch}/out") == {"attempt": "b"}


def test_export_keeps_text(spark, scratch):
    rows = [("  padded\t", 'say "so", twice'), ("two\nlines", "plain")]
    df = spark.createDataFrame(rows, "a string, b string")
    path = export_report(df.coalesce(1), f"{scratch}/report")
    assert sorted(map(tuple, read_report(spark, path, df.schema).collect())) == sorted(rows)


def test_minute_text_does_not_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 59),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(minute_text("t")).first()[0] == "2024-03-10 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
