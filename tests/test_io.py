import pytest
from pyspark.errors import AnalysisException

from stockflow.operators import reports
from stockflow.sources import ingest
from stockflow.sources.sinks import export_report, read_report, write_table
from stockflow.sources.sql import run_query
from stockflow.sources.tables import read_ledger, read_table
from tests.golden import frames


def test_report_round_trip(spark, scratch):
    f = frames(spark)
    report = reports.receipt_report(f["ledger"], f["spare_parts"], f["employees"], 2025, 1)
    path = export_report(report, f"{scratch}/receipts")
    back = read_report(spark, path, report.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in report.collect())
    header = spark.read.text(path).where("value LIKE 'movement_id,%'").count()
    assert header >= 1


def test_writers_never_overwrite(spark, scratch):
    f = frames(spark)
    write_table(f["spare_parts"], f"{scratch}/parts")
    with pytest.raises(AnalysisException):
        write_table(f["spare_parts"], f"{scratch}/parts")


def test_ingest_jobs_keep_every_row(spark, small_root, scratch):
    moves = ingest.ingest_stock_moves(spark, small_root, f"{scratch}/ledger")
    assert moves.count() == read_table(spark, small_root, "stock_moves").count()
    assert moves.where("month = '2024-01'").count() == read_ledger(spark, small_root).where(
        "moved_at >= '2024-01-01' AND moved_at < '2024-02-01'"
    ).count()
    requests = ingest.ingest_stock_requests(spark, small_root, f"{scratch}/requests")
    raw = read_table(spark, small_root, "stock_requests")
    assert requests.count() == raw.select("request_id").distinct().count()
    parts = ingest.ingest_spare_parts(spark, small_root, f"{scratch}/parts")
    assert dict(parts.dtypes)["safety_stock_check"] == "boolean"
    staff = ingest.ingest_employees(spark, small_root, f"{scratch}/staff")
    assert dict(staff.dtypes)["active"] == "boolean"


def test_run_query_binds_parameters(spark, small_root):
    df = run_query(
        spark, small_root,
        "SELECT count(*) AS n FROM stock_moves WHERE im_ex_flag = :d AND part_id = :p",
        {"d": 1, "p": "1000000000"},
    )
    positional = run_query(
        spark, small_root, "SELECT count(*) AS n FROM stock_moves WHERE im_ex_flag = ? AND part_id = ?", [1, "1000000000"]
    )
    assert df.first()["n"] == positional.first()["n"] > 0
