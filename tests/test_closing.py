"""Months closed one after the other: what a run sees of the one before, and what a stopped one leaves."""

import pytest

from stockflow.plans import closing_jobs, common
from stockflow.plans.common import Tables
from stockflow.plans.ledger_jobs import monthly_quantity_job
from tests.compare import assert_same, duckdb_for


@pytest.fixture(scope="module")
def closed(spark, small_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("closing"))
    return out, closing_jobs.close_months(spark, small_root, out)


def test_balances_match_reference_sql(spark, closed, small_root):
    out, _ = closed
    result = closing_jobs.monthly_closing_job(spark, small_root, out)
    assert_same(result, duckdb_for(small_root), closing_jobs.MONTHLY_CLOSING_SQL)


def test_ledger_holds_what_the_balances_gained(spark, closed, small_root):
    before, after = Tables(spark, small_root), Tables(spark, closed[1])
    assert after.ledger.count() == after.ledger.select("movement_id").distinct().count()
    assert before.ledger.join(after.ledger, "movement_id", "left_anti").isEmpty()
    moved = "sum(case when direction = 1 then quantity when reason = 'FOC' then 0 else -quantity end) as moved"
    balance = lambda t: t.ledger.selectExpr(moved).first()[0]
    stock = lambda t: t.spare_parts.selectExpr("sum(stock)").first()[0]
    assert balance(after) - balance(before) == stock(after) - stock(before)
    assert monthly_quantity_job(spark, closed[1]).count() > 0


def test_stopped_closing_goes_on(spark, closed, small_root, scratch, monkeypatch):
    whole = closing_jobs.close_month
    months = []

    def stop_in_second(*args):
        months.append(args[-1])
        if len(months) == 2:
            monkeypatch.setattr(common, "write_commit", lambda *a: 1 / 0)
        return whole(*args)

    commit = common.write_commit
    monkeypatch.setattr(closing_jobs, "close_month", stop_in_second)
    with pytest.raises(ZeroDivisionError):
        closing_jobs.close_months(spark, small_root, scratch)
    monkeypatch.setattr(common, "write_commit", commit)
    again = Tables(spark, closing_jobs.close_months(spark, small_root, scratch))
    once = Tables(spark, closed[1])
    for name in ("spare_parts", "stock_moves"):
        assert getattr(again, name).exceptAll(getattr(once, name)).isEmpty()
        assert getattr(once, name).exceptAll(getattr(again, name)).isEmpty()


def test_a_month_reads_only_its_own_rows(spark, closed):
    tables = Tables(spark, closed[1])
    for month in tables.places["months"]:
        files = tables.moves_in([month]).inputFiles()
        assert files and all(f"/month={month}/" in f for f in files)
