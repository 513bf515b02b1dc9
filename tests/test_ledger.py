from decimal import Decimal

from stockflow.operators import ledger as L
from tests.golden import frames


def test_warehouse_kpis(spark):
    f = frames(spark)
    k = L.warehouse_kpis(f["spare_parts"], f["ledger"]).first().asDict()
    assert k == {
        "total_stock": 14,
        "stock_value": Decimal("62.00"),
        "received": 7,
        "issued": 8,
        "issued_value": Decimal("10.00"),
    }


def test_warehouse_kpis_empty(spark):
    f = frames(spark)
    k = L.warehouse_kpis(f["spare_parts"].limit(0), f["ledger"].limit(0)).first().asDict()
    assert k == {"total_stock": 0, "stock_value": Decimal("0.00"), "received": 0, "issued": 0, "issued_value": Decimal("0.00")}


def test_issue_totals_month_end(spark):
    f = frames(spark)
    full = L.issue_totals(f["ledger"], f["spare_parts"], 2025, 1).first()
    assert (full["quantity"], full["cost"]) == (4, Decimal("10.00"))
    cut = L.issue_totals(f["ledger"], f["spare_parts"], 2025, 1, "midnight").first()
    assert (cut["quantity"], cut["cost"]) == (3, Decimal("7.50"))
    none = L.issue_totals(f["ledger"], f["spare_parts"], 2024, 1).first()
    assert (none["quantity"], none["cost"]) == (0, Decimal("0.00"))


def test_month_spine_fills_gaps(spark):
    f = frames(spark)
    assert sorted(r["month"] for r in L.month_spine(f["ledger"]).collect()) == ["2025-01", "2025-02", "2025-03", "2025-04"]
    assert L.month_spine(f["ledger"].limit(0)).count() == 0


def test_monthly_series_keeps_orphans_in_quantity_only(spark):
    f = frames(spark)
    got = {(r["month"], r["direction"]): (r["quantity"], r["value"]) for r in L.monthly_series(f["ledger"], f["spare_parts"]).collect()}
    assert got[("2025-04", 0)] == (4, Decimal("0.00"))
    assert got[("2025-01", 0)] == (4, Decimal("10.00"))
    assert got[("2025-01", 1)] == (5, Decimal("50.00"))
    values = {(r["month"], r["direction"]) for r in L.monthly_value(f["ledger"], f["spare_parts"]).collect()}
    assert ("2025-04", 0) not in values


def test_receipt_merge_targets(spark):
    f = frames(spark)
    got = sorted(tuple(r) for r in L.receipt_merge_targets(f["ledger"]).collect())
    assert got == [("A", "2025-01", 1, 1), ("B", "2025-02", 4, 1)]


def test_reporting_years_union(spark):
    f = frames(spark)
    assert sorted(r["year"] for r in L.reporting_years(f["ledger"], f["spare_parts"], 2026, 2027).collect()) == [2025, 2026, 2027]


def test_filter_period(spark):
    f = frames(spark)
    ids = lambda df: sorted(r["movement_id"] for r in df.collect())
    assert ids(L.filter_period(f["ledger"], year=2025, quarter="Q1")) == [1, 2, 3, 4]
    assert ids(L.filter_period(f["ledger"], quarter="Q2")) == [5]
    assert ids(L.filter_period(f["ledger"], year=2025, month=1, month_end="midnight")) == [1, 2]
    assert ids(L.filter_period(f["ledger"])) == [1, 2, 3, 4, 5]
    assert ids(L.filter_months(f["ledger"], "2025-02", "2025-04")) == [4, 5]


def test_daily_issue_cost_is_ordered_by_day(spark):
    f = frames(spark)
    got = [tuple(r) for r in L.daily_issue_cost(f["ledger"], f["spare_parts"], 2025, 1).collect()]
    assert [g[0].day for g in got] == [15, 31]
    assert [g[3] for g in got] == [3, 1]
