"""Plan-shape checks for the properties the operators rely on at scale."""

import contextlib
import io

from stockflow.operators import ledger as L
from stockflow.operators import posting as P
from stockflow.operators import stock
from stockflow.sources.tables import read_ledger, read_table


def plan(df, mode: str | None = None) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode) if mode else df.explain()
    return buf.getvalue()


def test_month_filter_reaches_the_scan(spark, small_root):
    df = L.issues_by_part(read_ledger(spark, small_root), read_table(spark, small_root, "spare_parts"), 2025, 3)
    text = plan(df, "formatted")
    scan = text[text.index("stock_moves.parquet"):]
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "GreaterThanOrEqual(date" in pushed and "LessThan(date" in pushed
    assert schema == "ReadSchema: struct<date:timestamp_ntz,part_id:string,quantity:bigint,im_ex_flag:int>"


def test_ledger_is_reduced_before_the_price_join(spark, small_root):
    text = plan(L.monthly_value(read_ledger(spark, small_root), read_table(spark, small_root, "spare_parts")))
    lines = text.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join:])
    assert "partial_sum(quantity" in below


def test_stock_guard_partitions_by_part_before_the_fold(spark, small_root):
    reqs = read_table(spark, small_root, "stock_requests")
    guard = P.stock_guard(reqs, read_table(spark, small_root, "spare_parts"), ["requested_at"])
    text = plan(guard)
    fold = text.index("MapInPandas")
    assert "Exchange hashpartitioning(material_no" in text[fold:]
    assert "Sort [material_no" in text[fold:]


def test_rank_has_no_unpartitioned_window_over_parts(spark, small_root):
    ranked = stock.rank_stock(read_table(spark, small_root, "spare_parts"))
    text = plan(ranked)
    assert "Window" not in text.split("BroadcastExchange")[0]


def test_kpis_use_one_scan_of_the_parts(spark, small_root):
    parts = read_table(spark, small_root, "spare_parts")
    text = plan(stock.stock_kpis(parts, read_table(spark, small_root, "machine_types"), keyword="x"))
    assert text.count("spare_parts.parquet") == 1
    totals = L.warehouse_kpis(parts, read_ledger(spark, small_root))
    assert "CartesianProduct" not in plan(totals) and "BroadcastNestedLoopJoin" not in plan(totals)
