import datetime as dt
from decimal import Decimal

from stockflow.operators import stock
from tests.golden import frames


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stock_view_drops_untyped_and_counts_days(spark):
    f = frames(spark)
    view = stock.stock_view(f["spare_parts"], f["machine_types"], dt.datetime(2025, 3, 1))
    assert rows(view, "material_no", "storage_days", "safety_stock_check") == [
        ("A", 50, True),
        ("B", -5, False),
        ("D", None, True),
    ]
    assert view.columns == stock.STOCK_VIEW_COLUMNS


def test_low_stock_is_strict_and_ignores_flag(spark):
    f = frames(spark)
    assert rows(stock.low_stock(f["spare_parts"], f["machine_types"]), "material_no") == [("B",)]


def test_stock_kpis_default_filters(spark):
    f = frames(spark)
    k = stock.stock_kpis(f["spare_parts"], f["machine_types"]).first()
    assert (k["item_count"], k["total_stock"], k["total_value"]) == (2, 7, Decimal("55.00"))
    assert (k["low_stock_count"], k["machine_type_count"]) == (1, 1)


def test_stock_kpis_keyword_narrows_cards_not_shortages(spark):
    f = frames(spark)
    k = stock.stock_kpis(f["spare_parts"], f["machine_types"], keyword="  bearing ").first()
    assert (k["item_count"], k["total_stock"], k["low_stock_count"]) == (1, 5, 1)


def test_empty_filter_gives_zero_sums(spark):
    f = frames(spark)
    k = stock.stock_kpis(f["spare_parts"], f["machine_types"], keyword="no such part").first()
    assert (k["item_count"], k["total_stock"], k["total_value"], k["machine_type_count"]) == (0, 0, Decimal("0.00"), 0)


def test_low_stock_alert_only_when_positive(spark):
    f = frames(spark)
    assert stock.low_stock_alert(f["spare_parts"], f["machine_types"]).first()["shortage_count"] == 1
    assert stock.low_stock_alert(f["spare_parts"], f["machine_types"], keyword="Bearing").count() == 0


def test_search_and_match(spark):
    f = frames(spark)
    parts = f["spare_parts"]
    assert rows(stock.search_parts(parts, " BELT "), "material_no") == [("B",)]
    assert rows(stock.search_parts(parts, "b-0", literal=True), "material_no") == [("A",), ("B",)]
    assert stock.search_parts(parts, "   ").count() == 4
    assert rows(stock.match_parts(parts, "fuse 10a"), "material_no") == [("C",)]
    assert stock.match_parts(parts, "fuse").count() == 0
    assert stock.match_parts(parts, "").count() == 4


def test_rank_stock_is_consecutive_with_null_last(spark):
    f = frames(spark)
    got = rows(stock.rank_stock(f["spare_parts"]), "rank", "material_no")
    assert got == [(1, "C"), (2, "A"), (3, "B"), (4, "D")]


def test_rank_stock_many_partitions(spark):
    parts = spark.range(0, 5000).selectExpr(
        "format_string('P%05d', id) AS material_no", "CAST(id % 37 AS BIGINT) AS stock"
    ).repartition(13)
    ranked = stock.rank_stock(parts)
    local = sorted(((-r["stock"], r["material_no"]) for r in parts.collect()))
    expect = {m: i + 1 for i, (_, m) in enumerate(local)}
    assert {r["material_no"]: r["rank"] for r in ranked.collect()} == expect


def test_top_stock_part(spark):
    f = frames(spark)
    assert stock.top_stock_part(f["spare_parts"], f["machine_types"]).first()["material_no"] == "A"
    none = stock.top_stock_part(f["spare_parts"], f["machine_types"], keyword="motor")
    assert none.first()["material_no"] == "N/A"


def test_part_details(spark):
    f = frames(spark)
    d = {(r["material_no"], r["attribute"]): r["value"] for r in stock.part_details(f["spare_parts"], f["machine_types"]).collect()}
    assert len(d) == 33
    assert d[("A", "Price")] == "10.00"
    assert d[("A", "Image")] == "No Image"
    assert d[("B", "Image")] == "No Image"
    assert d[("D", "Image")] == "http://img/d.png"
    assert d[("D", "Safety Stock Check")] == "Yes"
    assert d[("B", "Safety Stock Check")] == "No"
    assert d[("D", "Stock")] is None
    assert d[("A", "Machine Type")] == "Loom"


def test_stock_status_labels_every_part(spark):
    f = frames(spark)
    got = dict(rows(stock.with_stock_status(f["spare_parts"]), "material_no", "status"))
    assert got == {
        "A": "Above Safety Stock",
        "B": "Under Safety Stock",
        "C": "Above Safety Stock",
        "D": "Above Safety Stock",
    }


def test_last_inbound_keeps_parts_with_stock(spark):
    f = frames(spark)
    got = rows(stock.last_inbound(f["spare_parts"], "2025-01", "2025-02"), "material_no", "last_inbound_date")
    assert got == [("A", dt.datetime(2025, 1, 10, 8)), ("B", dt.datetime(2025, 2, 5, 9))]


def test_filter_options(spark):
    f = frames(spark)
    got = rows(stock.filter_options(f["spare_parts"], f["machine_types"], f["employees"], f["machine_positions"]), "option", "value")
    assert ("machine_type", "Loom") in got
    assert ("position_label", "P1") in got
    assert ("title", "Thủ kho") in got
    assert len(got) == 8
