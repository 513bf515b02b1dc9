from stockflow.operators import common
from stockflow.operators import reports
from tests.golden import frames


def test_lookup_and_split(spark):
    f = frames(spark)
    parts = f["spare_parts"]
    assert [r["bin"] for r in common.lookup(parts, "material_no", "A", ["bin"]).collect()] == ["B-01"]
    keys = spark.createDataFrame([("A",), ("Z",)], "k string")
    assert sorted(r["material_no"] for r in common.lookup(parts, "material_no", keys, ["material_no"]).collect()) == ["A"]
    old, new = common.split_existing(keys.withColumnRenamed("k", "material_no"), parts, ["material_no"])
    assert [r[0] for r in old.collect()] == ["A"] and [r[0] for r in new.collect()] == ["Z"]
    assert [r[0] for r in common.distinct_values(parts, "bin").collect()] == ["", "B-01", "B-02"]
    assert common.pick_list(parts, ["material_no"]).columns == ["material_no"]


def test_issue_report_fan_out(spark):
    f = frames(spark)
    one = reports.issue_report(f["ledger"], f["spare_parts"], f["employees"], f["machine_groups"], f["machines"])
    fanned = reports.issue_report(
        f["ledger"], f["spare_parts"], f["employees"], f["machine_groups"], f["machines"],
        fan_out=True, positions=f["machine_positions"],
    )
    assert one.count() == 2
    assert fanned.count() == 2
    assert {r["machine_names"] for r in one.collect()} == {"M1"}


def test_picker_labels(spark):
    from stockflow.operators.searches import picker_labels

    f = frames(spark)
    got = {(r["picker"], r["key"]): r["label"] for r in picker_labels(f["spare_parts"], f["employees"]).collect()}
    assert got[("issue_part", "A")] == "A - Bearing 6204 (Tồn: 5)"
    assert got[("issue_part", "D")] == "D - Motor brush (Tồn: )"
    assert got[("receipt_part", "B")] == "P-B - B - V-belt A42"
    assert got[("receipt_part", "D")] == " - D - Motor brush"
    assert got[("employee", "E2")] == "E2 - Minh"
    assert len(got) == 10
