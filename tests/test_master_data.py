import datetime as dt
from decimal import Decimal

from stockflow.operators import master_data as MD
from stockflow.sources.schemas import MACHINE_REQUESTS, PART_REQUESTS, STAFF_REQUESTS
from tests.golden import frames


def at(minute):
    return dt.datetime(2025, 5, 1, 9, minute)


def part_request(rid, minute, action, no, desc="Gear", mtype="Loom", price=Decimal("1.00"), stock=0,
                 safety=0, part_no="", type_id=None, qty_out=None):
    """A made-up new-part or part-edit form."""
    return (rid, at(minute), action, no, desc, mtype, type_id, part_no, "B-9", "CC9", price, stock, safety,
            True, qty_out, "E1")


def test_register_parts(spark):
    f = frames(spark)
    rows = [
        part_request(1, 1, "new", "N1", stock=4),
        part_request(2, 2, "new", "N1"),
        part_request(3, 3, "new", "A"),
        part_request(4, 0, "new", "  "),
        part_request(5, 4, "new", "N2", mtype="Unknown"),
        part_request(6, 5, "new", "N3", price=None),
        part_request(7, 6, "new", "N4", desc=None),
        part_request(8, 7, "new", "N5", part_no=None),
        part_request(9, 0, "new", "N5", stock=-1),
    ]
    decisions = MD.register_parts(spark.createDataFrame(rows, PART_REQUESTS), f["spare_parts"], f["machine_types"])
    got = {r["request_id"]: (r["status"], r["machine_type_id"], r["part_no"]) for r in decisions.collect()}
    assert got == {
        1: ("accepted", 1, "Không có"),
        2: ("duplicate", 1, "Không có"),
        3: ("duplicate", 1, "Không có"),
        4: ("missing_field", 1, "Không có"),
        5: ("unknown_machine_type", None, "Không có"),
        6: ("negative_amount", 1, "Không có"),
        7: ("missing_field", 1, "Không có"),
        8: ("accepted", 1, "Không có"),
        9: ("negative_amount", 1, "Không có"),
    }
    receipts = MD.opening_receipts(decisions).collect()
    assert [(r["movement_id"], r["quantity"], r["reason"]) for r in receipts] == [(MD.FORM_ROW_IDS + 1, 4, "Thêm vật liệu mới")]
    new_parts = {r["material_no"]: r for r in MD.registered_parts(decisions).collect()}
    assert new_parts["N1"]["import_date"] == at(1)


def test_edit_parts_last_valid_wins(spark):
    f = frames(spark)
    rows = [
        part_request(1, 1, "edit", "A", desc="first", stock=10, qty_out=2),
        part_request(2, 3, "edit", "A", desc="second", stock=3, qty_out=5),
        part_request(3, 2, "edit", "A", desc="third", stock=9, qty_out=None, price=None),
        part_request(4, 1, "edit", "Z", stock=1),
        part_request(5, 1, "edit", "B", stock=None),
    ]
    edits = MD.edit_parts(spark.createDataFrame(rows, PART_REQUESTS), f["spare_parts"])
    got = [(r["material_no"], r["description"], r["stock"], r["price"], r["request_id"]) for r in edits.collect()]
    assert got == [("A", "third", 9, None, 3)]
    replaced = {r["material_no"]: r for r in MD.edited_part_rows(f["spare_parts"], edits).collect()}
    assert replaced["A"]["import_date"] == dt.datetime(2025, 1, 10, 8)
    assert replaced["A"]["safety_stock_check"] == "true"


def staff_request(rid, minute, action, eid, name="An", active="1"):
    """A made-up add-employee or edit-employee form."""
    return (rid, at(minute), action, eid, name, " Tech ", "Junior", active, None, None, " HCM ", None, None, "Nam")


def test_add_and_update_employees(spark):
    f = frames(spark)
    rows = [
        staff_request(1, 1, "add", " E9 "),
        staff_request(2, 2, "add", "E9"),
        staff_request(3, 3, "add", "E1"),
        staff_request(4, 4, "add", "E10", name="  "),
        staff_request(5, 0, "add", None),
        staff_request(6, 5, "update", "E1", name="Lan B", active="0"),
        staff_request(7, 6, "update", "E1", name="Lan C", active=None),
        staff_request(8, 6, "update", "E404", name="x"),
    ]
    reqs = spark.createDataFrame(rows, STAFF_REQUESTS)
    adds = MD.add_employees(reqs, f["employees"])
    got = {r["request_id"]: (r["employee_id"], r["status"]) for r in adds.collect()}
    assert got == {
        1: ("E9", "accepted"),
        2: ("E9", "duplicate_id"),
        3: ("E1", "duplicate_id"),
        4: ("E10", "missing_field"),
        5: (None, "missing_field"),
    }
    added = MD.added_staff_rows(adds).first()
    assert (added["title"], added["address"]) == ("Tech", "HCM")
    ups = [tuple(r) for r in MD.update_employees(reqs, f["employees"]).collect()]
    assert ups == [("E1", "Lan C", " Tech ", "Junior", None, 7)]


def test_add_machines(spark):
    f = frames(spark)
    rows = [
        (1, at(1), " Loom 7 ", "Group 1", " P9 "),
        (2, at(2), "Loom 8", "group 1", "P10"),
        (3, at(3), "  ", "Group 1", "P11"),
        (4, at(4), "Loom 9", "Group 1", None),
    ]
    decisions = MD.add_machines(spark.createDataFrame(rows, MACHINE_REQUESTS), f["machine_groups"])
    got = {r["request_id"]: (r["status"], r["machine_name"], r["group_id"], r["dept_id"], r["position_label"]) for r in decisions.collect()}
    assert got == {
        1: ("accepted", "Loom 7", 1, 1, "P9"),
        2: ("unknown_group", "Loom 8", None, None, "P10"),
        3: ("missing_field", "", 1, None, "P11"),
        4: ("missing_field", "Loom 9", 1, None, None),
    }
    base = MD.MACHINE_FORM_IDS
    machines = MD.new_machine_rows(decisions).collect()
    positions = MD.new_position_rows(decisions).collect()
    assert [(m["id"], m["name"]) for m in machines] == [(base + 1, "Loom 7")]
    assert [(p["id"], p["mc_id"], p["mc_pos"]) for p in positions] == [(base + 1, base + 1, "P9")]
