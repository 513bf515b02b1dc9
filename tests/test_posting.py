import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.operators import posting as P
from stockflow.plans.commit import read_commit
from tests.golden import GOLDEN_REQUESTS, frames, request, requests_frame, t
from tests.model import model_post

ID_BASE = P.REQUEST_ROW_IDS


def post(spark, f, reqs, parts=None, ledger=None, order=None):
    return P.post_requests(
        parts if parts is not None else f["spare_parts"],
        ledger if ledger is not None else f["ledger"],
        f["machines"],
        f["machine_positions"],
        reqs,
        order or ["requested_at"],
    )


def test_golden_posting(spark):
    f = frames(spark)
    result = post(spark, f, requests_frame(spark, GOLDEN_REQUESTS))
    got = {r["request_id"]: (r["status"], r["stock_after"]) for r in result["statuses"].collect()}
    assert got == {
        1: ("accepted", 1),
        2: ("insufficient_stock", 1),
        3: ("accepted", 0),
        4: ("accepted", 0),
        5: ("accepted", 6),
        6: ("missing_reason", 6),
    }
    part = {r["material_no"]: r for r in result["part_changes"].collect()}["A"]
    assert part["stock"] == 6 and part["price"] == Decimal("12.00")
    assert part["import_date"] == t("2025-01-20 13:00") and part["export_date"] == t("2025-01-20 12:00")
    ledger = {r["movement_id"]: r for r in result["ledger_changes"].collect()}
    assert ledger[1]["quantity"] == 11 and ledger[1]["moved_at"] == t("2025-01-20 13:00")
    assert ledger[1]["employee_id"] == "E1" and ledger[1]["reason"] == "Thêm vật liệu mới"
    issues = sorted((r["reason"], r["quantity"], r["moved_at"], r["position_label"]) for r in ledger.values() if r["direction"] == 0)
    assert issues == [("FOC", 9, t("2025-01-20 12:00"), "P1"), ("repair", 5, t("2025-01-20 09:00"), "P1")]
    assert sorted(ledger) == [1, ID_BASE + 1, ID_BASE + 4]


def test_admit_requests_is_not_a_running_sum(spark):
    f = frames(spark)
    reqs = requests_frame(spark, GOLDEN_REQUESTS[:3])
    got = {r["request_id"]: r["status"] for r in P.admit_requests(reqs, f["spare_parts"]).collect()}
    assert got == {1: "accepted", 2: "insufficient_stock", 3: "accepted"}


def test_unknown_and_null_stock_parts(spark):
    f = frames(spark)
    at = t("2025-03-01 08:00")
    rows = [
        request(1, at, "issue", "D", 1, foc=True),
        request(2, at, "issue", "Z", 1),
        request(3, at, "receipt", "Z", 2, price=Decimal("0")),
        request(4, at, "issue", "Z", 2),
        request(5, at, "receipt", "D", 3, price=Decimal("1.50")),
        request(6, at, "issue", "D", None),
    ]
    result = post(spark, f, requests_frame(spark, rows))
    got = {r["request_id"]: (r["status"], r["stock_after"]) for r in result["statuses"].collect()}
    assert got == {
        1: ("unknown_part", None),
        2: ("unknown_part", None),
        3: ("accepted", 2),
        4: ("accepted", 0),
        5: ("accepted", 3),
        6: ("invalid_quantity", 3),
    }
    parts = {r["material_no"]: r for r in result["part_changes"].collect()}
    assert parts["Z"]["stock"] == 0 and parts["Z"]["description"] is None and parts["Z"]["price"] == Decimal("0.00")
    assert parts["D"]["stock"] == 3


def test_position_matching_ignores_case_and_padding(spark):
    f = frames(spark)
    at = t("2025-03-01 08:00")
    rows = [
        request(1, at, "issue", "A", 1, machine=" m1\t", pos=" p1 "),
        request(2, at, "issue", "A", 1, machine="M2", pos="P1"),
        request(3, at, "issue", "A", 1, pos=None),
        request(4, at, "issue", "A", 1, reason="   "),
    ]
    got = {r["request_id"]: (r["status"], r["position_id"]) for r in P.validate_requests(requests_frame(spark, rows), f["machines"], f["machine_positions"]).collect()}
    assert got == {1: ("ok", 1), 2: ("unknown_position", None), 3: ("missing_position", None), 4: ("ok", 1)}


def _as_dicts(rows):
    names = ["request_id", "requested_at", "arrived_at", "kind", "material_no", "quantity", "price",
             "employee_id", "machine_name", "mc_pos", "reason", "is_foc"]
    return [dict(zip(names, r)) for r in rows]


def _model_inputs(f):
    parts = {r["material_no"]: r["stock"] for r in f["spare_parts"].collect()}
    machines = {r["id"]: r["name"] for r in f["machines"].collect()}
    positions = [(r["id"], r["mc_id"], r["mc_pos"]) for r in f["machine_positions"].collect()]
    return parts, machines, positions


request_rows = st.lists(
    st.tuples(
        st.sampled_from(["receipt", "issue"]),
        st.sampled_from(["A", "B", "C", "D", "Z"]),
        st.sampled_from([None, -1, 0, 1, 1, 2, 3, 5, 8]),
        st.booleans(),
        st.sampled_from(["repair", "", None]),
        st.sampled_from(["P1", " p1", None, "PX"]),
        st.integers(0, 5),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(request_rows)
def test_posting_equals_row_by_row_model(spark, drawn):
    f = frames(spark)
    rows = []
    for i, (kind, part, qty, foc, reason, pos, minute) in enumerate(drawn):
        at = dt.datetime(2025, 3, 1, 8, minute)
        rows.append(request(i + 1, at, kind, part, qty, price=Decimal("2.00"), reason=reason, foc=foc, pos=pos))
    rows.append(rows[0])
    result = post(spark, f, requests_frame(spark, rows))
    got = {r["request_id"]: (r["status"], r["stock_after"]) for r in result["statuses"].collect()}
    want, balances = model_post(*_model_inputs(f), _as_dicts(rows))
    assert got == want
    changed = {r["material_no"]: r["stock"] for r in result["part_changes"].collect()}
    for part, stock in changed.items():
        assert balances[part] == stock


def test_two_batches_equal_one(spark):
    f = frames(spark)
    base = t("2025-01-20 09:00")
    rows = []
    for i in range(24):
        kind = "receipt" if i % 3 == 0 else "issue"
        at = base + dt.timedelta(hours=i * 7)
        rows.append(request(i + 1, at, kind, "AB"[i % 2], 1 + i % 4, price=Decimal("3.00"), foc=(i % 5 == 0)))
    reqs = requests_frame(spark, rows)
    one = post(spark, f, reqs)
    cut = base + dt.timedelta(hours=12 * 7)
    first = post(spark, f, reqs.where(F.col("requested_at") < F.lit(cut).cast("timestamp_ntz")))
    parts1 = P.apply_changes(f["spare_parts"], first["part_changes"], "material_no")
    ledger1 = P.apply_changes(f["ledger"], first["ledger_changes"], "movement_id")
    second = post(spark, f, reqs.where(F.col("requested_at") >= F.lit(cut).cast("timestamp_ntz")), parts1, ledger1)
    status = lambda df: sorted(tuple(r) for r in df.collect())
    assert status(one["statuses"]) == status(first["statuses"].unionByName(second["statuses"]))
    final_one = P.apply_changes(f["spare_parts"], one["part_changes"], "material_no")
    final_two = P.apply_changes(parts1, second["part_changes"], "material_no")
    assert status(final_one) == status(final_two)
    ledger_one = P.apply_changes(f["ledger"], one["ledger_changes"], "movement_id")
    ledger_two = P.apply_changes(ledger1, second["ledger_changes"], "movement_id")
    assert status(ledger_one) == status(ledger_two)


def test_new_ledger_ids_never_repeat(spark):
    f = frames(spark)
    ledger = f["ledger"]
    for run in (1, 2, 3):
        at = t("2030-01-05 08:00") + dt.timedelta(days=40 * run)
        changes = post(spark, f | {"ledger": ledger}, requests_frame(spark, [request(run, at, "receipt", "A", 1, price=Decimal("2.00"))]))["ledger_changes"]
        ledger = P.apply_changes(ledger, changes, "movement_id").checkpoint()
    ids = [r["movement_id"] for r in ledger.collect()]
    assert len(set(ids)) == len(ids) == f["ledger"].count() + 3


@pytest.mark.parametrize("plenty", [0, 30, 10_000])
def test_hot_part_in_chunks_equals_row_by_row_model(spark, monkeypatch, plenty):
    monkeypatch.setattr(P, "CHUNK_ROWS", 40)
    decided = []
    fold = P._fold_parts
    monkeypatch.setattr(P, "_fold_parts", lambda rows, stocks, carry: decided.append(stocks.count()) or fold(rows, stocks, carry))
    rng = random.Random(plenty)
    f = frames(spark)
    rows = [request(0, t("2025-03-01 07:00"), "receipt", "A", plenty + 1, price=Decimal("1.00"))]
    for i in range(1, 500):
        at = t("2025-03-01 08:00") + dt.timedelta(minutes=i // 3)
        kind = rng.choice(["receipt", "issue", "issue"])
        rows.append(request(i, at, kind, rng.choice("AAAAAABCZ"), rng.choice([0, 1, 2, 5, 9, 30]), price=Decimal("2.00"), foc=rng.random() < 0.1))
    got = {r["request_id"]: (r["status"], r["stock_after"]) for r in post(spark, f, requests_frame(spark, rows))["statuses"].collect()}
    assert got == model_post(*_model_inputs(f), _as_dicts(rows))[0]
    # The usual parts, then at least eight chunks at once, and all settled in far fewer rounds than there are chunks.
    assert decided[1] >= 8 and len(decided[1:]) <= decided[1] / 2
