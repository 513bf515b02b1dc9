"""A small hand-made warehouse: four parts, five ledger rows, one machine with
one position, two employees.  Expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockflow.sources.schemas import (
    EMPLOYEES,
    MACHINE_GROUPS,
    MACHINE_POSITIONS,
    MACHINE_TYPES,
    MACHINES,
    SPARE_PARTS,
    STOCK_MOVES,
    STOCK_REQUESTS,
)
from stockflow.sources.tables import ledger_view


def t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


PARTS = [
    ("A", "Bearing 6204", "P-A", 1, "B-01", "CC1", Decimal("10.00"), 5, 5, "1", None, t("2025-01-10 08:00"), None),
    ("B", "V-belt A42", "P-B", 1, "B-02", "CC1", Decimal("2.50"), 2, 4, "0", "", t("2025-02-05 09:00"), t("2025-01-31 15:00")),
    ("C", "Fuse 10A", "P-C", None, None, "CC2", Decimal("1.00"), 7, None, "Yes", None, None, None),
    ("D", "Motor brush", "", 1, "", "CC2", None, None, 1, " yes ", "http://img/d.png", None, None),
]

MOVES = [
    (1, t("2025-01-10 08:00"), "A", 5, 1, "E1", None, "Thêm vật liệu mới"),
    (2, t("2025-01-15 10:00"), "B", 3, 0, "E1", "P1", "repair"),
    (3, t("2025-01-31 15:00"), "B", 1, 0, "E1", "P1", "FOC"),
    (4, t("2025-02-05 09:00"), "B", 2, 1, "E1", None, "Nhập kho"),
    (5, t("2025-04-01 09:00"), "Z", 4, 0, "E1", None, "repair"),
]

EMPLOYEE_ROWS = [
    ("E1", "Lan", "Thủ kho", "Senior", "1", None, dt.date(2015, 3, 1), "HCM", None, "lan@example.com", "Female"),
    ("E2", "Minh", "Technician", "Junior", "0", None, None, "HN", None, None, "Male"),
]


def frames(spark):
    return {
        "spare_parts": spark.createDataFrame(PARTS, SPARE_PARTS),
        "stock_moves": spark.createDataFrame(MOVES, STOCK_MOVES),
        "ledger": ledger_view(spark.createDataFrame(MOVES, STOCK_MOVES)),
        "employees": spark.createDataFrame(EMPLOYEE_ROWS, EMPLOYEES),
        "machine_types": spark.createDataFrame([(1, "Loom")], MACHINE_TYPES),
        "machine_groups": spark.createDataFrame([(1, "Group 1")], MACHINE_GROUPS),
        "machines": spark.createDataFrame([(1, "M1", 1, 1)], MACHINES),
        "machine_positions": spark.createDataFrame([(1, 1, "P1")], MACHINE_POSITIONS),
    }


def folder(spark, path, **tables):
    """A table folder at ``path`` with the warehouse and the given tables."""
    for name, df in (frames(spark) | tables).items():
        if name != "ledger":
            df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def request(rid, at, kind, part, qty, price=None, reason="repair", foc=False, employee="E2",
            machine="M1", pos="P1", arrived=None):
    """A made-up receipt or issue form for the tests."""
    if kind == "receipt":
        machine, pos, reason = None, None, None
    return (rid, at, arrived or at, kind, part, qty, price, employee, machine, pos, reason, foc)


GOLDEN_REQUESTS = [
    request(1, t("2025-01-20 09:00"), "issue", "A", 4),
    request(2, t("2025-01-20 10:00"), "issue", "A", 3),
    request(3, t("2025-01-20 11:00"), "issue", "A", 1),
    request(4, t("2025-01-20 12:00"), "issue", "A", 9, reason="", foc=True),
    request(5, t("2025-01-20 13:00"), "receipt", "A", 6, price=Decimal("12.00")),
    request(6, t("2025-01-20 14:00"), "issue", "A", 1, reason=""),
]


def requests_frame(spark, rows):
    return spark.createDataFrame(rows, STOCK_REQUESTS)
