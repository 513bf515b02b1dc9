"""The staff list's filters."""

import datetime as dt

import pytest

from stockflow.operators.staff import filter_employees
from stockflow.sources.schemas import EMPLOYEES

# Made-up staff.
STAFF = [
    ("E1", "Lan", "Clerk", "Senior", "1", None, dt.date(2015, 3, 1), "HCM", None, "lan@example.com", "Female"),
    ("E2", "Minh", "Technician", "Junior", "0", None, None, "HN", None, None, "Male"),
    ("E3", "Mai", "clerk", None, "1", None, dt.date(2020, 12, 31), None, None, "MAI@example.org", None),
    ("X4", None, None, None, None, None, dt.date(2015, 1, 1), "HN", None, "a%b@example.com", "Male"),
]


@pytest.mark.parametrize(
    "options,ids",
    [
        ({}, ["E1", "E2", "E3", "X4"]),
        ({"keyword": " ", "status": "", "title": None, "start_years": [], "addresses": []}, ["E1", "E2", "E3", "X4"]),
        ({"keyword": " e "}, ["E1", "E2", "E3"]),
        ({"status": "left"}, ["E2"]),
        ({"title": "Clerk"}, ["E1"]),
        ({"start_years": [2015, 2016]}, ["E1", "X4"]),
        ({"addresses": ["HN", "HCM"], "start_years": [2015]}, ["E1", "X4"]),
        ({"email_keyword": "mai@"}, ["E3"]),
        ({"email_keyword": "%"}, ["X4"]),
    ],
)
def test_filters(spark, options, ids):
    found = filter_employees(spark.createDataFrame(STAFF, EMPLOYEES), **options)
    assert sorted(r["employee_id"] for r in found.collect()) == ids


def test_unknown_status_is_an_error(spark):
    with pytest.raises(ValueError):
        filter_employees(spark.createDataFrame(STAFF, EMPLOYEES), status="away")
