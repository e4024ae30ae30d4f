"""Visits before orders and active customers, against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from retention.operators.visits import active_customers, last_visit_before
from retention.plans import reports
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_orders_take_the_last_visit_before_them(spark, request, size):
    folder = request.getfixturevalue(size)
    assert_same_rows(reports.attribute_orders_to_visits(spark, folder), reports.ORDERS_WITH_VISITS_SQL, folder)


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_active_customers_per_day(spark, request, size):
    folder = request.getfixturevalue(size)
    assert_same_rows(reports.report_active_customers(spark, folder), reports.ACTIVE_CUSTOMERS_SQL, folder)


# Made-up visits and orders from here on.
EVENTS = "user_id string, date string, event_id string, session_id string, platform string"
ORDERS = "order_id string, user_id string, creation_date timestamp, amount int"


def test_visit_of_the_same_second_counts_and_one_of_an_earlier_day_is_found(spark):
    events = spark.createDataFrame([
        ("u", "01-01-2024 10:00:00", "e1", "s1", "web"),
        ("u", "01-05-2024 10:00:00", "e2", "s2", None),
        ("u", "01-05-2024 10:00:00", None, "s9", "ios"),
        ("u", "01-05-2024 10:00:01", "e3", "s3", "web"),
        ("u", "not a date", "e4", "s4", "web"),
        ("U", "01-01-2024 00:00:00", "e5", "s5", "web"),
    ], EVENTS)
    day = dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc)
    times = [day, day, day - dt.timedelta(days=2), day - dt.timedelta(days=9), None]
    orders = spark.createDataFrame([(f"o{i}", "u", at, i) for i, at in enumerate(times)], ORDERS)
    found = {r["order_id"]: (r["session_id"], r["platform"], r["seconds_before"]) for r in last_visit_before(orders, events).collect()}
    assert found == {
        "o0": ("s2", None, 0), "o1": ("s2", None, 0), "o2": ("s1", "web", 2 * 86400),
        "o3": (None, None, None), "o4": (None, None, None),
    }


def test_a_gap_of_thirty_days_neither_lapses_nor_joins(spark):
    dates = [("a", 1), ("a", 31), ("b", 1), ("b", 32), ("b", 32)]
    first = dt.date(2023, 1, 1)
    rows = [(u, (first + dt.timedelta(days=d - 1)).strftime("%m-%d-%Y 12:00:00"), "e", "s", "web") for u, d in dates]
    result = {(r["day"] - first).days + 1: tuple(r)[1:] for r in active_customers(spark.createDataFrame(rows, EVENTS)).collect()}
    assert sorted(result) == list(range(1, 33))
    assert result[1] == (2, 2, 2, 0) and result[30] == (0, 2, 0, 0)
    assert result[31] == (1, 1, 0, 1) and result[32] == (1, 2, 1, 0)


def test_no_events_give_no_days_and_no_visits(spark):
    events = spark.createDataFrame([], EVENTS)
    orders = spark.createDataFrame([("o", "u", dt.datetime(2024, 1, 1), 1)], ORDERS)
    assert active_customers(events).count() == 0
    assert last_visit_before(orders, events).first()["platform"] is None
