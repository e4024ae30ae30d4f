"""The gold table on a small hand-built input with known answers.

All names, emails and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from retention.operators.cleaning import clean_orders, clean_users
from retention.plans.common import gold_from
from retention.plans.tables import compliance_delete

USERS = [
    ("u1", "aNNe-marie", "o'neil", "a@example.com", "1 Main St", "WEBAPP", "FR", "01-02-2024 00:00:00", "01-31-2024 23:59:59", 1.0, 3.0, True),
    ("u2", "bo", "LI", None, "1 Main St", None, "USA", "06-01-2014 00:00:00", "01-10-2024 08:00:00", 0.0, 7.0, False),
    ("u3", "cy", "ng", None, "1 Main St", "MOBILE", "SPAIN", "01-01-2024 00:00:00", "01-20-2024 08:00:00", 1.0, 2.9, True),
    ("u4", "di", "wu", None, "1 Main St", "PHONE", "FR", "01-05-2024 3:04:05", "01-21-2024 08:00:00", 0.0, 5.0, False),
    (None, "ed", "yu", None, "1 Main St", "WEBAPP", "USA", "01-06-2024 00:00:00", "01-22-2024 08:00:00", 1.0, 4.0, True),
]
USER_SCHEMA = ("id string, firstname string, lastname string, email string, address string, channel string, "
               "country string, creation_date string, last_activity_date string, gender double, age_group double, "
               "churn boolean")
ORDERS = [
    ("u1", "o1", "01-05-2024 10:00:00", 2.0, 40.0),
    ("u1", "o2", "12-20-2023 10:00:00", 1.0, 19.9),
    ("u2", "o3", "12-15-2022 10:00:00", 3.0, 90.0),
    ("u3", "o4", "01-07-2024 10:00:00", 1.0, 10.0),
    ("u4", "o5", "01-08-2024 10:00:00", 1.0, 25.0),
    ("u1", None, "01-09-2024 10:00:00", 1.0, 30.0),
    (None, "o7", "01-09-2024 10:00:00", 2.0, 60.0),
]
ORDER_SCHEMA = "user_id string, id string, transaction_date string, item_count double, amount double"
EVENTS = [
    ("u1", "e1", "android", "01-30-2024 09:00:00", "s1"),
    ("u1", "e2", "ios", "01-03-2024 09:00:00", "s1"),
    ("u1", "e3", "ios", "01-15-2024 09:00:00", None),
    ("u2", "e4", None, "01-04-2024 09:00:00", "s2"),
    ("u2", "e5", "other", "01-05-2024 09:00:00", "s3"),
    ("u3", "e6", "ios", "01-06-2024 09:00:00", None),
    (None, "e7", "ios", "01-06-2024 09:00:00", "s4"),
]
EVENT_SCHEMA = "user_id string, event_id string, platform string, date string, session_id string"


def _frames(spark):
    return (spark.createDataFrame(USERS, USER_SCHEMA), spark.createDataFrame(ORDERS, ORDER_SCHEMA),
            spark.createDataFrame(EVENTS, EVENT_SCHEMA))


def test_gold_on_hand_fixture(spark):
    users, orders, events = _frames(spark)
    rows = {r.user_id: r for r in gold_from(users, orders, events).collect()}
    assert set(rows) == {"u1", "u2", "u3"}  # u4 has no events
    u1, u2, u3 = rows["u1"], rows["u2"], rows["u3"]
    assert (u1.firstname, u1.lastname) == ("Anne-marie", "O'neil")
    assert u1.email == "11a586cd1f7d573b856f94a619ae806a9a63f0a4"
    assert (u1.age_group, u1.order_count, u1.total_amount, u1.total_item) == (3, 2, 59, 3)
    assert (u1.platform, u1.event_count, u1.session_count) == ("ios", 3, 1)
    assert (u1.days_since_creation, u1.days_since_last_activity, u1.days_last_event) == (30, 1, 2)
    assert (u2.platform, u2.event_count, u2.session_count, u2.total_amount) == (None, 2, 2, 90)
    assert (u2.days_since_creation, u2.days_since_last_activity, u2.days_last_event) == (3532, 22, 27)
    assert (u3.age_group, u3.platform, u3.session_count, u3.days_since_creation) == (2, "ios", 0, 31)


def test_cleaning_modes_on_hand_fixture(spark):
    users, orders, _ = _frames(spark)
    strict_users, lenient_users = clean_users(users, True), clean_users(users, False)
    assert (strict_users.count(), lenient_users.count()) == (4, 5)
    assert (clean_orders(orders, True).count(), clean_orders(orders, False).count()) == (5, 7)
    u4_strict = strict_users.filter("user_id = 'u4'").first()
    u4_lenient = lenient_users.filter("user_id = 'u4'").first()
    assert u4_strict.creation_date is None
    assert u4_lenient.creation_date == dt.datetime(2024, 1, 5, 3, 4, 5)
    assert "churn" not in lenient_users.columns


def test_compliance_delete_keeps_null_predicate(spark):
    users, _, _ = _frames(spark)
    kept = {r.user_id for r in compliance_delete(clean_users(users, True)).collect()}
    assert kept == {"u1", "u3", "u4"}
