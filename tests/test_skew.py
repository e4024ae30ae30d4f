"""Operators stay exact when one user holds a third of all rows.

The events, orders and users below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retention.operators import reports
from retention.operators.incremental import rows_of_users
from retention.operators.stats import event_stats, order_stats


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    events, orders = [], []
    users = [f"user{i}" for i in range(200)]
    for i in range(9000):
        user = "heavy" if i % 3 == 0 else rng.choice(users + [None])
        day = rng.randint(1, 28)
        stamp = f"01-{day:02d}-2024 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"
        events.append((user, f"e{i:05d}", rng.choice(["ios", "android", None]), stamp,
                       rng.choice([f"s{rng.randint(0, 400)}", None])))
    for i in range(3000):
        user = "heavy" if i % 3 == 0 else rng.choice(users)
        orders.append((user, f"o{i}", int(rng.randint(10, 90)), rng.randint(1, 3),
                       dt.datetime(2024, 1 if rng.random() < 0.5 else 2, rng.randint(1, 28), 10)))
    ev = spark.createDataFrame(events, "user_id string, event_id string, platform string, date string, session_id string")
    od = spark.createDataFrame(orders, "user_id string, order_id string, amount int, item_count int, creation_date timestamp")
    return ev, od, pd.DataFrame(events, columns=ev.columns), pd.DataFrame(orders, columns=od.columns)


def test_event_statistics_with_a_hot_user(spark, skewed):
    ev, _, pev, _ = skewed
    got = {r.user_id: r for r in event_stats(ev).collect()}
    pev = pev.assign(ts=pd.to_datetime(pev["date"], format="%m-%d-%Y %H:%M:%S"))
    for user, group in pev.groupby("user_id", dropna=False):
        key = None if (isinstance(user, float) and pd.isna(user)) else user
        first = group.sort_values(["ts", "event_id"], na_position="first").iloc[0]
        row = got[key]
        assert row.event_count == len(group)
        assert row.session_count == group["session_id"].dropna().nunique()
        assert row.platform == (None if pd.isna(first["platform"]) else first["platform"])
        assert row.last_event == group["ts"].max().to_pydatetime()


def test_order_statistics_and_revenue_with_a_hot_user(spark, skewed):
    _, od, _, pod = skewed
    got = {r.user_id: r for r in order_stats(od).collect()}
    heavy = pod[pod.user_id == "heavy"]
    assert got["heavy"].order_count == len(heavy) == 1000
    assert got["heavy"].total_amount == heavy.amount.sum()
    predictions = spark.createDataFrame([("heavy", 1), ("user1", 1), ("user2", 0)], "user_id string, churn_prediction int")
    at_risk = reports.mrr_at_risk(od, predictions, "month_number").first()[0]
    feb = pod[(pod.creation_date.dt.month == 2) & pod.user_id.isin(["heavy", "user1"])]
    assert at_risk == pytest.approx(feb.amount.sum() / 1000)


def test_events_by_platform_with_a_hot_user(spark, skewed):
    ev, _, pev, _ = skewed
    users = spark.createDataFrame([("heavy", 1), ("heavy", 1), ("user3", 0)], "user_id string, churn int")
    got = {(r.platform, r.churn): r.event_count for r in reports.events_by_platform(ev, users).collect()}
    heavy = pev[(pev.user_id == "heavy") & pev.platform.notna()]
    for platform, n in heavy.groupby("platform").size().items():
        assert got[(platform, 1)] == 2 * n  # two user rows double the heavy user's events


def test_rows_of_a_hot_user_stay_spread(spark, skewed):
    ev, _, pev, _ = skewed
    users = spark.createDataFrame([("heavy",), ("user3",), ("absent",), (None,)], "user_id string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with users too many to broadcast
    try:
        rows = rows_of_users(ev.repartition(6), users, busy_rows=500)
        got = rows.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(got["event_id"]) == sorted(pev[pev.user_id.isin(["heavy", "user3"])].event_id)
    assert got[got.user_id == "heavy"].groupby("task").size().max() < 1000
