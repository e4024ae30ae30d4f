from __future__ import annotations

import datetime as dt

import pytest

from retention.operators import reports
from retention.plans import reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.report_total_mrr, jobs.TOTAL_MRR_SQL),
    (jobs.report_total_mrr_calendar_month, jobs.TOTAL_MRR_CALENDAR_MONTH_SQL),
    (jobs.report_customer_tenure, jobs.CUSTOMER_TENURE_SQL),
    (jobs.report_customer_tenure_monthly, jobs.CUSTOMER_TENURE_MONTHLY_SQL),
    (jobs.report_events_by_platform, jobs.EVENTS_BY_PLATFORM_SQL),
    (jobs.report_churn_by_signup_cohort, jobs.CHURN_BY_SIGNUP_COHORT_SQL),
    (jobs.report_mrr_movements, jobs.MRR_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def _orders(spark):
    t = dt.datetime
    rows = [
        ("u1", "o1", t(2024, 1, 5, 10), 40),
        ("u1", "o2", t(2023, 12, 20, 10), 19),
        ("u2", "o3", t(2022, 12, 15, 10), 90),
        ("u3", "o4", t(2024, 1, 7, 10), 10),
        ("u4", "o5", t(2024, 1, 8, 10), 25),
        ("u1", None, t(2024, 1, 9, 10), 30),
        (None, "o7", t(2024, 1, 9, 10), 60),
        ("u9", "o8", None, 70),
        ("u9", "o9", t(2024, 1, 9, 10), None),
    ]
    return spark.createDataFrame(rows, "user_id string, order_id string, creation_date timestamp, amount int")


def _predictions(spark):
    rows = [("u1", 0, "WEBAPP", "FR"), ("u2", 1, None, "USA"), ("u3", 1, "MOBILE", "SPAIN"),
            ("u3", 1, "MOBILE", "SPAIN")]
    return spark.createDataFrame(rows, "user_id string, churn_prediction int, channel string, country string")


def test_mrr_by_month_number_counts_every_december(spark):
    got = reports.total_mrr(_orders(spark), "month_number").collect()[0]["MRR"]
    assert got == pytest.approx((19 + 90) / 1000)


def test_mrr_by_calendar_month(spark):
    got = reports.total_mrr(_orders(spark), "calendar_month").collect()[0]["MRR"]
    assert got == pytest.approx((40 + 10 + 25 + 30 + 60) / 1000)


def test_mrr_at_risk_counts_each_order_once(spark):
    got = reports.mrr_at_risk(_orders(spark), _predictions(spark), "month_number").collect()[0][0]
    assert got == pytest.approx(90 / 1000)
    got = reports.mrr_at_risk(_orders(spark), _predictions(spark), "calendar_month").collect()[0][0]
    assert got == pytest.approx(10 / 1000)


def test_mrr_is_null_without_orders(spark):
    empty = _orders(spark).limit(0)
    assert reports.total_mrr(empty).collect()[0]["MRR"] is None


def test_prediction_reports(spark):
    p = _predictions(spark)
    assert sorted(map(tuple, reports.customers_at_risk(p).collect())) == [(1, False), (3, True)]
    assert sorted(map(tuple, reports.churn_by_channel(p).collect())) == [("MOBILE", 2)]
    assert sorted(map(tuple, reports.churn_by_country(p).collect())) == [
        ("FR", 0, 1), ("SPAIN", 1, 2), ("USA", 1, 1)]


def test_mrr_movements_by_hand(spark):
    t = dt.datetime
    # Orders made up for this test: a grows, then pauses and returns; b shrinks, then leaves.
    rows = [("a", t(2023, 11, 2), 1000), ("a", t(2023, 12, 2), 1500), ("a", t(2024, 3, 31), 700), ("b", t(2023, 11, 9), 500),
            ("b", t(2023, 11, 30), 500), ("b", t(2023, 12, 1), 400), (None, t(2023, 11, 1), 9), ("a", None, 9), ("c", t(2023, 12, 5), None)]
    orders = spark.createDataFrame(rows, "user_id string, creation_date timestamp, amount int")
    found = [tuple(r)[1:] for r in reports.mrr_movements(orders).orderBy("month").collect()]
    assert found == [
        (2.0, 2.0, 0.0, 0.0, 0.0, 0.0),
        (1.9, 0.0, 0.0, 0.5, 0.6, 0.0),
        (0.0, 0.0, 0.0, 0.0, 0.0, 1.9),
        (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (0.7, 0.0, 0.7, 0.0, 0.0, 0.0),
    ]
    assert reports.mrr_movements(orders.limit(0)).count() == 0
