from __future__ import annotations

import pytest

from retention.plans import gold as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.clean_users_strict, jobs.CLEAN_USERS_STRICT_SQL),
    (jobs.clean_users_lenient, jobs.CLEAN_USERS_LENIENT_SQL),
    (jobs.clean_orders_strict, jobs.CLEAN_ORDERS_STRICT_SQL),
    (jobs.clean_orders_lenient, jobs.CLEAN_ORDERS_LENIENT_SQL),
    (jobs.user_order_stats, jobs.USER_ORDER_STATS_SQL),
    (jobs.user_event_stats, jobs.USER_EVENT_STATS_SQL),
    (jobs.churn_features, jobs.CHURN_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_approximate_session_counts_within_error(spark, sf001):
    exact = {r.user_id: r.session_count for r in jobs.user_event_stats(spark, sf001).collect()}
    approx = {r.user_id: r.approx_session_count for r in jobs.approx_user_event_stats(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    errors = []
    for user, n in exact.items():
        if n == 0:
            assert approx[user] == 0
            continue
        errors.append(abs(approx[user] - n) / n)
    assert max(errors) <= 0.15
    assert sum(1 for e in errors if e <= 0.05) >= 0.99 * len(errors)
