from __future__ import annotations

import datetime as dt

import pytest

from retention.operators import keys
from retention.plans import tables as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.compliance_delete_users, jobs.COMPLIANCE_DELETE_SQL),
    (jobs.snapshot_as_of_version, jobs.COMPLIANCE_DELETE_SQL),
    (jobs.snapshot_as_of_time, jobs.COMPLIANCE_DELETE_SQL),
    (jobs.clone_users_snapshot, jobs.COMPLIANCE_DELETE_SQL),
    (jobs.snapshot_restore, jobs.CLEAN_USERS_STRICT_SQL),
    (jobs.update_activity_from_events, jobs.UPDATE_ACTIVITY_SQL),
    (jobs.merge_user_updates, jobs.MERGE_USER_UPDATES_SQL),
    (jobs.user_change_feed, jobs.USER_CHANGE_FEED_SQL),
    (jobs.masked_users_view, jobs.MASKED_USERS_VIEW_SQL),
    (jobs.check_order_user_keys, jobs.CHECK_ORDER_USER_KEYS_SQL),
    (jobs.assign_user_surrogate_ids, jobs.ASSIGN_USER_SURROGATE_IDS_SQL),
    (jobs.preview_users_head, jobs.PREVIEW_USERS_HEAD_SQL),
    (jobs.layer_row_counts, jobs.LAYER_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_snapshot_history_scenario(spark, sf0001):
    rows = jobs.snapshot_history(spark, sf0001).collect()
    assert [r["snapshot_id"] for r in rows] == [0, 1, 2]
    assert [r["operation"] for r in rows] == ["WRITE", "DELETE", "RESTORE"]
    assert rows[0]["row_count"] == rows[2]["row_count"] >= rows[1]["row_count"]
    assert rows[0]["saved_at"] < rows[1]["saved_at"] < rows[2]["saved_at"]


def test_as_of_time_before_first_state_is_an_error(spark, sf0001):
    table = jobs.users_snapshot_scenario(spark, sf0001, "as_of_time_error")
    with pytest.raises(LookupError):
        table.as_of_time(dt.datetime(2000, 1, 1))


def test_identity_is_dense_and_ordered_across_many_ranges(spark):
    # Made-up keys; some timestamps are NULL and must sort last.
    rows = [(f"k{i:04d}", None if i % 7 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 50))
            for i in range(500)]
    df = spark.createDataFrame(rows, "user_id string, first_created timestamp")
    out = keys.assign_identity(df, [df.first_created.asc_nulls_last(), df.user_id.asc()], partitions=13)
    got = sorted((r["_id"], r["first_created"] is None, r["first_created"], r["user_id"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    assert [g[3] for g in got] == [r[0] for r in expected]
