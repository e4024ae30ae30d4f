"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

from retention.operators.snapshots import SnapshotTable
from retention.plans import gold as gold_jobs
from retention.plans import reports as report_jobs
from retention.plans.common import gold, new_store, strict_users


def explained(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_gold_plan_stays_in_the_jvm_and_never_funnels(spark, sf001):
    plan = explained(gold(spark, sf001))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = explained(gold_jobs.user_order_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<user_id:string,id:string,transaction_date:string,item_count:double,amount:double>" in plan


def test_event_statistics_shuffle_on_user_and_session_first(spark, sf001):
    plan = explained(gold_jobs.user_event_stats(spark, sf001))
    assert re.search(r"hashpartitioning\(user_id#\d+, session_id#\d+", plan)
    assert re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)


def test_revenue_report_aggregates_without_joining(spark, sf001):
    plan = explained(report_jobs.report_total_mrr(spark, sf001))
    assert "Join" not in plan


def test_reading_a_saved_state_prunes_to_its_partition(spark, sf0001):
    table = SnapshotTable(new_store(spark, "prune"), "users")
    users = strict_users(spark, sf0001)
    table.save(users, "WRITE")
    table.save(users, "WRITE")
    plan = explained(table.as_of_version(1))
    assert re.search(r"PartitionFilters: \[isnotnull\(snapshot_id#\d+\), \(snapshot_id#\d+ = 1\)\]", plan)
