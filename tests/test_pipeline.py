"""The refresh pipeline, day-by-day backfill, incremental statistics and erasure."""

from __future__ import annotations

import glob

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retention.plans import pipeline as jobs
from retention.plans.common import new_store
from retention.plans.gold import CHURN_FEATURES_SQL, USER_ORDER_STATS_SQL
from retention.plans.ingest import quality_rule_counts
from retention.session import shared_folder
from retention.sources.store import Store
from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_ingest import expected_bronze

BRONZE_COLUMNS = {
    "shoppers": ["id", "firstname", "lastname", "email", "address", "channel", "country", "creation_date",
                 "last_activity_date", "gender", "age_group", "churn", "coupon", "source_file", "landed_at"],
    "purchases": ["user_id", "id", "transaction_date", "item_count", "amount", "source_file", "landed_at"],
    "app_actions": ["user_id", "event_id", "platform", "date", "action", "session_id", "url", "source_file",
                    "landed_at"],
}
FEEDS = {"shoppers": "users", "purchases": "orders", "app_actions": "events"}


def loaded_duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views of the bronze tables as they should be after one load."""
    con = duck(folder)
    for table, cols in BRONZE_COLUMNS.items():
        rows = [r[: len(cols)] for r in expected_bronze(folder, FEEDS[table])]
        frame = pd.DataFrame(rows, columns=cols)
        con.register(f"{table}_df", frame)
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {table}_df")
    return con


def test_refresh_gold_equals_gold_over_loaded_bronze(spark, odd):
    got = rows_of(jobs.refresh_churn_tables(spark, odd).toPandas())
    want = rows_of(loaded_duck(odd).execute(CHURN_FEATURES_SQL).df())
    assert got == want


def test_second_refresh_without_new_files_changes_nothing(spark, sf0001):
    store = new_store(spark, "refresh_twice")
    pipeline = jobs.ChurnPipeline(spark, sf0001, store)
    first = rows_of(pipeline.refresh().toPandas())
    counts = {f: b.read().count() for f, b in pipeline.bronze.items()}
    silver = {f: pipeline.silver(f).count() for f in ("users", "orders")}
    second = rows_of(pipeline.refresh().toPandas())
    assert second == first
    assert {f: b.read().count() for f, b in pipeline.bronze.items()} == counts
    assert {f: pipeline.silver(f).count() for f in ("users", "orders")} == silver


def test_refresh_continues_from_an_existing_store(spark, odd):
    root = new_store(spark, "refresh_in_steps").root
    first = jobs.refresh_churn_tables(spark, odd, Store(spark, root), landed_before="2024-02-02 00:00:00").count()
    second = rows_of(jobs.refresh_churn_tables(spark, odd, Store(spark, root)).toPandas())
    assert first <= len(second)
    assert second == rows_of(jobs.refresh_churn_tables(spark, odd).toPandas())
    jobs.refresh_churn_tables(spark, odd, Store(spark, root))
    log = Store(spark, root).read(jobs.QUALITY_HISTORY)
    assert (log.select("refresh").distinct().count(), log.count()) == (3, 18)
    assert log.filter("refresh = 3").agg(F.sum(F.col("passed") + F.col("failed"))).first()[0] == 0
    totals = log.groupBy("dataset", "rule", "action").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    assert rows_of(totals.toPandas()) == rows_of(quality_rule_counts(spark, odd).toPandas())


def test_incremental_order_stats_equal_full_recompute(spark, odd):
    got = rows_of(jobs.refresh_order_stats_incremental(spark, odd).toPandas())
    want = rows_of(loaded_duck(odd).execute(USER_ORDER_STATS_SQL).df())
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_backfill_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.backfill_gold_by_day(spark, folder), jobs.BACKFILL_GOLD_BY_DAY_SQL, folder)


def test_backfill_last_day_is_the_gold_table(spark, odd):
    last = jobs.backfill_gold_by_day(spark, odd).orderBy(F.col("day").desc()).first()
    gold = duck(odd).execute(f"SELECT count(*), sum(order_count), sum(event_count) FROM ({CHURN_FEATURES_SQL})").fetchone()
    assert (last.gold_rows, last.sum_order_count, last.sum_event_count) == gold


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erasure_counts_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.erase_users_everywhere(spark, folder), jobs.ERASE_USERS_EVERYWHERE_SQL, folder)


def test_erasure_leaves_no_saved_state_with_erased_ids(spark, odd):
    jobs.erase_users_everywhere(spark, odd)
    ids = {r.id for r in jobs.erased_ids(spark.read.parquet(f"{odd}/shopper_updates.parquet")).collect()}
    folders = glob.glob(f"{shared_folder(spark)}/runs/erase_users_everywhere-*/churn_users_states")
    assert ids and folders
    for folder in folders:
        states = spark.read.parquet(folder)
        assert states.filter(F.col("user_id").isin(list(ids))).count() == 0
