"""Table upkeep jobs on strict users: compliance delete, saved states, clone,
in-place style updates, merge of captured changes, change feed, masking,
key checks, surrogate ids, preview and row counts per layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.columns import parse_raw_date
from retention.operators import changes, keys
from retention.operators.cleaning import STRICT_USER_COLUMNS
from retention.operators.history import profile_history
from retention.operators.snapshots import SnapshotTable
from retention.plans.common import gold, new_store, start, strict_orders, strict_users
from retention.plans.gold import (
    CHURN_FEATURES_SQL,
    CLEAN_ORDERS_STRICT_SQL,
    CLEAN_USERS_STRICT_SQL,
    STRICT_DATE_SQL,
    TITLE_CASE_SQL,
)
from retention.sources.tables import read_table

# Users created before this instant are removed by the compliance delete.
COMPLIANCE_CUTOFF = dt.datetime(2016, 1, 1, 3, 38, 55, tzinfo=dt.timezone.utc)

USER_COLUMNS_SQL = ", ".join(STRICT_USER_COLUMNS)

COMPLIANCE_DELETE_SQL = f"""
SELECT * FROM ({CLEAN_USERS_STRICT_SQL}) u
WHERE NOT coalesce(creation_date < TIMESTAMP '2016-01-01 03:38:55', false)
"""

UPDATE_ACTIVITY_SQL = f"""
WITH u AS ({CLEAN_USERS_STRICT_SQL}),
e AS (SELECT user_id, max({STRICT_DATE_SQL.format(c='date')}) AS last_event FROM app_actions GROUP BY user_id)
SELECT u.user_id, u.email, u.creation_date,
       CASE WHEN e.last_event IS NOT NULL AND (u.last_activity_date IS NULL OR u.last_activity_date < e.last_event)
            THEN e.last_event ELSE u.last_activity_date END AS last_activity_date,
       u.firstname, u.lastname, u.address, u.channel, u.country, u.gender, u.age_group, u.churn
FROM u LEFT JOIN e ON u.user_id = e.user_id
"""

_LATEST_CHANGES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_seq DESC) AS rn
  FROM shopper_updates WHERE id IS NOT NULL) WHERE rn = 1
"""

MERGE_USER_UPDATES_SQL = f"""
WITH u AS ({CLEAN_USERS_STRICT_SQL}), l AS ({_LATEST_CHANGES_SQL})
SELECT u.user_id,
  CASE WHEN l.op = 'UPSERT' THEN sha1(l.email) ELSE u.email END AS email,
  u.creation_date,
  CASE WHEN l.op = 'UPSERT' THEN {STRICT_DATE_SQL.format(c='l.last_activity_date')} ELSE u.last_activity_date END AS last_activity_date,
  CASE WHEN l.op = 'UPSERT' THEN {TITLE_CASE_SQL.format(c='l.firstname')} ELSE u.firstname END AS firstname,
  CASE WHEN l.op = 'UPSERT' THEN {TITLE_CASE_SQL.format(c='l.lastname')} ELSE u.lastname END AS lastname,
  CASE WHEN l.op = 'UPSERT' THEN l.address ELSE u.address END AS address,
  CASE WHEN l.op = 'UPSERT' THEN l.channel ELSE u.channel END AS channel,
  CASE WHEN l.op = 'UPSERT' THEN l.country ELSE u.country END AS country,
  u.gender, u.age_group, u.churn
FROM u LEFT JOIN l ON u.user_id = l.id
WHERE l.op IS DISTINCT FROM 'DELETE'
UNION ALL
SELECT l.id, sha1(l.email), NULL, {STRICT_DATE_SQL.format(c='l.last_activity_date')},
  {TITLE_CASE_SQL.format(c='l.firstname')}, {TITLE_CASE_SQL.format(c='l.lastname')},
  l.address, l.channel, l.country, NULL, NULL, NULL
FROM l WHERE l.op = 'UPSERT' AND NOT EXISTS (SELECT 1 FROM u WHERE u.user_id = l.id)
"""

USER_CHANGE_FEED_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({CLEAN_USERS_STRICT_SQL})),
     a AS (SELECT DISTINCT * FROM ({MERGE_USER_UPDATES_SQL})),
     ob AS (SELECT * FROM b EXCEPT SELECT * FROM a),
     oa AS (SELECT * FROM a EXCEPT SELECT * FROM b)
SELECT CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.user_id IS NOT DISTINCT FROM ob.user_id)
            THEN 'update_preimage' ELSE 'delete' END AS change_type, ob.*
FROM ob
UNION ALL
SELECT CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.user_id IS NOT DISTINCT FROM oa.user_id)
            THEN 'update_postimage' ELSE 'insert' END AS change_type, oa.*
FROM oa
"""

# The analyst view used by the registered masking job.
ANALYST_COUNTRIES = ["FR", "USA"]

MASKED_USERS_VIEW_SQL = f"""
SELECT user_id, email, creation_date, last_activity_date,
       CAST(NULL AS VARCHAR) AS firstname, CAST(NULL AS VARCHAR) AS lastname, CAST(NULL AS VARCHAR) AS address,
       channel, country, gender, age_group, churn
FROM ({CLEAN_USERS_STRICT_SQL}) WHERE country IN ('FR', 'USA')
"""

CHECK_ORDER_USER_KEYS_SQL = f"""
WITH u AS ({CLEAN_USERS_STRICT_SQL}), o AS ({CLEAN_ORDERS_STRICT_SQL})
SELECT 'duplicate_user_id' AS "check", user_id AS key_value, count(*) AS rows
FROM u GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_order_id', order_id, count(*) FROM o GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_order_user', user_id, count(*) FROM o
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.user_id = o.user_id) GROUP BY user_id
"""

ASSIGN_USER_SURROGATE_IDS_SQL = f"""
WITH f AS (SELECT user_id, min(creation_date) AS first_created FROM ({CLEAN_USERS_STRICT_SQL}) GROUP BY user_id)
SELECT user_id, first_created,
       row_number() OVER (ORDER BY first_created ASC NULLS LAST, user_id ASC) AS user_sk
FROM f
"""

PREVIEW_USERS_HEAD_SQL = f"""
SELECT * FROM ({CLEAN_USERS_STRICT_SQL})
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in STRICT_USER_COLUMNS)}
LIMIT 10
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'churn_users_bronze' AS table_name, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'churn_orders_bronze', count(*) FROM purchases
UNION ALL SELECT 'churn_app_events', count(*) FROM app_actions
UNION ALL SELECT 'churn_users', count(*) FROM ({CLEAN_USERS_STRICT_SQL})
UNION ALL SELECT 'churn_orders', count(*) FROM ({CLEAN_ORDERS_STRICT_SQL})
UNION ALL SELECT 'churn_features', count(*) FROM ({CHURN_FEATURES_SQL})
"""


# ---------------------------------------------------------------------------
# Saved states of strict users
# ---------------------------------------------------------------------------

def compliance_delete(users: DataFrame) -> DataFrame:
    """Strict users without those created before the compliance cut-off."""
    return changes.delete_where(users, F.col("creation_date") < F.lit(COMPLIANCE_CUTOFF))


def users_snapshot_scenario(spark: SparkSession, folder: str, job: str) -> SnapshotTable:
    """Write strict users (state 0), apply the compliance delete (state 1), and
    restore state 0 (state 2)."""
    table = SnapshotTable(new_store(spark, job), "churn_users")
    table.save(strict_users(spark, folder), "WRITE")
    table.save(compliance_delete(table.as_of_version(0)), "DELETE")
    table.restore(0)
    return table


def compliance_delete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Remove users created before 2016-01-01 03:38:55 UTC, saved as the next state."""
    start(spark)
    table = SnapshotTable(new_store(spark, "compliance_delete_users"), "churn_users")
    first = table.save(strict_users(spark, folder), "WRITE")
    deleted = table.save(compliance_delete(table.as_of_version(first)), "DELETE")
    return table.as_of_version(deleted)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows of the write / delete / restore scenario."""
    start(spark)
    return users_snapshot_scenario(spark, folder, "snapshot_history").history().orderBy("snapshot_id")


def snapshot_as_of_version(spark: SparkSession, folder: str) -> DataFrame:
    """State 1 (after the compliance delete), read after the restore."""
    start(spark)
    return users_snapshot_scenario(spark, folder, "snapshot_as_of_version").as_of_version(1)


def snapshot_restore(spark: SparkSession, folder: str) -> DataFrame:
    """The current state after restoring state 0."""
    start(spark)
    return users_snapshot_scenario(spark, folder, "snapshot_restore").current()


def snapshot_as_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """The state current at a time between the delete and the restore."""
    start(spark)
    table = users_snapshot_scenario(spark, folder, "snapshot_as_of_time")
    saved = {r["snapshot_id"]: r["saved_at"] for r in table.history().collect()}
    between = saved[1] + (saved[2] - saved[1]) / 2
    return table.as_of_time(between)


def clone_users_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """An independent copy of state 1; a later change to the source leaves it alone."""
    start(spark)
    table = users_snapshot_scenario(spark, folder, "clone_users_snapshot")
    clone = table.clone(1, table.store, "churn_users_clone")
    table.save(table.current().limit(0), "DELETE")
    return clone


# ---------------------------------------------------------------------------
# Updates, merges, change feed, masking
# ---------------------------------------------------------------------------

def update_activity_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raise each user's last activity to its latest app event, saved as a new state."""
    start(spark)
    events = read_table(spark, folder, "app_actions")
    last_events = events.groupBy("user_id").agg(F.max(parse_raw_date("date")).alias("last_event"))
    table = SnapshotTable(new_store(spark, "update_activity_from_events"), "churn_users")
    table.save(strict_users(spark, folder), "WRITE")
    version = table.save(changes.raise_activity_to_last_event(table.current(), last_events), "UPDATE")
    return table.as_of_version(version)


def _merged_users(spark: SparkSession, folder: str, job: str) -> SnapshotTable:
    table = SnapshotTable(new_store(spark, job), "churn_users")
    table.save(strict_users(spark, folder), "WRITE")
    updates = read_table(spark, folder, "shopper_updates")
    table.save(changes.merge_changes(table.current(), updates), "MERGE")
    return table


def merge_user_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and delete strict users from captured changes, latest per user winning."""
    start(spark)
    return _merged_users(spark, folder, "merge_user_updates").as_of_version(1)


def user_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, deletes and update images made by the profile-change merge."""
    start(spark)
    table = _merged_users(spark, folder, "user_change_feed")
    return changes.change_feed(table.as_of_version(0), table.as_of_version(1))


def masked_users_view(spark: SparkSession, folder: str) -> DataFrame:
    """The analyst view of strict users (France and USA, personal columns hidden)."""
    start(spark)
    return changes.masked_view(strict_users(spark, folder), "analyst", ANALYST_COUNTRIES)


# ---------------------------------------------------------------------------
# Keys, preview and counts
# ---------------------------------------------------------------------------

def check_order_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key and foreign-key violations between strict users and orders."""
    start(spark)
    users, orders = strict_users(spark, folder), strict_orders(spark, folder)
    return (
        keys.duplicate_keys(users, "user_id", "duplicate_user_id")
        .unionByName(keys.duplicate_keys(orders, "order_id", "duplicate_order_id"))
        .unionByName(keys.orphan_keys(orders, "user_id", users, "user_id", "orphan_order_user"))
    )


def assign_user_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense increasing ids for strict users in order of first signup, then id."""
    start(spark)
    firsts = strict_users(spark, folder).groupBy("user_id").agg(F.min("creation_date").alias("first_created"))
    numbered = keys.assign_identity(firsts, [F.col("first_created").asc_nulls_last(), F.col("user_id").asc()])
    return numbered.withColumnRenamed("_id", "user_sk")


def build_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each user's profile with its period, written as a table."""
    start(spark)
    history = profile_history(read_table(spark, folder, "shoppers"), read_table(spark, folder, "shopper_updates"))
    return new_store(spark, "build_profile_history").replace(history, "profile_history")


def number_users(ids: keys.LastingIds, users: DataFrame, load: int) -> DataFrame:
    """Number the strict ``users`` of a load that are new, by first signup and then id; gives all numbers so far."""
    firsts = users.groupBy("user_id").agg(F.min("creation_date").alias("first_created"))
    ids.add(firsts, [F.col("first_created").asc_nulls_last(), F.col("user_id").asc()], load)
    return ids.read().select("user_id", F.col("number").alias("user_sk"), "first_load")


def preview_users_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten strict users in a repeatable order (a distributed top-k)."""
    start(spark)
    users = strict_users(spark, folder)
    return users.orderBy(*[F.col(c).asc_nulls_first() for c in users.columns]).limit(10)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every bronze, silver and gold table."""
    start(spark)
    layers = {
        "churn_users_bronze": read_table(spark, folder, "shoppers"),
        "churn_orders_bronze": read_table(spark, folder, "purchases"),
        "churn_app_events": read_table(spark, folder, "app_actions"),
        "churn_users": strict_users(spark, folder),
        "churn_orders": strict_orders(spark, folder),
        "churn_features": gold(spark, folder),
    }
    counted = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in layers.items()
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out
