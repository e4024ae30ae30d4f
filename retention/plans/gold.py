"""Silver cleaning, per-user statistics and the gold feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.operators.cleaning import clean_orders, clean_users
from retention.operators.quality import SILVER_RULES, rule_counts
from retention.operators.stats import event_stats, order_stats
from retention.plans.common import gold, new_store, start, strict_orders
from retention.sources.tables import read_table

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Shared fragments first, then one statement per job.
# ---------------------------------------------------------------------------

# Strict raw-date parse: two-digit fields, nothing around them, real times only.
STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%m-%d-%Y %H:%M:%S') END"
)
# Lenient raw-date parse: the hour may have one digit.
LENIENT_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%m-%d-%Y %H:%M:%S') END"
)
# Capitalise the first character after each space, lower-case the rest.
TITLE_CASE_SQL = (
    "array_to_string(list_transform(string_split({c}, ' '), "
    "lambda w: upper(w[1]) || lower(w[2:])), ' ')"
)


def _strict(c: str) -> str:
    return STRICT_DATE_SQL.format(c=c)


def _lenient(c: str) -> str:
    return LENIENT_DATE_SQL.format(c=c)


def _title(c: str) -> str:
    return TITLE_CASE_SQL.format(c=c)


CLEAN_USERS_STRICT_SQL = f"""
SELECT id AS user_id, sha1(email) AS email,
       {_strict('creation_date')} AS creation_date,
       {_strict('last_activity_date')} AS last_activity_date,
       {_title('firstname')} AS firstname, {_title('lastname')} AS lastname,
       address, channel, country,
       CAST(trunc(gender) AS INTEGER) AS gender,
       CAST(trunc(age_group) AS INTEGER) AS age_group,
       CAST(churn AS INTEGER) AS churn
FROM shoppers WHERE id IS NOT NULL
"""

CLEAN_USERS_LENIENT_SQL = f"""
SELECT id AS user_id, {_title('firstname')} AS firstname, {_title('lastname')} AS lastname,
       sha1(email) AS email, address, channel, country,
       {_lenient('creation_date')} AS creation_date,
       {_strict('last_activity_date')} AS last_activity_date,
       CAST(trunc(gender) AS INTEGER) AS gender,
       CAST(trunc(age_group) AS INTEGER) AS age_group,
       coupon, source_file, landed_at
FROM shoppers
"""

CLEAN_ORDERS_STRICT_SQL = f"""
SELECT CAST(trunc(amount) AS INTEGER) AS amount, id AS order_id, user_id,
       CAST(trunc(item_count) AS INTEGER) AS item_count,
       {_strict('transaction_date')} AS creation_date
FROM purchases WHERE id IS NOT NULL AND user_id IS NOT NULL
"""

CLEAN_ORDERS_LENIENT_SQL = f"""
SELECT user_id, id AS order_id, transaction_date,
       CAST(trunc(item_count) AS INTEGER) AS item_count,
       CAST(trunc(amount) AS INTEGER) AS amount, source_file, landed_at,
       {_lenient('transaction_date')} AS creation_date
FROM purchases
"""

USER_ORDER_STATS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_STRICT_SQL})
SELECT user_id, count(*) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(item_count) AS BIGINT) AS total_item, max(creation_date) AS last_transaction
FROM o GROUP BY user_id
"""

USER_EVENT_STATS_SQL = f"""
WITH e AS (SELECT user_id, event_id, platform, session_id, {_strict('date')} AS ts FROM app_actions)
SELECT user_id,
       first(platform ORDER BY ts NULLS FIRST, event_id NULLS FIRST, platform NULLS FIRST) AS platform,
       count(*) AS event_count, count(DISTINCT session_id) AS session_count, max(ts) AS last_event
FROM e GROUP BY user_id
"""

CHURN_FEATURES_SQL = f"""
WITH u AS ({CLEAN_USERS_STRICT_SQL}),
     os AS ({USER_ORDER_STATS_SQL}),
     es AS ({USER_EVENT_STATS_SQL})
SELECT u.*, os.order_count, os.total_amount, os.total_item, os.last_transaction,
       es.platform, es.event_count, es.session_count, es.last_event,
       CAST(date_diff('day', CAST(u.creation_date AS DATE), DATE '2024-02-01') AS INTEGER) AS days_since_creation,
       CAST(date_diff('day', CAST(u.last_activity_date AS DATE), DATE '2024-02-01') AS INTEGER) AS days_since_last_activity,
       CAST(date_diff('day', CAST(es.last_event AS DATE), DATE '2024-02-01') AS INTEGER) AS days_last_event
FROM u JOIN os ON u.user_id = os.user_id JOIN es ON u.user_id = es.user_id
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def clean_users_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict silver users: written to the store, ``user_valid_id`` counted and applied."""
    start(spark)
    store = new_store(spark, "clean_users_strict")
    bronze = read_table(spark, folder, "shoppers")
    store.append(rule_counts(bronze, "churn_users", SILVER_RULES["churn_users"]), "quality_log")
    return store.replace(clean_users(bronze, strict=True), "churn_users")


def clean_users_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient silver users, every row kept, written to the store."""
    start(spark)
    store = new_store(spark, "clean_users_lenient")
    return store.replace(clean_users(read_table(spark, folder, "shoppers"), strict=False), "churn_users_lenient")


def clean_orders_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict silver orders: both key rules counted and applied, written to the store."""
    start(spark)
    store = new_store(spark, "clean_orders_strict")
    bronze = read_table(spark, folder, "purchases")
    store.append(rule_counts(bronze, "churn_orders", SILVER_RULES["churn_orders"]), "quality_log")
    return store.replace(clean_orders(bronze, strict=True), "churn_orders")


def clean_orders_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient silver orders, raw order time kept, written to the store."""
    start(spark)
    store = new_store(spark, "clean_orders_lenient")
    return store.replace(clean_orders(read_table(spark, folder, "purchases"), strict=False), "churn_orders_lenient")


def user_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user order count, amount and item sums and latest order time."""
    start(spark)
    return order_stats(strict_orders(spark, folder))


def user_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user event count, distinct sessions, first platform and latest event."""
    start(spark)
    return event_stats(read_table(spark, folder, "app_actions"))


def approx_user_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """As ``user_event_stats`` with a HyperLogLog++ session count for huge volumes."""
    start(spark)
    return event_stats(read_table(spark, folder, "app_actions"), approx_sessions=True)


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """The gold feature table as of 2024-02-01, replaced in the store and read back."""
    start(spark)
    store = new_store(spark, "churn_features")
    return store.replace(gold(spark, folder), "churn_features")
