"""Synthetic feeds, churn labelling, feed export and table layout jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import layout, synth
from retention.operators.stats import event_stats
from retention.plans.common import new_store, start, strict_users
from retention.plans.gold import STRICT_DATE_SQL
from retention.sources import sinks
from retention.sources.tables import read_table

# Users per unit of scale in the given tables; the generator's size factor
# is taken from the given users table so generated volume follows it.
USERS_PER_UNIT = 100_000

USERS_FIELDS = ["id", "firstname", "lastname", "email", "address", "channel", "country", "creation_date",
                "last_activity_date", "gender", "age_group", "churn"]
ORDERS_FIELDS = ["user_id", "id", "transaction_date", "item_count", "amount"]
EVENTS_FIELDS = ["user_id", "event_id", "platform", "date", "action", "session_id", "url"]

LABEL_SYNTHETIC_CHURN_SQL = f"""
WITH u AS (
  SELECT id AS user_id,
         first(gender ORDER BY landed_at, source_file, gender, age_group, country, creation_date) AS g,
         first(age_group ORDER BY landed_at, source_file, gender, age_group, country, creation_date) AS y,
         first(country ORDER BY landed_at, source_file, gender, age_group, country, creation_date) AS country,
         first(creation_date ORDER BY landed_at, source_file, gender, age_group, country, creation_date) AS created
  FROM shoppers WHERE id IS NOT NULL GROUP BY id),
o AS (SELECT user_id, count(*) AS n, sum(item_count) AS items FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id),
e AS (SELECT user_id, count(*) AS a,
             first(platform ORDER BY {STRICT_DATE_SQL.format(c='date')} NULLS FIRST, event_id NULLS FIRST, platform NULLS FIRST) AS p
      FROM app_actions GROUP BY user_id),
j AS (SELECT u.*, o.n, o.items, coalesce(e.a, 0) AS a, e.p,
             date_diff('day', CAST({STRICT_DATE_SQL.format(c='u.created')} AS DATE), DATE '2024-02-01') AS d
      FROM u JOIN o ON o.user_id = u.user_id LEFT JOIN e ON e.user_id = u.user_id),
h AS (SELECT user_id,
        coalesce(n >= 5 AND p = 'ios', false) OR coalesce(n = 3 AND g = 0, false)
        OR coalesce(n = 2 AND g = 1 AND y <= 3, false) OR coalesce(items <= 1 AND p = 'android', false)
        OR coalesce(items >= 10 AND p = 'ios', false) OR coalesce(a >= 4, false)
        OR coalesce(country = 'USA', false) OR coalesce(d >= 90, false)
        OR coalesce(y >= 7 AND g = 0, false) OR coalesce(y <= 2 AND g = 1, false) AS rule_hit
      FROM j)
SELECT user_id, rule_hit, CASE WHEN rule_hit THEN 0.85 ELSE 0.25 END AS churn_probability FROM h
"""


def scale_of(spark: SparkSession, folder: str) -> float:
    """The size factor matching the given users table."""
    return read_table(spark, folder, "shoppers").count() / USERS_PER_UNIT


def synthesize_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the given table's scale, written as JSON lines in 100 files and read back."""
    start(spark)
    shoppers = read_table(spark, folder, "shoppers")
    fields = shoppers.schema.fields[:11]
    users = synth.generate_users(spark, scale_of(spark, folder)).select(
        *[F.col(f.name).cast(f.dataType) for f in fields]
    )
    store = new_store(spark, "synthesize_users")
    path = store.path("landing/users")
    sinks.write_json(users, path, 100)
    return sinks.read_json(spark, path, shoppers.select(*[f.name for f in fields]).schema)


def synthesize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders for every given user row, written as JSON lines in 10 files and read back."""
    start(spark)
    orders = synth.generate_orders(read_table(spark, folder, "shoppers"))
    store = new_store(spark, "synthesize_orders")
    path = store.path("landing/orders")
    sinks.write_json(orders, path, 10)
    return sinks.read_json(spark, path, orders.schema)


def synthesize_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per given order row, written as headed CSV and read back."""
    start(spark)
    events = synth.generate_events(read_table(spark, folder, "purchases"))
    store = new_store(spark, "synthesize_events")
    path = store.path("landing/events")
    sinks.write_csv(events, path, 20)
    return sinks.read_csv(spark, path, events.schema)


def label_synthetic_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability of each user with orders, from the labelling rules."""
    start(spark)
    return synth.churn_rule_hits(
        read_table(spark, folder, "shoppers"),
        read_table(spark, folder, "purchases"),
        event_stats(read_table(spark, folder, "app_actions")),
    )


def synthesize_labelled_users(spark: SparkSession, folder: str) -> DataFrame:
    """A churn training set of the given table's scale: users with a drawn label, and their orders and events.

    All three are written as landing folders (users and orders as JSON lines, events as headed CSV).  Each feed is
    generated from the one written before it, and the label is drawn by user id from the labelling rules over all three.
    """
    start(spark)
    root = new_store(spark, "synthesize_labelled_users").path("landing")
    fields = read_table(spark, folder, "shoppers").schema.fields[:11]
    users = synth.generate_users(spark, scale_of(spark, folder)).select(*[F.col(f.name).cast(f.dataType) for f in fields])
    orders = synth.generate_orders(users)
    sinks.write_json(orders, f"{root}/orders", 10)
    orders = sinks.read_json(spark, f"{root}/orders", orders.schema)
    events = synth.generate_events(orders)
    sinks.write_csv(events, f"{root}/events", 20)
    events = sinks.read_csv(spark, f"{root}/events", events.schema)
    labelled = synth.draw_churn(users, orders, event_stats(events))
    sinks.write_json(labelled, f"{root}/users", 100)
    return sinks.read_json(spark, f"{root}/users", labelled.schema)


def export_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three bronze feeds back out as landing folders; files and rows per feed."""
    start(spark)
    store = new_store(spark, "export_raw_feeds")
    plan = [
        ("users", read_table(spark, folder, "shoppers").select(*USERS_FIELDS), "json", 100),
        ("orders", read_table(spark, folder, "purchases").select(*ORDERS_FIELDS), "json", 10),
        ("events", read_table(spark, folder, "app_actions").select(*EVENTS_FIELDS), "csv", 20),
    ]
    rows = []
    for feed, df, kind, files in plan:
        path = store.path(f"landing/{feed}")
        if kind == "json":
            sinks.write_json(df, path, files)
            back = sinks.read_json(spark, path, df.schema)
        else:
            sinks.write_csv(df, path, files)
            back = sinks.read_csv(spark, path, df.schema)
        rows.append((feed, sinks.count_files(spark, path, f".{kind}"), back.count()))
    return spark.createDataFrame(rows, "feed string, files bigint, rows bigint")


def compact_table_files(spark: SparkSession, folder: str, target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Bronze events rewritten into well-sized files at a new location."""
    start(spark)
    store = new_store(spark, "compact_table_files")
    source = f"{folder.rstrip('/')}/app_actions.parquet"
    events = spark.read.parquet(source)
    layout.write_compacted(events, store.path("app_actions"), layout.folder_bytes(spark, source), target_bytes)
    return store.read("app_actions")


def zorder_users(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    """Strict users clustered on user_id, firstname and lastname, at a new location.

    Unless ``files`` says how many, the table gets a file per TARGET_FILE_BYTES of its source, and 64 at
    least so that filters can skip most.
    """
    start(spark)
    size = layout.folder_bytes(spark, f"{folder.rstrip('/')}/shoppers.parquet")
    files = files or max(64, -(-size // layout.TARGET_FILE_BYTES))
    store = new_store(spark, "zorder_users")
    clustered = layout.zorder(strict_users(spark, folder), ["user_id", "firstname", "lastname"], files)
    return store.replace(clustered, "churn_users_zordered")
