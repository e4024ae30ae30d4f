"""Synthetic feeds, labelling, export round trip and file layout."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from retention.operators import synth
from retention.plans import synth as jobs
from retention.plans.common import new_store
from retention.sources import sinks
from tests.conftest import assert_same_rows


def test_labels_match_reference_sql(spark, sf001):
    assert_same_rows(jobs.label_synthetic_churn(spark, sf001), jobs.LABEL_SYNTHETIC_CHURN_SQL, sf001)


def test_generated_users_follow_cohorts_and_shares(spark):
    users = synth.generate_users(spark, 1.0)
    rows = users.collect()
    assert len(rows) == 133 + sum(2000 + 200 * i for i in range(1, 24))
    n = len(rows)
    def share(pred):
        return sum(1 for r in rows if pred(r)) / n

    assert abs(share(lambda r: r.id is None) - 0.02) <= 0.005
    assert abs(share(lambda r: r.channel == "WEBAPP") - 50 / 91) <= 0.01
    assert abs(share(lambda r: r.channel is None) - 1 / 91) <= 0.01
    assert abs(share(lambda r: r.country == "USA") - 1 / 3) <= 0.01
    assert abs(share(lambda r: r.gender == 1.0) - 0.7) <= 0.01
    assert abs(share(lambda r: r.age_group == 0.0) - 0.05) <= 0.01
    old = [r for r in rows if r.creation_date[6:10] < "2016"]
    assert len(old) == 133
    activity = {r.last_activity_date[:2] + r.last_activity_date[5:10] for r in rows}
    assert activity == {"01-2024"}


def test_generated_users_do_not_depend_on_partitioning(spark):
    a = sorted(map(tuple, synth.generate_users(spark, 0.05, partitions=3).collect()), key=str)
    b = sorted(map(tuple, synth.generate_users(spark, 0.05, partitions=7).collect()), key=str)
    assert a == b


def test_generated_orders_and_events(spark):
    users = synth.generate_users(spark, 0.1)
    n_users = users.count()
    assert n_users >= 10_000
    orders = synth.generate_orders(users).cache()
    assert abs(orders.count() / n_users - 1.756) <= 0.03
    items = {r.item_count: r["count"] for r in orders.groupBy("item_count").count().collect()}
    total = sum(items.values())
    assert abs(items[2.0] / total - 0.5) <= 0.01
    assert orders.filter((F.col("amount") / F.col("item_count") < 10) | (F.col("amount") / F.col("item_count") > 40)).count() == 0
    events = synth.generate_events(orders, host="https://shop.example")
    assert events.count() == orders.count()
    platforms = {r.platform: r["count"] for r in events.groupBy("platform").count().collect()}
    n_events = sum(platforms.values())
    assert abs(platforms["ios"] / n_events - 50 / 91) <= 0.01
    assert abs(platforms["android"] / n_events - 10 / 91) <= 0.01
    assert events.filter(~F.col("url").startswith("https://shop.example/")).count() == 0
    orders.unpersist()


def test_repeated_user_rows_each_get_orders(spark):
    users = spark.createDataFrame([("a",)] * 50 + [(None,)] * 50, "id string")
    orders = synth.generate_orders(users)
    ids = orders.filter(F.col("id").isNotNull()).select("id")
    assert ids.count() == ids.distinct().count()
    assert orders.filter(F.col("user_id") == "a").count() > 50


def test_export_round_trip_keeps_hostile_text(spark):
    # Made-up rows with newlines, commas, quotes, Unicode, empty and NULL text.
    rows = [("a,b", 'say "hi"', "x\ny"), ("ünï cødé ✓", "", None), (None, "plain", "tab\there")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    store = new_store(spark, "export_round_trip")
    sinks.write_csv(df, store.path("csv"), 2)
    sinks.write_json(df, store.path("json"), 2)
    for back in (sinks.read_csv(spark, store.path("csv"), df.schema), sinks.read_json(spark, store.path("json"), df.schema)):
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_export_job_counts(spark, sf0001):
    got = {r.feed: (r.files, r.rows) for r in jobs.export_raw_feeds(spark, sf0001).collect()}
    assert got["users"][1] == spark.read.parquet(f"{sf0001}/shoppers.parquet").count()
    assert got["orders"][1] == spark.read.parquet(f"{sf0001}/purchases.parquet").count()
    assert got["events"][1] == spark.read.parquet(f"{sf0001}/app_actions.parquet").count()
    assert got["orders"][0] <= 10 and got["users"][0] <= 100


def _files(path):
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]


def test_compaction_sizes_files_and_keeps_rows(spark, sf001):
    source = spark.read.parquet(f"{sf001}/app_actions.parquet")
    out = jobs.compact_table_files(spark, sf001, target_bytes=64 * 1024)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)
    path = out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    sizes = sorted(os.path.getsize(f) for f in _files(path))
    assert len(sizes) > 1
    assert sizes[-1] < 4 * 64 * 1024
    assert sum(1 for s in sizes if s < 0.5 * sizes[-1]) <= 1


def test_zorder_narrows_file_ranges(spark, sf001):
    out = jobs.zorder_users(spark, sf001, files=32)
    assert out.count() == jobs.strict_users(spark, sf001).count()
    ranked = out.select(
        F.input_file_name().alias("file"),
        *[F.dense_rank().over(Window.orderBy(c)).alias(c)
          for c in ("user_id", "firstname", "lastname")]
    )
    spans = ranked.groupBy("file").agg(*[(F.max(c) - F.min(c)).alias(c) for c in ("user_id", "firstname", "lastname")])
    totals = ranked.agg(*[F.max(c).alias(c) for c in ("user_id", "firstname", "lastname")]).first()
    means = spans.agg(*[F.avg(c).alias(c) for c in ("user_id", "firstname", "lastname")]).first()
    for c in ("user_id", "firstname", "lastname"):
        assert means[c] < 0.6 * totals[c]
