"""The churn data flow end to end: landing -> bronze -> silver -> gold.

``ChurnPipeline.refresh`` is one scheduled refresh: it loads new landed
files into the three bronze tables (exactly once per file name), records
the bronze rule counts, appends only the bronze loads that silver has not
seen to strict silver users and orders (counting and applying the drop
rules), and recomputes the gold feature table.  A refresh with no new file
appends nothing and gives the same gold rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.columns import AS_OF, cast_int
from retention.operators.cleaning import clean_orders, clean_users
from retention.operators.erasure import mention_keys
from retention.operators.features import customer_features
from retention.operators.changes import merge_changes
from retention.operators.incremental import gold_totals_by_day, merge_order_stats, refresh_gold, withdrawn_files
from retention.operators.quality import BRONZE_RULES, COUNT_SCHEMA, SILVER_RULES, rule_counts
from retention.operators.snapshots import SnapshotTable
from retention.operators.stats import event_stats, order_stats
from retention.plans.common import gold as gold_of, new_store, start, strict_orders, strict_users
from retention.plans.gold import CHURN_FEATURES_SQL, CLEAN_ORDERS_STRICT_SQL, CLEAN_USERS_STRICT_SQL
from retention.plans.ingest import ingest, load_feed
from retention.plans.tables import compliance_delete
from retention.sources.ingest import BASE_LOAD, BronzeFeed
from retention.sources.store import Store
from retention.sources.tables import read_table

BACKFILL_GOLD_BY_DAY_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(landed_at AS DATE) AS d FROM (
    SELECT landed_at FROM shoppers UNION ALL SELECT landed_at FROM purchases
    UNION ALL SELECT landed_at FROM app_actions)),
u AS (SELECT id AS user_id, CAST(landed_at AS DATE) AS ld FROM shoppers WHERE id IS NOT NULL),
o AS (SELECT user_id, CAST(landed_at AS DATE) AS ld, CAST(trunc(amount) AS INTEGER) AS amount
      FROM purchases WHERE id IS NOT NULL AND user_id IS NOT NULL),
e AS (SELECT user_id, CAST(landed_at AS DATE) AS ld FROM app_actions WHERE user_id IS NOT NULL),
os AS (SELECT days.d, o.user_id, count(*) AS n, sum(o.amount) AS amt FROM days JOIN o ON o.ld <= days.d GROUP BY 1, 2),
es AS (SELECT days.d, e.user_id, count(*) AS n FROM days JOIN e ON e.ld <= days.d GROUP BY 1, 2),
g AS (SELECT days.d, os.n AS order_count, os.amt AS total_amount, es.n AS event_count
      FROM days JOIN u ON u.ld <= days.d
      JOIN os ON os.d = days.d AND os.user_id = u.user_id
      JOIN es ON es.d = days.d AND es.user_id = u.user_id)
SELECT days.d AS day, count(g.d) AS gold_rows, CAST(sum(g.order_count) AS BIGINT) AS sum_order_count,
       CAST(sum(g.event_count) AS BIGINT) AS sum_event_count, CAST(sum(g.total_amount) AS BIGINT) AS sum_total_amount
FROM days LEFT JOIN g ON g.d = days.d GROUP BY days.d
"""

#: Table of a store with the rule counts of every refresh.
QUALITY_HISTORY = "quality_history"
SILVER = {"users": ("churn_users", clean_users), "orders": ("churn_orders", clean_orders)}


class ChurnPipeline:
    """Bronze, silver and gold tables of one deployment, kept in ``store``."""

    def __init__(self, spark: SparkSession, folder: str, store: Store, as_of=AS_OF):
        self.spark, self.folder, self.store, self.as_of = spark, folder, store, as_of
        self.bronze: dict[str, BronzeFeed] = {}

    def _bronze_with_load_ids(self, feed: BronzeFeed) -> DataFrame:
        base = feed._with_rescue(feed.base).withColumn("load_id", F.lit(BASE_LOAD).cast("bigint"))
        if not self.store.exists(feed.name):
            return base
        committed = feed.load_log().select("load_id").distinct()
        loads = feed.load_rows().join(committed, "load_id", "left_semi")
        return base.unionByName(feed._with_rescue(loads, keep=("load_id",)))

    def _silver_log(self, silver_name: str) -> DataFrame:
        name = f"{silver_name}_loads"
        if self.store.exists(name):
            return self.store.read(name)
        return self.spark.createDataFrame([], "load_id bigint")

    def _update_silver(self, feed: str) -> DataFrame | None:
        """Clean the bronze loads silver has not seen, write them, then commit them.

        Returns the rule counts of the rows it cleaned (None when nothing was new).

        Which loads are pending is decided from the two load logs (one row
        per load), so an unchanged refresh reads no bronze rows at all.
        """
        silver_name, clean = SILVER[feed]
        bronze_ids = {BASE_LOAD, *self.bronze[feed].committed_load_ids()}
        done = {r[0] for r in self._silver_log(silver_name).collect()} if self.store.exists(
            f"{silver_name}_loads") else set()
        pending_ids = sorted(bronze_ids - done)
        if not pending_ids:
            return None
        bronze = self._bronze_with_load_ids(self.bronze[feed])
        pending = bronze.filter(F.col("load_id").isin(pending_ids))
        self.store.overwrite_partitions(clean(pending, strict=True, keep=("load_id",)), silver_name, "load_id")
        counts = rule_counts(pending, silver_name, SILVER_RULES[silver_name]).collect()
        ids = self.spark.createDataFrame([(i,) for i in pending_ids], "load_id bigint")
        self.store.append(ids, f"{silver_name}_loads")
        return counts

    def silver(self, feed: str) -> DataFrame:
        """Committed rows of a silver table."""
        silver_name, _ = SILVER[feed]
        rows = self.store.read(silver_name).join(self._silver_log(silver_name), "load_id", "left_semi")
        return rows.drop("load_id")

    def _log_quality(self, counts: list[tuple]) -> None:
        """Append one row per rule to the history, 0 passed and 0 failed for rules without rows."""
        totals = {(name, r.name, r.action): [0, 0] for name, rules in (BRONZE_RULES | SILVER_RULES).items() for r in rules}
        for *rule, passed, failed in counts:
            totals[tuple(rule)][0] += passed
            totals[tuple(rule)][1] += failed
        number = 1
        if self.store.exists(QUALITY_HISTORY):
            number += self.store.read(QUALITY_HISTORY).agg(F.max("refresh")).first()[0]
        rows = self.spark.createDataFrame([(*rule, *n) for rule, n in totals.items()], COUNT_SCHEMA)
        self.store.append(
            rows.select(F.lit(number).alias("refresh"), F.current_timestamp().alias("recorded_at"), "*"), QUALITY_HISTORY
        )

    def refresh(self, landed_before: str | None = None) -> DataFrame:
        """One refresh, of all new files or of those that landed before a time (UTC).

        The feeds are independent, so their loads (and then the two silver
        updates) run as concurrent Spark jobs; every table has one writer, and
        the counts of all rules, over the rows that this refresh handled, are
        appended to the quality history once at the end."""
        feeds = ("users", "orders", "events")
        with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
            loaded = list(pool.map(lambda f: load_feed(self.spark, self.folder, self.store, f, landed_before), feeds))
        counts, first = [], not self.store.exists(QUALITY_HISTORY)
        for feed, (bronze, rows) in zip(feeds, loaded):
            self.bronze[feed] = bronze
            counts += rows
            if first:  # the base rows count as handled by the first refresh
                base = rule_counts(bronze._with_rescue(bronze.base), bronze.name, BRONZE_RULES[bronze.name])
                counts += [tuple(r) for r in base.collect()]
        with ThreadPoolExecutor(max_workers=2) as pool:
            for rows in pool.map(self._update_silver, ("users", "orders")):
                counts += [tuple(r) for r in rows or []]
        self._log_quality(counts)
        gold = customer_features(
            self.silver("users"),
            order_stats(self.silver("orders")),
            event_stats(self.bronze["events"].read()),
            self.as_of,
        )
        return self.store.replace(gold, "churn_features")


def refresh_churn_tables(
    spark: SparkSession, folder: str, store: Store | None = None, landed_before: str | None = None
) -> DataFrame:
    """One refresh of the churn tables: new files to bronze, new bronze to silver, gold.

    Pass the store of earlier refreshes to continue from it; without one, the tables start in a new store.
    """
    start(spark)
    store = store or new_store(spark, "refresh_churn_tables")
    return ChurnPipeline(spark, folder, store).refresh(landed_before)


def backfill_gold_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold size and totals after each landing day, all days in one job."""
    start(spark)
    shoppers = read_table(spark, folder, "shoppers")
    purchases = read_table(spark, folder, "purchases")
    events = read_table(spark, folder, "app_actions").select("user_id", "landed_at")
    users = shoppers.select(F.col("id").alias("user_id"), "landed_at")
    orders = purchases.filter(F.col("id").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", cast_int("amount").alias("amount"), "landed_at"
    )
    landings = (
        shoppers.select("landed_at").unionByName(purchases.select("landed_at")).unionByName(events.select("landed_at"))
    )
    return gold_totals_by_day(users, orders, events, landings)


def refresh_order_stats_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Order statistics updated with newly landed orders, recomputing changed users only."""
    start(spark)
    store = new_store(spark, "refresh_order_stats_incremental")
    previous = store.replace(order_stats(strict_orders(spark, folder)), "user_order_stats")
    bronze = ingest(spark, folder, store, "orders")
    new_orders = clean_orders(bronze.loads(), strict=True)
    return store.replace(merge_order_stats(previous, new_orders), "user_order_stats_next")


#: The user column of each bronze feed.
USER_KEYS = {"users": "id", "orders": "user_id", "events": "user_id"}


def update_gold_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after new files, files withdrawn because they came twice, and profile changes.

    Bronze and silver are rewritten without the withdrawn rows.  Only users with an added, withdrawn or changed
    row are computed anew.
    """
    start(spark)
    store = new_store(spark, "update_gold_from_changes")
    stored = store.replace(gold_of(spark, folder), "churn_features")
    updates = read_table(spark, folder, "shopper_updates")
    touched, remaining = updates.select(F.col("id").alias("user_id")), {}
    for feed, key in USER_KEYS.items():
        bronze = ingest(spark, folder, store, feed)
        table, twice = bronze.read(), withdrawn_files(bronze.log())
        remaining[feed] = store.replace(table.join(twice, "source_file", "left_anti"), f"{bronze.name}_remaining")
        for rows in (bronze.loads(), table.join(twice, "source_file", "left_semi")):
            touched = touched.unionByName(rows.select(F.col(key).alias("user_id")))
    touched = store.replace(touched.filter(F.col("user_id").isNotNull()).distinct(), "touched_users")
    users = store.replace(merge_changes(clean_users(remaining["users"]), updates), "churn_users")
    orders = store.replace(clean_orders(remaining["orders"]), "churn_orders")
    return store.replace(refresh_gold(stored, touched, users, orders, remaining["events"]), "churn_features_next")


# ---------------------------------------------------------------------------
# Erasure
# ---------------------------------------------------------------------------

ERASE_USERS_EVERYWHERE_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM shopper_updates WHERE op = 'DELETE' AND id IS NOT NULL)
SELECT 'shoppers' AS table_name, count(*) AS rows_removed FROM shoppers WHERE id IN (SELECT id FROM ids)
UNION ALL SELECT 'purchases', count(*) FROM purchases WHERE user_id IN (SELECT id FROM ids)
UNION ALL SELECT 'app_actions', count(*) FROM app_actions WHERE user_id IN (SELECT id FROM ids)
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines l WHERE EXISTS (SELECT 1 FROM ids WHERE contains(l.line, ids.id))
UNION ALL SELECT 'churn_users', count(*) FROM ({CLEAN_USERS_STRICT_SQL}) WHERE user_id IN (SELECT id FROM ids)
UNION ALL SELECT 'churn_orders', count(*) FROM ({CLEAN_ORDERS_STRICT_SQL}) WHERE user_id IN (SELECT id FROM ids)
UNION ALL SELECT 'churn_features', count(*) FROM ({CHURN_FEATURES_SQL}) WHERE user_id IN (SELECT id FROM ids)
"""

ERASURE_AUDIT_SCHEMA = "table_name string, rows_removed bigint, erased_at timestamp"


def erased_ids(updates: DataFrame) -> DataFrame:
    """Distinct non-NULL ids of users who asked to be deleted."""
    return updates.filter((F.col("op") == "DELETE") & F.col("id").isNotNull()).select("id").distinct()


def _flag_erased(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` plus a boolean ``_erased``: does ``column`` hold an erased id?"""
    flags = ids.select(F.col("id").alias("_erased_id"), F.lit(True).alias("_erased"))
    joined = df.join(flags, df[column] == flags["_erased_id"], "left").drop("_erased_id")
    return joined.withColumn("_erased", F.coalesce("_erased", F.lit(False)))


def _rewrite_without(store: Store, flagged: DataFrame, name: str) -> int:
    """Write ``flagged`` rows that are not erased as table ``name``; return the rows removed."""
    store.replace(flagged.filter(~F.col("_erased")).drop("_erased"), name)
    return flagged.filter(F.col("_erased")).count()


def erase_users_everywhere(spark: SparkSession, folder: str) -> DataFrame:
    """Remove erased users from landed lines, bronze, silver, gold and every saved state.

    Each layer is rewritten into the store without the erased ids (never over
    the data being read); rows removed are counted during the rewrite and one
    audit row per table is appended.  Saved states of strict users are
    rewritten too, so no earlier state brings the rows back.
    """
    start(spark)
    store = new_store(spark, "erase_users_everywhere")
    ids = erased_ids(read_table(spark, folder, "shopper_updates"))
    users = strict_users(spark, folder)

    history = SnapshotTable(store, "churn_users_states")
    history.save(users, "WRITE")
    history.save(compliance_delete(history.as_of_version(0)), "DELETE")

    layers = {
        "shoppers": (read_table(spark, folder, "shoppers"), "id"),
        "purchases": (read_table(spark, folder, "purchases"), "user_id"),
        "app_actions": (read_table(spark, folder, "app_actions"), "user_id"),
        "churn_users": (users, "user_id"),
        "churn_orders": (strict_orders(spark, folder), "user_id"),
        "churn_features": (gold_of(spark, folder), "user_id"),
    }
    removed = {name: _rewrite_without(store, _flag_erased(df, column, ids), name)
               for name, (df, column) in layers.items()}

    lines = read_table(spark, folder, "feed_lines")
    key = ["feed", "source_file", "landed_at", "line_no"]
    hits = mention_keys(lines, "line", key, ids).withColumn("_erased", F.lit(True))
    flagged = lines.join(hits, key, "left").withColumn("_erased", F.coalesce("_erased", F.lit(False)))
    removed["feed_lines"] = _rewrite_without(store, flagged, "feed_lines")

    states_removed = history.rewrite_all(
        lambda states: states.join(ids, states["user_id"] == ids["id"], "left_anti")
    )

    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit_rows = [(n, r, now) for n, r in removed.items()] + [(history.name, states_removed, now)]
    store.append(spark.createDataFrame(audit_rows, ERASURE_AUDIT_SCHEMA), "erasure_audit")
    return spark.createDataFrame([(n, r) for n, r in removed.items()], "table_name string, rows_removed bigint")
