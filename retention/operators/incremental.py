"""Incremental upkeep of aggregates and a day-by-day replay of the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.columns import AS_OF
from retention.operators.features import customer_features
from retention.operators.stats import event_stats, order_stats


#: A user with more rows than this is handled apart, so that no task gathers all its rows.
BUSY_ROWS = 100_000


def _add_nullable(a, b):
    """a + b where NULL means "no value": NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def merge_order_stats(previous: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Per-user order statistics after ``new_orders`` arrive, touching only changed users.

    Counts, sums and maxima are mergeable, so a changed user's row is its
    previous row combined with the statistics of its new orders: the old
    orders are never read again.  Users without new orders keep their row.
    """
    delta = order_stats(new_orders)
    p = previous.alias("p")
    d = delta.alias("d")
    changed = p.join(d, F.col("p.user_id") == F.col("d.user_id"), "right").select(
        F.col("d.user_id").alias("user_id"),
        (F.coalesce(F.col("p.order_count"), F.lit(0)) + F.col("d.order_count")).cast("bigint").alias("order_count"),
        _add_nullable(F.col("p.total_amount"), F.col("d.total_amount")).cast("bigint").alias("total_amount"),
        _add_nullable(F.col("p.total_item"), F.col("d.total_item")).cast("bigint").alias("total_item"),
        F.greatest(F.col("p.last_transaction"), F.col("d.last_transaction")).alias("last_transaction"),
    )
    untouched = previous.join(delta.select("user_id"), "user_id", "left_anti")
    return untouched.unionByName(changed)


def withdrawn_files(files: DataFrame) -> DataFrame:
    """Files delivered twice: those named ``...-resend.json`` or ``.csv`` whose first delivery is in ``files`` too."""
    names = files.select("source_file").distinct()
    first = F.regexp_replace("source_file", r"-resend(\.json|\.csv)$", "$1")
    again = names.select("source_file", first.alias("first")).filter(F.col("source_file") != F.col("first"))
    return again.join(names.withColumnRenamed("source_file", "first"), "first", "left_semi").select("source_file")


def rows_of_users(rows: DataFrame, users: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """The ``rows`` whose ``user_id`` is in ``users``, repeats kept.

    A join on the user brings all rows of a user to one task.  Users with more than ``busy_rows`` rows are few,
    however many rows there are, so their ids are broadcast and their rows stay spread over the tasks that read them.
    """
    busy = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > busy_rows).select("user_id")
    ordinary = rows.join(F.broadcast(busy), "user_id", "left_anti").join(users, "user_id", "left_semi")
    return ordinary.unionByName(rows.join(F.broadcast(busy.join(users, "user_id", "left_semi")), "user_id", "left_semi"))


def refresh_gold(gold: DataFrame, touched: DataFrame, users: DataFrame, orders: DataFrame, events: DataFrame,
                 as_of=AS_OF) -> DataFrame:
    """Gold after changes: the ``touched`` users (user_id) computed anew, the stored rows of all others kept.

    ``users``, ``orders`` and ``events`` are the tables after the changes.  Only rows of touched users are
    shuffled and aggregated, so distinct counts, first and latest values can also fall.
    """
    orders_by_user, events_by_user = order_stats(rows_of_users(orders, touched)), event_stats(rows_of_users(events, touched))
    anew = customer_features(users.join(touched, "user_id", "left_semi"), orders_by_user, events_by_user, as_of)
    return gold.join(touched, "user_id", "left_anti").select(*gold.columns).unionByName(anew)


def gold_totals_by_day(users: DataFrame, orders: DataFrame, events: DataFrame,
                       landings: DataFrame) -> DataFrame:
    """Size and totals of the gold table as it stood after each landing day.

    Inputs carry ``landed_at``: strict users (``user_id``), strict orders
    (``user_id, amount``), bronze events (``user_id``) and ``landings``, the
    landing times of every bronze row.  For every day D on which anything
    landed, gold over the rows landed before D+1 has one row per user row
    that by then has an order and an event.

    Instead of recomputing gold for every day, each contribution is placed
    on the first day it counts: a user row enters gold on
    ``start = max(its landing day, first order day, first event day)``, and an
    order (or event) landed on day d adds to that row from ``max(start, d)``.
    Orders and events are first summed per (user, landing day), so a heavy
    user adds one row per landing day.  A running sum over the (few) days
    then gives every day's totals in one job.
    """
    day = F.to_date("landed_at").alias("day")
    user_rows = users.filter(F.col("user_id").isNotNull()).select("user_id", day)
    order_days = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id", day).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.count("amount").alias("amounts"),
    )
    event_days = events.filter(F.col("user_id").isNotNull()).groupBy("user_id", day).agg(
        F.count(F.lit(1)).alias("events")
    )
    firsts = (
        order_days.groupBy("user_id").agg(F.min("day").alias("first_order"))
        .join(event_days.groupBy("user_id").agg(F.min("day").alias("first_event")), "user_id")
    )
    starts = user_rows.join(firsts, "user_id").select(
        "user_id", F.greatest("day", "first_order", "first_event").alias("start")
    )
    zero = F.lit(0).cast("bigint")
    entries = starts.select(F.col("start").alias("day"), F.lit(1).cast("bigint").alias("rows"),
                            zero.alias("orders"), zero.alias("events"), zero.alias("amount"), zero.alias("amounts"))
    order_adds = starts.join(order_days, "user_id").select(
        F.greatest("start", "day").alias("day"), zero.alias("rows"), F.col("orders").cast("bigint"),
        zero.alias("events"), F.coalesce("amount", zero).cast("bigint").alias("amount"),
        F.col("amounts").cast("bigint"))
    event_adds = starts.join(event_days, "user_id").select(
        F.greatest("start", "day").alias("day"), zero.alias("rows"), zero.alias("orders"),
        F.col("events").cast("bigint"), zero.alias("amount"), zero.alias("amounts"))
    per_day = entries.unionByName(order_adds).unionByName(event_adds).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("rows", "orders", "events", "amount", "amounts")]
    )
    days = landings.select(day).distinct()
    # One row per landing day: a running sum over days needs no partitioning.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.join(per_day, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, zero)).over(running).alias(c) for c in ("rows", "orders", "events", "amount", "amounts")]
    )
    has_rows = F.col("rows") > 0
    return totals.select(
        "day",
        F.col("rows").alias("gold_rows"),
        F.when(has_rows, F.col("orders")).alias("sum_order_count"),
        F.when(has_rows, F.col("events")).alias("sum_event_count"),
        F.when(has_rows & (F.col("amounts") > 0), F.col("amount")).alias("sum_total_amount"),
    )
