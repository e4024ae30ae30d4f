"""Per-user order and app-event statistics.

Both are grouped aggregations with map-side partial aggregation, so a user
with a huge share of the rows (a load-test account) is reduced inside each
map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import parse_raw_date

ORDER_STAT_COLUMNS = ["order_count", "total_amount", "total_item", "last_transaction"]
EVENT_STAT_COLUMNS = ["platform", "event_count", "session_count", "last_event"]

#: Log2 of the buckets of a session sketch.
SKETCH_BITS = 14


def order_stats(orders: DataFrame) -> DataFrame:
    """Per ``user_id`` of strict orders: order count, summed amount and items, latest order."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.sum("item_count").cast("bigint").alias("total_item"),
        F.max("creation_date").alias("last_transaction"),
    )


def event_stats(events: DataFrame, approx_sessions: bool = False) -> DataFrame:
    """Per ``user_id`` of bronze events (NULL is a group of its own).

    * ``platform``: platform of the first event by (parsed date, event_id,
      platform), NULLs first in each; it may itself be NULL.
    * ``event_count``: rows; ``last_event``: latest parsed date.
    * ``session_count``: distinct non-NULL ``session_id``.

    The exact distinct count is computed in two levels: first per
    (user, session), shuffled on both columns so one user's sessions spread
    over many tasks, then per user, where partial aggregation leaves one row
    per user and map task.  With ``approx_sessions`` the count is a
    HyperLogLog sketch, a single mergeable aggregate that keeps small counts
    exactly and errs by about 1% on large ones.
    """
    parsed = events.select(
        "user_id",
        "session_id",
        F.struct(
            parse_raw_date("date").alias("ts"),
            F.col("event_id"),
            F.col("platform"),
        ).alias("first_key"),
    )
    if approx_sessions:
        return parsed.groupBy("user_id").agg(
            F.min("first_key").getField("platform").alias("platform"),
            F.count(F.lit(1)).alias("event_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("session_id", SKETCH_BITS)).alias("approx_session_count"),
            F.max(F.col("first_key").getField("ts")).alias("last_event"),
        )
    per_session = parsed.groupBy("user_id", "session_id").agg(
        F.min("first_key").alias("first_key"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("first_key").getField("ts")).alias("last_ts"),
    )
    return per_session.groupBy("user_id").agg(
        F.min("first_key").getField("platform").alias("platform"),
        F.sum("n").alias("event_count"),
        F.count("session_id").alias("session_count"),
        F.max("last_ts").alias("last_event"),
    )
