"""The per-customer gold feature table and its training-side preparation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from retention.functions.columns import AS_OF, as_of_literal, days_between
from retention.operators.cleaning import STRICT_USER_COLUMNS
from retention.operators.stats import EVENT_STAT_COLUMNS, ORDER_STAT_COLUMNS

DAY_COLUMNS = ["days_since_creation", "days_since_last_activity", "days_last_event"]
GOLD_COLUMNS = STRICT_USER_COLUMNS + ORDER_STAT_COLUMNS + EVENT_STAT_COLUMNS + DAY_COLUMNS

# Columns removed before training: identifying text and raw times.
NON_TRAINING_COLUMNS = [
    "address", "email", "firstname", "lastname", "creation_date", "last_activity_date", "last_event",
]


def customer_features(
    users: DataFrame,
    orders_by_user: DataFrame,
    events_by_user: DataFrame,
    as_of: dt.datetime | str | None = AS_OF,
) -> DataFrame:
    """Join strict users to their order and event statistics and add day counts.

    The statistics are aggregated before the joins (one row per user each),
    so no join multiplies orders by events.  Inner joins: a user without
    orders or without events is left out, NULL ids never match.  All three
    inputs grow with the number of users, so no side is forced to broadcast;
    adaptive execution turns a join into a broadcast at run time only when a
    side proves small.
    """
    now = as_of_literal(as_of)
    joined = users.join(orders_by_user, "user_id", "inner").join(events_by_user, "user_id", "inner")
    return joined.select(
        *STRICT_USER_COLUMNS,
        *ORDER_STAT_COLUMNS,
        *EVENT_STAT_COLUMNS,
        days_between(now, "creation_date").alias("days_since_creation"),
        days_between(now, "last_activity_date").alias("days_since_last_activity"),
        days_between(now, "last_event").alias("days_last_event"),
    )


def prepare_training_rows(gold: DataFrame) -> DataFrame:
    """Drop identifying and raw time columns first, then rows with any NULL left."""
    return gold.drop(*NON_TRAINING_COLUMNS).na.drop("any")
