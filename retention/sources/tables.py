"""Access to the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
The churn workload uses five of them:

* ``shoppers``        -- bronze users, as read from the users JSON feed
* ``purchases``       -- bronze orders, as read from the orders JSON feed
* ``app_actions``     -- bronze app events, as read from the events CSV feed
* ``feed_lines``      -- raw lines of files that landed after the last load
* ``shopper_updates`` -- captured profile changes (upserts and deletes)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Which bronze table holds which landing feed.
FEED_TABLES = {"users": "shoppers", "orders": "purchases", "events": "app_actions"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The bronze table of a feed (``users``, ``orders`` or ``events``)."""
    return read_table(spark, folder, FEED_TABLES[feed])
