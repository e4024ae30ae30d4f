"""Shared building blocks of the jobs: inputs, silver layers and the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.functions.columns import AS_OF
from retention.operators.cleaning import clean_orders, clean_users
from retention.operators.features import customer_features
from retention.operators.stats import event_stats, order_stats
from retention.session import prepare, run_folder
from retention.sources.store import Store
from retention.sources.tables import read_table


def start(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (UTC, adaptive execution)."""
    return prepare(spark)


def new_store(spark: SparkSession, job: str) -> Store:
    """A fresh table store for one run of ``job``."""
    return Store(spark, run_folder(spark, job), fresh=True)


def strict_users(spark: SparkSession, folder: str) -> DataFrame:
    return clean_users(read_table(spark, folder, "shoppers"), strict=True)


def strict_orders(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(read_table(spark, folder, "purchases"), strict=True)


def gold_from(users_bronze: DataFrame, orders_bronze: DataFrame, events_bronze: DataFrame,
              as_of=AS_OF) -> DataFrame:
    """Gold from three bronze DataFrames: strict silver, statistics, joins."""
    return customer_features(
        clean_users(users_bronze, strict=True),
        order_stats(clean_orders(orders_bronze, strict=True)),
        event_stats(events_bronze),
        as_of,
    )


def gold(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The gold feature table over the given bronze tables (not persisted)."""
    return gold_from(
        read_table(spark, folder, "shoppers"),
        read_table(spark, folder, "purchases"),
        read_table(spark, folder, "app_actions"),
        as_of,
    )
