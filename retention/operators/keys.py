"""Key checks and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.operators.ordered import in_ranges
from retention.sources.store import Store

KEY_REPORT_SCHEMA = "check string, key_value string, rows bigint"


def duplicate_keys(df: DataFrame, key: str, check: str) -> DataFrame:
    """One row per key value held by more than one row (NULL keys ignored)."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(check).alias("check"), F.col(key).alias("key_value"), "rows")
    )


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                check: str) -> DataFrame:
    """Child key values that match no parent key, with the number of child rows.

    Child rows are counted per key before the anti join, so a key with very
    many child rows reaches the join as a single row.
    """
    per_key = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return per_key.join(parents, child_key, "left_anti").select(
        F.lit(check).alias("check"), F.col(child_key).alias("key_value"), "rows"
    )


def assign_identity(df: DataFrame, order: list, start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Number rows densely (``start``, ``start``+1, ...) in a total ``order``.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned on the order, numbered inside each range,
    and shifted by the row counts of the earlier ranges.  Only one count per
    range reaches the broadcast offsets table, whose size is the number of
    ranges.  ``order`` must be a total order (it ends in a unique key).
    """
    ranged = in_ranges(df, order, partitions)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_range")
    return numbered.select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_place") + F.lit(start - 1)).cast("bigint").alias("_id"),
    )


class LastingIds:
    """Integer ids that last: every load numbers only keys that have no number yet.

    The map lies in the store as one partition per load.  A load counts once its row stands in the log, together with the
    highest number given so far.  A load that stopped before that is redone with the same numbers, and since the highest
    number never falls, the number of a removed key is never given again.
    """

    def __init__(self, store: Store, name: str, key: str):
        self.store, self.name, self.key = store, name, key
        self.log_name = f"{name}_loads"

    def _log(self) -> list:
        return self.store.read(self.log_name).collect() if self.store.exists(self.log_name) else []

    def read(self) -> DataFrame:
        """All numbered keys: (key, number, first_load)."""
        type_of_key = f"`{self.key}` string, number bigint, first_load int"
        loads = [r["load"] for r in self._log() if r["added"]]
        if not loads:
            return self.store.spark.createDataFrame([], type_of_key)
        rows = self.store.spark.read.schema(type_of_key).parquet(self.store.path(self.name))
        return rows.filter(F.col("first_load").isin(loads))

    def add(self, keys: DataFrame, order: list, load: int) -> None:
        """Number the keys of a load (one row each) that have none, in ``order``, on from the highest number."""
        log = self._log()
        if load in {r["load"] for r in log}:
            return
        highest = max((r["highest"] for r in log), default=0)
        new = keys.join(self.read().select(self.key), self.key, "left_anti")
        numbered = assign_identity(new, order, start=highest + 1).select(self.key, F.col("_id").alias("number"))
        self.store.overwrite_partition(numbered, self.name, "first_load", load)
        added = self.store.spark.read.parquet(f"{self.store.path(self.name)}/first_load={load}").count()
        row = [(load, added, highest + added)]
        self.store.append(self.store.spark.createDataFrame(row, "load int, added bigint, highest bigint"), self.log_name)
