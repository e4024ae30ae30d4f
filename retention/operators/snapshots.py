"""Numbered table states kept as Parquet partitions, with an audit table.

A ``SnapshotTable`` stores every saved state of a table as one
``snapshot_id=<n>`` partition and appends one audit row per state
(``snapshot_id, saved_at, operation, row_count``).  Reading a state is a
partition-pruned scan; restoring a state writes it again as the next state;
nothing is ever overwritten, so a state can be read while the next is saved.
This gives table history on plain Parquet for a single writer; it is not a
transactional table format.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.sources.store import Store

HISTORY_SCHEMA = "snapshot_id bigint, saved_at timestamp, operation string, row_count bigint"


class SnapshotTable:
    def __init__(self, store: Store, name: str):
        self.store = store
        self.spark = store.spark
        self.name = name
        self.history_name = f"{name}_history"

    # -- audit table -------------------------------------------------------
    def history(self) -> DataFrame:
        """One row per saved state: number, time, operation and row count."""
        if not self.store.exists(self.history_name):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.store.read(self.history_name).select(
            "snapshot_id", "saved_at", "operation", "row_count"
        )

    def _last(self) -> tuple[int, dt.datetime | None]:
        row = self.history().agg(F.max("snapshot_id"), F.max("saved_at")).collect()[0]
        return (-1 if row[0] is None else int(row[0])), row[1]

    def latest_version(self) -> int:
        version, _ = self._last()
        if version < 0:
            raise LookupError(f"table {self.name} has no saved state")
        return version

    # -- writing -----------------------------------------------------------
    def save(self, df: DataFrame, operation: str) -> int:
        """Save ``df`` as the next state and append its audit row; returns its number."""
        last, last_saved = self._last()
        version = last + 1
        # A save that stopped before its audit row is redone in place.
        self.store.overwrite_partition(df, self.name, "snapshot_id", version)
        rows = self.as_of_version(version).count()  # a pruned read of the new partition
        saved_at = dt.datetime.now(dt.timezone.utc)
        if last_saved is not None and saved_at <= last_saved.astimezone(dt.timezone.utc):
            saved_at = last_saved.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1)
        audit = self.spark.createDataFrame([(version, saved_at, operation, rows)], HISTORY_SCHEMA)
        self.store.append(audit, self.history_name)
        return version

    # -- reading -----------------------------------------------------------
    def as_of_version(self, version: int) -> DataFrame:
        """The rows of one saved state (partition pruning reads only that state)."""
        return self.store.read(self.name).filter(F.col("snapshot_id") == version).drop("snapshot_id")

    def current(self) -> DataFrame:
        return self.as_of_version(self.latest_version())

    def version_at(self, ts: dt.datetime) -> int:
        """The state with the largest ``saved_at`` not after ``ts``."""
        row = self.history().filter(F.col("saved_at") <= F.lit(ts)).agg(F.max("snapshot_id")).collect()[0]
        if row[0] is None:
            raise LookupError(f"table {self.name} has no state saved at or before {ts}")
        return int(row[0])

    def as_of_time(self, ts: dt.datetime) -> DataFrame:
        return self.as_of_version(self.version_at(ts))

    def restore(self, version: int) -> int:
        """Make an earlier state current again, recorded as a new state."""
        return self.save(self.as_of_version(version), "RESTORE")

    def clone(self, version: int, target: Store, name: str) -> DataFrame:
        """Copy one state into an independent table of ``target``."""
        return target.replace(self.as_of_version(version), name)

    def rewrite_all(self, keep) -> int:
        """Rewrite every saved state through ``keep`` (a DataFrame -> DataFrame function).

        Used for erasure: no earlier state may keep rows that were erased.  The
        kept rows are staged in a separate table first (a table cannot be
        overwritten while it is read), then written back over all states.
        Returns the number of rows removed across the states.
        """
        before = self.store.read(self.name).count()
        staged = f"{self.name}_staged"
        self.store.replace(keep(self.store.read(self.name)), staged, partition_by=["snapshot_id"])
        after = self.store.replace(self.store.read(staged), self.name, partition_by=["snapshot_id"]).count()
        return before - after
