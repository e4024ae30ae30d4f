"""Named Parquet tables below one folder.

A ``Store`` is the persistence layer of a pipeline run: bronze, silver and gold
tables, table properties and audit rows all live below its root, which sits in
the shared folder of the cluster.  Tables are plain Parquet datasets, so any
Spark reader can use them and filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Store:
    """Parquet tables addressed by name below ``root``."""

    PROPERTIES = "table_properties"

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` marks a store whose root this process has just chosen, so
        every table in it was written through this object."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = fresh
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        if name in self._written or self.fresh:
            return name in self._written
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False  # no folder, or one that no write has finished in
            raise
        self._written.add(name)
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Create or replace a table from a query and return it as stored.

        The caller must not read the table it replaces in the same query:
        overwriting a Parquet folder that the query is reading loses the data.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)

    def overwrite_partition(self, df: DataFrame, name: str, column: str, value) -> None:
        """Write ``df`` as the partition ``column=value`` of a table, replacing it.

        Writing a partition folder directly is idempotent: a retried write of
        the same partition replaces a half-written one.
        """
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")
        self._written.add(name)

    def overwrite_partitions(self, df: DataFrame, name: str, column: str) -> None:
        """Replace exactly the partitions of ``column`` present in ``df`` (retry-safe)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(name)))
        self._written.add(name)

    def set_properties(self, name: str, properties: dict[str, str]) -> None:
        """Record key/value properties (description, key columns...) of a table."""
        rows = [(name, k, str(v)) for k, v in properties.items()]
        df = self.spark.createDataFrame(rows, "table_name string, key string, value string")
        self.append(df.withColumn("set_at", F.current_timestamp()), self.PROPERTIES)

    def properties(self, name: str) -> dict[str, str]:
        """The latest value of each property of a table."""
        if not self.exists(self.PROPERTIES):
            return {}
        rows = (
            self.read(self.PROPERTIES)
            .filter(F.col("table_name") == name)
            .groupBy("key")
            .agg(F.max_by("value", "set_at").alias("value"))
            .collect()
        )
        return {r["key"]: r["value"] for r in rows}
