"""Inferring feed schemas from landed lines and evolving bronze schemas.

Inference is one distributed aggregation: every top-level field of every
JSON object line is classified by its VARIANT kind and the kinds are counted
per (feed, field).  A field is ``double`` when all its non-null values are
numbers, ``boolean`` when all are true/false, and ``string`` otherwise (mixed
kinds, objects, or only nulls).  CSV feeds contribute their header names as
``string``.  Evolution adds inferred columns a bronze table lacks and never
changes an existing type: values that disagree are rescued at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retention.sources.landing import csv_fields, is_blank, json_object
from retention.sources.store import Store

SCHEMA_ROWS = "feed string, column_name string, data_type string"


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """(feed, column_name, data_type) of the JSON feeds in ``lines`` (needs a ``feed`` column)."""
    entries = (
        lines.filter(~is_blank(F.col("line")))
        .select("feed", F.explode(json_object(F.col("line"))).alias("column_name", "v"))
        .select("feed", "column_name", F.expr("schema_of_variant(v)").alias("k"))
    )
    number = F.col("k").isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.col("k").startswith("DECIMAL")
    kinds = entries.groupBy("feed", "column_name").agg(
        F.count_if(number).alias("numbers"),
        F.count_if(F.col("k") == "BOOLEAN").alias("booleans"),
        F.count_if(~number & ~F.col("k").isin("BOOLEAN", "VOID")).alias("others"),
    )
    data_type = (
        F.when((F.col("others") == 0) & (F.col("booleans") == 0) & (F.col("numbers") > 0), "double")
        .when((F.col("others") == 0) & (F.col("numbers") == 0) & (F.col("booleans") > 0), "boolean")
        .otherwise("string")
    )
    return kinds.select("feed", "column_name", data_type.alias("data_type"))


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """(feed, column_name, 'string') for every header name of the CSV feeds in ``lines``."""
    return (
        lines.filter(F.col("line_no") == 1)
        .select("feed", F.explode(csv_fields(F.col("line"))).alias("column_name"))
        .distinct()
        .select("feed", "column_name", F.lit("string").alias("data_type"))
    )


def schema_rows(spark: SparkSession, feed: str, schema: StructType) -> DataFrame:
    """A bronze schema as (feed, column_name, data_type) rows."""
    rows = [(feed, f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def evolve(known: DataFrame, inferred: DataFrame) -> DataFrame:
    """Known columns keep their type; inferred columns the feed lacks are added.

    Both inputs are (feed, column_name, data_type); the result adds ``is_new``.
    """
    added = inferred.join(known.select("feed", "column_name"), ["feed", "column_name"], "left_anti")
    return known.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))


def to_struct(rows: list) -> StructType:
    """A StructType from (column_name, data_type) pairs, in the given order."""
    return StructType.fromDDL(", ".join(f"`{name}` {dtype}" for name, dtype in rows))


SCHEMA_VERSIONS = "bronze_schema_versions"


def added_columns(store: Store, table: str) -> StructType:
    """Columns that a bronze table has gained so far, oldest first, as recorded in the store."""
    if not store.exists(SCHEMA_VERSIONS):
        return StructType()
    rows = store.read(SCHEMA_VERSIONS).filter(F.col("table_name") == table)
    found = rows.orderBy("version", "column_name").select("column_name", "data_type").collect()
    return to_struct(found) if found else StructType()


def add_columns(store: Store, table: str, known: StructType, inferred: DataFrame) -> StructType:
    """Record the ``inferred`` columns (column_name, data_type) that ``known`` lacks as the table's next version.

    Gives all columns gained so far.  Without a new one nothing is written, so a repeated load keeps the version.
    """
    new = sorted(tuple(r) for r in inferred.select("column_name", "data_type").collect() if r[0] not in known.names)
    if new:
        version = 1
        if store.exists(SCHEMA_VERSIONS):
            last = store.read(SCHEMA_VERSIONS).filter(F.col("table_name") == table).agg(F.max("version")).first()[0]
            version += last or 0
        rows = [(table, version, name, data_type) for name, data_type in new]
        store.append(
            store.spark.createDataFrame(rows, "table_name string, version int, column_name string, data_type string"),
            SCHEMA_VERSIONS,
        )
    return added_columns(store, table)
