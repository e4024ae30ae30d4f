"""Writing feeds back out as landing folders.

JSON lines omit NULL fields; CSV gets a header and RFC 4180 quoting (a quote
inside a field is doubled, fields with commas, quotes or newlines are quoted),
so text with newlines, commas and any Unicode survives a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_json(df: DataFrame, path: str, files: int) -> None:
    """Overwrite ``path`` with JSON lines in ``files`` files (NULL fields omitted)."""
    df.repartition(files).write.mode("overwrite").option("ignoreNullFields", True).json(path)


def write_csv(df: DataFrame, path: str, files: int) -> None:
    """Overwrite ``path`` with headed CSV in ``files`` files."""
    df.repartition(files).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv``: an empty unquoted field is NULL and a
    quoted empty field is the empty string (the NUL null marker keeps the two apart)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue="\u0000").csv(path)


def count_files(spark: SparkSession, path: str, suffix: str) -> int:
    """Data files written below ``path`` (a distributed listing)."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return listing.filter(F.col("path").endswith(suffix)).count()
