"""Intermediate tables in the cluster's shared folder, and texts made small for a shuffle."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.session import run_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that lost executors cost no recomputation.

    The table lies in a new folder below the one that `spark.checkpoint.dir` names; results that are read
    later may still need it, so it stays until that folder is cleaned.
    """
    path = run_folder(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def deflated(text: Column) -> Column:
    """A text column without nulls as compressed bytes, which take about two thirds of its room in a shuffle."""

    @F.pandas_udf("binary")
    def deflate(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: zlib.compress(x.encode(), 1))

    return deflate(text)


def inflated(packed: Column) -> Column:
    """The texts of a column made by `deflated`."""

    @F.pandas_udf("string")
    def texts_of(packed: pd.Series) -> pd.Series:
        return packed.map(inflate)

    return texts_of(packed)


def inflate(packed: bytes) -> str:
    """The text of bytes made by `deflated`."""
    return zlib.decompress(packed).decode()
