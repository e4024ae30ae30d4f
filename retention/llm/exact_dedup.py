"""Exact duplicates: documents whose texts differ in white space at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import stored


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are the same bytes once each run of ASCII white space is one space.  Documents
    group by a 128-bit hash of that text; inside each hash the bytes themselves are compared, so texts that
    only share a hash stay apart.  Copies are counted in the tasks that read them, so a group of any size
    reaches the shuffle as one row per task; only ids and hashes are joined back.

    Of each group the document with the smallest id stays.  A null text equals an empty one.  Rows that share
    the smallest id all stay; a row without an id stays only if its whole group has none.  An empty table
    gives no rows, and other columns are not read.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", content_hash("text"))
    size = F.count(F.lit(1)).alias("group_size")
    groups = stored(
        texts.groupBy("hash", "text").agg(F.min("id").alias("keep_id"), size).drop("text"), "text-groups"
    )
    shared = groups.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")

    rows = texts.withColumn("text_sha256", F.sha2("text", 256))
    if shared.isEmpty():
        found = rows.drop("text").join(groups, "hash")
    else:
        apart = rows.join(shared, "hash", "left_semi")
        by_bytes = apart.groupBy("hash", "text").agg(F.min("id").alias("keep_id"), size)
        found = (
            rows.drop("text").join(groups.join(shared, "hash", "left_anti"), "hash")
            .unionByName(apart.join(by_bytes, ["hash", "text"]).drop("text"))
        )
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
