"""File layout jobs: compaction into well-sized files and z-order clustering.

Both rewrite a table to a new location and never touch the source.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below ``path`` (a distributed listing; contents unread)."""
    return int(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        .agg(F.sum("length")).collect()[0][0] or 0
    )


def compact(df: DataFrame, source_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> tuple[DataFrame, int]:
    """Plan a rewrite of ``df`` into files of about ``target_bytes``.

    Rows per file come from the source's bytes per row; rows are spread
    evenly over ``ceil(rows / rows_per_file)`` partitions, each written as one
    file of at most ``rows_per_file`` rows.  Returns the repartitioned frame
    and the row cap to pass as ``maxRecordsPerFile``.
    """
    rows = df.count()
    if rows == 0:
        return df.coalesce(1), 0
    per_row = max(source_bytes / rows, 1.0)
    rows_per_file = max(1, int(target_bytes // per_row))
    files = max(1, math.ceil(rows / rows_per_file))
    return df.repartition(files), rows_per_file


def write_compacted(df: DataFrame, path: str, source_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> None:
    planned, cap = compact(df, source_bytes, target_bytes)
    writer = planned.write.mode("overwrite")
    if cap:
        writer = writer.option("maxRecordsPerFile", cap)
    writer.parquet(path)


def range_buckets(df: DataFrame, cols: list[str], bits: int, sample_rows: int = 20_000,
                  seed: int = 42) -> dict[str, list]:
    """Boundaries splitting each column into 2^bits ranges, from one bounded sample.

    The sample holds about ``sample_rows`` rows whatever the table size; only
    the sampled values of the clustering columns reach the driver.
    """
    total = df.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = df.select(*cols).sample(fraction=fraction, seed=seed).collect()
    k = 1 << bits
    out = {}
    for i, c in enumerate(cols):
        values = sorted(r[i] for r in sample if r[i] is not None)
        out[c] = sorted({values[min(len(values) - 1, (j * len(values)) // k)] for j in range(1, k)}) if values else []
    return out


def bucket_of(col: str, boundaries: list) -> Column:
    """Index of the range holding the value (NULL goes to range 0)."""
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*[F.lit(b) for b in boundaries])
    return F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col(col))), F.lit(0))


def z_value(buckets: list[Column], bits: int) -> Column:
    """Interleave the bits of several bucket indexes (most significant first)."""
    terms = []
    n = len(buckets)
    for b in range(bits):
        for i, bucket in enumerate(buckets):
            bit = F.shiftright(bucket, b).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit.cast("long"), b * n + (n - 1 - i)))
    return reduce(lambda a, c: a.bitwiseOR(c), terms)


def zorder(df: DataFrame, cols: list[str], files: int, bits: int = 8) -> DataFrame:
    """Cluster rows on several columns so each output file covers a narrow range of each.

    Each column is cut into 2^bits ranges (text columns too: boundaries come
    from a bounded sample, keeping the order that min/max skipping needs),
    the range indexes are bit-interleaved into a z-value, and rows are
    range-partitioned and sorted on it.
    """
    bounds = range_buckets(df, cols, bits)
    buckets = [bucket_of(c, bounds[c]) for c in cols]
    clustered = df.withColumn("_z", z_value(buckets, bits))
    return clustered.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")
