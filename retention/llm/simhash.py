"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.components import components
from retention.llm.storage import stored

BITS = 64
#: Buckets with more fingerprints than this are split further before their pairs are compared.
BUCKET = 2000


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text: the majority of each bit over the XXH64 values of its word shingles."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    count = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 65_536):
        part = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within the radius are equal under at least one.

    Bit i gets a non-zero vector of radius + 1 binary digits, and each non-zero vector v of that size gives a
    mask of the bits whose vectors have an odd overlap with v.  The vectors of `radius` differing bits cannot
    span the whole space, so some v is orthogonal to them all, and its mask leaves out every one of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _finer(mask: int, radius: int) -> list[int]:
    """Masks with more bits that still cover: of radius + 1 blocks of the free bits, one has no difference."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    blocks = [free[k :: radius + 1] for k in range(radius + 1)]
    return sorted({mask | sum(1 << i for i in block) for block in blocks})


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _forest(prints: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket which chains of pairs within the radius connect."""
    links, left = [], np.arange(len(prints))
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            links += [(int(ids[at]), int(ids[x])) for x in left[near]]
            todo += left[near].tolist()
            left = left[~near]
    return links


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of fingerprints at most `radius` bits apart, enough to connect them."""
    spark = prints.sparkSession

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(bucket: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"a": a, "b": b} for a, b in _forest(
                    np.array([x["print"] for x in rows], "<i8").view("<u8"), np.array([x["id"] for x in rows]), radius)]
                for rows in bucket
            ]
        )

    masks, found = covering_masks(radius), []
    rows = prints.withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))))
    while True:
        rows = rows.withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        large = stored(sizes.filter(F.col("n") > BUCKET), "large-buckets")
        some_large = not large.isEmpty()
        small = rows.join(large, ["mask", "key"], "left_anti") if some_large else rows
        buckets = small.groupBy("mask", "key").agg(F.collect_list(F.struct("print", "id")).alias("bucket"))
        found.append(
            buckets.filter(F.size("bucket") > 1).select(F.explode(forest("bucket")).alias("link")).select("link.*")
        )
        if not some_large:
            break
        split = [(_signed(m), _signed(x)) for m in masks for x in _finer(m, radius)]
        masks = sorted({x for m in masks for x in _finer(m, radius)})
        finer = F.broadcast(spark.createDataFrame(split, "mask long, finer long"))
        rows = (
            rows.join(large, ["mask", "key"], "left_semi").join(finer, "mask")
            .select("print", "id", F.col("finer").alias("mask")).distinct()
        )
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def simhash_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of near duplicates: (id, fingerprint, component_id), one row per input row.

    Words are runs without ASCII white space, with A-Z as a-z; a text of fewer words than a shingle is one
    shingle.  Fingerprints link when they differ in at most `radius` bits, and `component_id` is the smallest
    id that links reach.  The covering masks miss no such pair.

    Documents with one fingerprint are one node, so thousands of copies cost one row.  A bucket with too many
    fingerprints for one task is split by further bits, in a way that keeps every close pair together.

    Null and empty texts have fingerprint zero, which links like any other.  Ids are integers; rows without
    one get their fingerprint's group, or null if that has no id.  Repeated rows each give a row, an empty
    table gives none, and other columns are not read.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), prints_of(text).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = components(_links(prints.filter("id is not null"), radius))
    named = prints.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
