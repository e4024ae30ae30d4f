"""Hard negatives: rows of other labels that score almost as high with an anchor as its true matches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.storage import stored
from retention.session import run_folder

#: Candidates in a block, and anchors that are sent to the executors at once.
BLOCK_ROWS, ANCHORS_AT_ONCE = 512, 16_384
#: Anchors compared with a block at once, and rows held back before the best of them are picked.
TILE, HELD = 2048, 100_000
#: Bits per dimension of a place on the curve.
CURVE_BITS = 4


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places of cells (rows of whole numbers below 2**bits) on a Hilbert curve, as rows of 0 and 1, highest first.

    Skilling's method: undo the turns of the curve from the coarsest bit on, then the Gray code.
    """
    x = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint32((1 << bit) - 1)
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & lower).astype(np.uint32)
            x[0] ^= np.where(turned, lower, swap).astype(np.uint32)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= (x[-1] >> bit & 1) * np.uint32((1 << bit) - 1)
    x ^= flip
    return np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(-1, x.shape[1]).T.astype(np.uint8)


def _write_blocks(rows: DataFrame, largest: int, kind: type) -> DataFrame:
    """Candidates in blocks along a Hilbert curve, with the least and greatest value of each dimension (low, high)."""

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        cells = (np.stack(vectors.to_list()).astype(np.float64) + largest) * (1 << CURVE_BITS) // (2 * largest + 1)
        return pd.Series([x.tobytes() for x in np.packbits(curve_places(cells), axis=1)], dtype=object)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                some = batch.iloc[at : at + BLOCK_ROWS]
                vectors = np.stack(some["vector"].to_list()).astype(kind)
                parts = [some["id"].to_numpy(np.int64), some["label"].to_numpy(np.int64), vectors, vectors.min(0), vectors.max(0)]
                yield pd.DataFrame([[segment, *[x.tobytes() for x in parts]]], columns=names)

    names = ["segment", "ids", "labels", "vectors", "low", "high"]
    curve = rows.withColumn("place", place("vector")).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    blocks = curve.select("id", "label", "vector").mapInPandas(
        pack, "segment int, " + ", ".join(f"{x} binary" for x in names[1:])
    )
    path = run_folder(rows.sparkSession, "vector-blocks")
    blocks.write.partitionBy("segment").parquet(path)
    return rows.sparkSession.read.schema(blocks.schema).parquet(path)


class _Windows:
    """Score windows of anchors (`low`, `high`: a row per anchor), each with the best `keep` rows found so far."""

    def __init__(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int) -> None:
        self.up, self.down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        self.need, self.high, self.keep = low.copy(), high, keep
        self.best = [np.empty(0, np.int64)] * 3
        self.held: list[list[np.ndarray]] = []

    def reachable(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Anchors with a window that a block with these least and greatest values may still serve."""
        most, least = self.up @ high + self.down @ low, self.up @ low + self.down @ high
        return np.flatnonzero(((most[:, None] >= self.need) & (least[:, None] <= self.high) & (self.need <= self.high)).any(1))

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.held.append([windows, scores.astype(np.int64), ids])
        if sum(len(x[0]) for x in self.held) > HELD:
            self.pick()

    def pick(self) -> list[np.ndarray]:
        """Keep the best rows of each window: highest score, then smallest id."""
        windows, scores, ids = (np.concatenate(x) for x in zip(self.best, *self.held))
        order = np.lexsort((ids, -scores, windows))
        rank = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        last, order = order[rank == self.keep - 1], order[rank < self.keep]
        self.best, self.held = [x[order] for x in (windows, scores, ids)], []
        need = self.need.reshape(-1)
        need[windows[last]] = np.maximum(need[windows[last]], scores[last])
        return self.best


def _best_in_windows(blocks: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same: bool, keep: int, kind: type) -> DataFrame:
    """The `keep` best rows of every window, of the anchor's label or of others: (window, id, score, rank)."""
    spark = blocks.sparkSession
    matrix = np.stack(anchors["vector"].to_list()).astype(kind)
    shared = spark.sparkContext.broadcast(
        (anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64), matrix, low.astype(kind), high.astype(kind))
    )

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        *_, matrix, low, high = shared.value
        windows = _Windows(matrix, low, high, keep)
        for batch in batches:
            found = [len(windows.reachable(np.frombuffer(a, kind), np.frombuffer(b, kind))) > 0 for a, b in zip(batch["low"], batch["high"])]
            yield batch.loc[found, ["segment"]].drop_duplicates()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, labels, matrix, low, high = shared.value
        windows = _Windows(matrix, low, high, keep)
        width = low.shape[1]
        for batch in batches:
            for block in batch.itertuples(index=False):
                near = windows.reachable(np.frombuffer(block.low, kind), np.frombuffer(block.high, kind))
                ids, others = np.frombuffer(block.ids, np.int64), np.frombuffer(block.labels, np.int64)
                vectors = np.frombuffer(block.vectors, kind).reshape(len(ids), -1)
                for at in range(0, len(near), TILE):
                    some = near[at : at + TILE]
                    scores = matrix[some] @ vectors.T
                    fits = (labels[some, None] == others) == same
                    fits &= names[some, None] != ids
                    for k in range(width):
                        hit = fits & (scores >= windows.need[some, k, None]) & (scores <= high[some, k, None])
                        row, column = np.nonzero(hit)
                        if len(row):
                            windows.add(some[row] * width + k, scores[row, column], ids[column])
        yield pd.DataFrame(dict(zip(("window", "score", "id"), windows.pick())))

    wanted = [r[0] for r in blocks.select("segment", "low", "high").mapInPandas(reached, "segment int").distinct().collect()]
    found = blocks.filter(F.col("segment").isin(wanted)).mapInPandas(search, "window long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows for which `anchors` holds: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of vectors of whole numbers, floor(scale * component).  The positives of an anchor are
    the best `positives` other rows of its label.  The negatives of each are the best `negatives` rows of other labels that
    score between `share` percent of the positive, from rank 1 on.  Equal scores go by id.

    Candidates are written in blocks along a Hilbert curve.  Bounds on the scores within a block, from the least and
    greatest values of its dimensions, tell which blocks an anchor has to read.  All other pairs are compared, so nothing
    is missed.  Anchors are taken ANCHORS_AT_ONCE at a time, about, which bounds what the driver holds and sends.

    Rows with a null id or label, or with a null vector or component, or one that is not finite, take no part.  Shorter vectors
    count as zero beyond their end.  Ids and labels are whole numbers; rows that share an anchor's id are neither positives
    nor negatives of it, and each row of a repeated id counts.  An empty table gives no rows, and other columns are not
    read.  Scores of 2**53 and more raise ValueError.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    sizes = rows.agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.count_if("anchor")
    ).first()
    length, largest, count = sizes[0] or 0, sizes[1] or 0, sizes[2]
    if length * largest**2 >= 2**53:
        raise ValueError("the components are too large for exact scores")
    kind = np.float32 if length * largest**2 < 2**24 else np.float64
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(length, 1)) - F.size("vector")))
    rows = rows.withColumn("vector", filled.cast("array<float>" if kind is np.float32 else "array<double>"))
    blocks = _write_blocks(rows.drop("anchor"), largest, kind)
    results = []
    parts = -(-count // ANCHORS_AT_ONCE)
    for part in range(parts):
        some = rows.filter(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).drop("anchor").toPandas()
        if some.empty:
            continue
        ends = np.full((len(some), 1), np.inf)
        matches = _best_in_windows(blocks, some, -ends, ends, True, positives, kind).toPandas()
        low, high = np.full((len(some), positives), np.inf), np.full((len(some), positives), -np.inf)
        anchor, place, score = (matches[x].to_numpy(np.int64) for x in ("window", "rank", "score"))
        low[anchor, place - 1], high[anchor, place - 1] = -(-share[0] * score // 100), share[1] * score // 100
        names = pd.DataFrame({
            "window": anchor * positives + place - 1, "anchor_id": some["id"].to_numpy()[anchor],
            "positive_id": matches["id"], "positive_score": score,
        })
        found = _best_in_windows(blocks, some, low, high, False, negatives, kind)
        named = found.join(spark.createDataFrame(names, "window long, anchor_id long, positive_id long, positive_score long"), "window")
        results.append(stored(named, "hard-negatives"))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    tables = [
        x.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        for x in results
    ]
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], columns)
