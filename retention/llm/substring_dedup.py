"""Removal of word sequences that stood earlier in the corpus, found with FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import deflated, inflate, stored

#: Words of the short sequences by which windows are told apart quickly.
GRAM = 8
#: Bits of the filter that holds the hashes of repeated sequences (16 MB, whatever the corpus).
FILTER_BITS = 1 << 27
#: Words that one FM-index holds, about.
SHARD_WORDS = 400_000
#: A short sequence with more surroundings than this is split by whole windows.
HOT = 50_000


class FmIndex:
    """Backward search over a text of integers, by a wavelet matrix of its Burrows-Wheeler transform.

    Suffixes are sorted by at least `depth` symbols, so patterns up to that length are found exactly.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        ranks, span = text.astype(np.int64), 1
        while True:
            order = np.argsort(ranks, kind="stable")
            if span >= depth:
                break
            after = np.zeros_like(ranks)
            after[:-span] = ranks[span:] + 1
            pairs = ranks * (int(ranks.max()) + 2) + after
            order = np.argsort(pairs)
            ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
            span *= 2
        self.order = order
        self.before = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        column = text[order - 1]
        for bit in reversed(range(max(int(text.max()).bit_length(), 1))):
            ones = (column >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, int(len(ones) - ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before a place."""
        low = np.zeros_like(at)
        for bit, packed, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            both = np.stack([low, at])
            block = both >> 6
            mask = (np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & mask)
            low, at = np.where(one, zeros + ones, both - ones)
        return at - low

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of each pattern with one more symbol in front."""
        found = self._rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        begin = self.before[symbols]
        return begin + found[: len(low)], begin + found[len(low) :]

    def ranges(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of the `length` symbols before each end of the indexed text.

        A pattern that is down to one suffix stands only where it was taken from, so its search stops there.
        """
        last = text[ends - 1]
        low, high = self.before[last], self.before[last + 1]
        live = np.flatnonzero(high - low > 1)
        for back in range(2, length + 1):
            low[live], high[live] = self.extend(low[live], high[live], text[ends[live] - back])
            live = live[high[live] - low[live] > 1]
        return low, high


def _anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their least short sequence: its hash, the first window, the number of windows.

    Equal windows have the same least sequence, whatever surrounds them.
    """
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = (grams ^ hashes[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    low_bits = np.uint64((1 << 20) - 1)
    least = (grams & ~low_bits) | (np.arange(len(grams), dtype=np.uint64) & low_bits)
    width, span = window - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: n], least[width - span :][:n])
    first = np.flatnonzero(np.diff(least[:n], prepend=~least[:1]))
    return (least[first] >> np.uint64(20)).astype(np.int64), first, np.diff(np.append(first, n))


def _words(text: str) -> list[bytes]:
    return text.encode().split()


def _repeated_filter(anchors: DataFrame) -> np.ndarray:
    """A bit for the hash of every short sequence that stands at two places or more."""
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    place = F.pmod(F.col("anchor"), F.lit(FILTER_BITS))
    filled = repeated.groupBy(F.shiftright(place, 6).alias("slot")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(anchor, {FILTER_BITS}) & 63 as int)))").alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    slots = filled.toArrow()
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bits


def _first_places(window: int):
    """For the segments of one shard: which windows stand in another segment at an earlier place."""

    def search(segments: pd.DataFrame) -> pd.DataFrame:
        segments = segments.sort_values(["doc", "row", "start"], ignore_index=True)
        words = [_words(x) for x in segments["segment"]]
        sizes = np.array([len(x) for x in words])
        starts = np.cumsum(sizes + 1) - sizes
        symbols: dict[bytes, int] = {}
        text = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
        for at, part in zip(starts, words, strict=True):
            text[at : at + len(part)] = [symbols.setdefault(x, len(symbols) + 1) for x in part]
        index = FmIndex(text, window)
        counts = sizes - window + 1
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        # Segments are sorted by place, but they overlap; the place of a window orders all of them.
        docs, rows, places = (segments[x].to_numpy() for x in ("doc", "row", "start"))
        order = np.lexsort((places[owner] + inner, rows[owner], docs[owner]))
        turn = np.full(len(text), len(order), np.int64)
        turn[(starts[owner] + inner)[order]] = np.arange(len(order))
        tops = np.minimum.reduceat(turn[index.order], np.arange(0, len(text), 64))
        earlier = np.zeros(len(owner), bool)
        for at in range(0, len(owner), 200_000):
            part = slice(at, at + 200_000)
            begin = starts[owner[part]] + inner[part]
            low, high = index.ranges(text, begin + window, window)
            many = np.flatnonzero(high - low > 1)
            earlier[at + many] = _least(turn[index.order], tops, low[many], high[many]) < turn[begin[many]]
        same = np.split(earlier, np.cumsum(counts)[:-1])
        return pd.DataFrame({
            "segment_hash": segments["segment_hash"], "anchor": segments["anchor"], "first_row": segments["row"],
            "first_start": segments["start"], "earlier": [np.flatnonzero(x).astype("int32") for x in same],
        })

    return search


def _least(values: np.ndarray, tops: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value of each range [low, high)."""
    edges = np.stack([low, high], axis=1).ravel()
    padded = np.append(values, values.max() + 1)
    return np.minimum.reduceat(padded, edges)[::2] if len(edges) else edges


def drop_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the words of windows that stood earlier: (id, text, n_words, n_removed).

    A window is `window` consecutive words of one document; earlier means a smaller id, or a place before it in
    the same document.  All windows are judged on the input.  The words that stay are joined by single spaces.

    Each window belongs to the least hash among its short sequences, so equal windows meet.  Only segments whose
    hash stands at two places or more go on; equal segments become one row where they are read, and each shard
    of hashes gets one FM-index, through which its segments are matched by backward search.  A hash with very
    many surroundings is split into single windows, dealt out by their own text.

    Ids are integers and only order the rows: those that share an id, or have none, stay rows of their own in the
    order in which they are read, and rows without an id come before all others.  A null text has no words, an
    empty table gives no rows, and other columns are not read.
    """
    if window < GRAM:
        raise ValueError(f"a window has at least {GRAM} words")
    spark = docs.sparkSession
    # Row numbers hold only within one reading, so they are written; those of rows without an id are negative.
    order, number, least = F.col(id_col).cast("long"), F.monotonically_increasing_id(), F.lit(-(2**63))
    rows = stored(
        docs.select(
            F.coalesce(order, least).alias("doc"), (number + F.when(order.isNull(), least).otherwise(0)).alias("row"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ), "rows",
    )

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                found = [_anchors(_words(x), window)[0] for x in batch["text"].iloc[at : at + 2000]]
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"anchor": values, "n": counts})

    repeated = spark.sparkContext.broadcast(_repeated_filter(rows.select("text").mapInPandas(hashes, "anchor long, n long")))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = repeated.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc, row, text in batch.iloc[at : at + 500].itertuples(index=False, name=None):
                    words = _words(text)
                    anchors, first, count = _anchors(words, window)
                    place = anchors % FILTER_BITS
                    for k in np.flatnonzero(bits[place >> 6] >> (place & 63) & 1).tolist():
                        begin = int(first[k])
                        end = begin + int(count[k]) + window - 1
                        out.append((doc, row, begin, int(anchors[k]), b" ".join(words[begin:end]).decode()))
                yield pd.DataFrame(out, columns=["doc", "row", "start", "anchor", "segment"])

    places = stored(
        rows.mapInPandas(segments, "doc long, row long, start long, anchor long, segment string")
        .withColumn("segment_hash", F.xxhash64("segment")), "segments",
    )
    distinct = stored(_distinct_segments(places), "distinct-segments")
    surroundings = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    hot = stored(surroundings.filter(F.col("n") > HOT).select("anchor"), "hot-anchors")
    if not hot.isEmpty():
        places = stored(_single_windows(places, hot, window), "segments")
        distinct = stored(_distinct_segments(places), "distinct-segments")
    n_words = distinct.agg(F.sum(F.octet_length("segment"))).first()[0] or 0
    shards = max(1, n_words // (6 * SHARD_WORDS))
    judged = distinct.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInPandas(
        _first_places(window), "segment_hash long, anchor long, first_row long, first_start long, earlier array<int>"
    )
    spans = (
        places.select("row", "start", "anchor", "segment_hash", (F.size(F.split("segment", " ")) - window + 1).alias("windows"))
        .join(judged, ["anchor", "segment_hash"])
        .withColumn("own", (F.col("row") == F.col("first_row")) & (F.col("start") == F.col("first_start")))
        .filter("not own or size(earlier) > 0")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "windows", F.when(F.col("own"), F.col("earlier")).alias("only"))).alias("spans"))
    )

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(packed, spans, strict=True):
            words = _words(inflate(text))
            change = np.zeros(len(words) + 1, np.int64)
            for span in found if found is not None else ():
                only = span["only"]
                for begin, windows in [(span["start"], span["windows"])] if only is None else [(span["start"] + x, 1) for x in only]:
                    change[begin] += 1
                    change[begin + windows + window - 1] -= 1
            stays = np.cumsum(change[:-1]) == 0
            kept = b" ".join([w for w, stay in zip(words, stays.tolist(), strict=True) if stay]) if found is not None else b" ".join(words)
            out.append((kept.decode(), len(words), int((~stays).sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return rows.select("doc", "row", deflated(F.col("text")).alias("packed")).join(spans, "row", "left").select(
        F.when(F.col("row") >= 0, F.col("doc")).alias(id_col), cut("packed", "spans").alias("kept")
    ).select(id_col, "kept.*")


def _distinct_segments(places: DataFrame) -> DataFrame:
    """Every segment once, with its first place."""
    first = places.groupBy("anchor", "segment_hash", "segment").agg(F.min(F.struct("doc", "row", "start")).alias("first"))
    return first.select("anchor", "segment_hash", "segment", "first.*")


def _single_windows(places: DataFrame, hot: DataFrame, window: int) -> DataFrame:
    """The segments, with those of the given hashes cut into windows that are dealt out by their whole text."""
    words = F.split("segment", " ")
    single = (
        places.join(hot, "anchor", "left_semi")
        .select("doc", "row", "start", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.array_join(F.slice(words, i, window), " "))))
        .select("doc", "row", (F.col("start") + F.col("pos")).alias("start"), F.xxhash64(F.lit(1), "col").alias("anchor"),
                F.col("col").alias("segment"), F.xxhash64("col").alias("segment_hash"))
    )
    return places.join(hot, "anchor", "left_anti").unionByName(single)
