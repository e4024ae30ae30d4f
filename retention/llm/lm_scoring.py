"""Log-probabilities of documents: word frequencies and a causal self-attention model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm.attention import WINDOW, AttentionModel, learn_from_all, train_attention
from retention.llm.storage import stored
from retention.llm.tokens import split_words, word_memo

#: The token that ends every document; no word holds a space.
END = " "
#: Windows of subwords from which the first attention weights are fitted, and words sent to every executor.
FIRST_WINDOWS, FREQUENT = 20_000, 100_000
#: Counts of words that a task holds before it hands them on, and bytes of text after which it splits words anew.
PENDING, PART = 1_000_000, 16_000_000


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with about PART bytes of text at a time."""
    for batch in batches:
        number = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // PART
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                yield batch.slice(begin, end - begin)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, A-Z as a-z, one end token per text included; tasks add up their own texts first."""

    def added(counts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(counts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in _parts(batches):
            found = split_words(pc.ascii_lower(part["text"]))[0].value_counts()
            words = pa.concat_arrays([found.field("values"), pa.array([END])])
            numbers = pa.concat_arrays([found.field("counts"), pa.array([part.num_rows], pa.int64())])
            held.append(pa.table({"word": words, "n": numbers}))
            size += len(words)
            if size > PENDING:
                held = [added(held)]
                size = len(held[0])
                if size > PENDING // 2:
                    yield from held.pop().to_batches()
                    size = 0
        if held:
            yield from added(held).to_batches()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_subwords(words: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each subword stands in the corpus, from its distinct words and their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = word_memo(tokenizer)
        totals = np.zeros(memo.tokenizer.get_vocab_size(), np.int64)
        for batch in batches:
            ids = [memo.encode(word) for word in batch["word"]]
            counts = np.repeat(batch["n"].to_numpy(), [len(x) // 4 for x in ids])
            np.add.at(totals, np.frombuffer(b"".join(ids), "<u4"), counts)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"id": used, "n": totals[used]})

    sums = words.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(max(word_memo(tokenizer).tokenizer.get_vocab_size(), 1), np.int64)
    counts[sums["id"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def encoded(rows: DataFrame, tokenizer: str, start_id: int, end_id: int) -> DataFrame:
    """The rows with ids: the subwords of their text between start and end, four bytes each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo(tokenizer)
        start, end = (pa.scalar(np.array([x], "<u4").tobytes()) for x in (start_id, end_id))
        for part in _parts(batches):
            ids = pc.binary_join_element_wise(start, memo.encode_all(part["text"]), end, pa.scalar(b""))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields, T.StructField("ids", T.BinaryType())]))


def _ids(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u4").astype(np.int64)


def first_windows(training: DataFrame, windows: int) -> list[np.ndarray]:
    """At most so many stretches of subwords, drawn by a hash from everywhere in the texts."""
    step = 4 * (WINDOW + 1)
    places = training.select("ids", F.explode(F.sequence(F.lit(1), F.octet_length("ids"), F.lit(step))).alias("at"))
    parts = places.select(F.substring("ids", F.col("at"), F.lit(step)).alias("part"))
    drawn = parts.orderBy(F.xxhash64("part"), "part").limit(windows).toArrow().column("part")
    return [_ids(x.as_py()) for x in drawn]


def learn_everywhere(training: DataFrame, model: AttentionModel) -> AttentionModel:
    """The model after every task has learnt from all its texts: the mean of their weights, by windows seen.

    Tasks hand on only the weights that they changed, and Spark adds them up, so what reaches the driver has the
    size of one model.
    """
    shared = training.sparkSession.sparkContext.broadcast(model)
    names = list(model.weights)

    def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([weights[name].ravel() for name in names])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = shared.value
        learnt, seen = learn_from_all(start, (_ids(raw) for batch in batches for raw in batch["ids"]))
        moved = (flat(learnt.weights) - flat(start.weights)).astype(np.float64) * seen
        places = np.flatnonzero(moved)
        yield pd.DataFrame({"place": np.append(places, -1), "moved": np.append(moved[places], seen)})

    sums = training.select("ids").mapInPandas(learn, "place long, moved double").groupBy("place").agg(F.sum("moved").alias("moved"))
    table = sums.toArrow().to_pandas().set_index("place")["moved"]
    shared.unpersist()
    windows = table.pop(-1) if len(table) else 0
    if not windows:
        return model
    weights = flat(model.weights)
    weights[table.index.to_numpy()] += (table.to_numpy() / windows).astype(np.float32)
    cuts = np.cumsum([model.weights[name].size for name in names])[:-1]
    parts = zip(names, np.split(weights, cuts), strict=True)
    return replace(model, weights={name: part.reshape(model.weights[name].shape) for name, part in parts})


def score_documents(
    docs: DataFrame,
    learn: Column,
    tokenizer: str,
    start_id: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Two log10 probabilities of every whole text, learnt from the rows where `learn` holds.

    Gives per input row: id, n_tokens (words and one end), n_known (of those, seen in learning), train_tokens,
    base_score (word frequencies with one added to each count) and score (the attention model, over subwords).

    Counts and attention weights are learnt from all learning rows: a first fit on FIRST_WINDOWS stretches of
    text is where every task starts from with its own texts.  The FREQUENT most frequent words are sent to every executor; the others
    are joined, so a vocabulary of any size works.

    A null text is empty, so its only token is the end.  Repeated rows each give their row, an empty table
    gives none, other columns are not read, and without learning rows every word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    rows = stored(encoded(rows, tokenizer, start_id, end_id), "subwords")
    training = rows.filter("learn")
    words = stored(count_words(training), "word-counts")
    ends = F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))
    total, distinct, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), ends).first()
    words = words.filter(F.col("word") != END)
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    subwords = count_subwords(words, tokenizer)
    subwords[end_id] += ends
    texts = first_windows(training, FIRST_WINDOWS) or [np.array([start_id, end_id])]
    model = learn_everywhere(training, train_attention(texts, subwords))
    gains = np.append(np.log10(frequent["n"].to_numpy() + 1.0), 0)
    shared = spark.sparkContext.broadcast((frequent["word"].combine_chunks(), gains, model))

    kind = docs.schema[id_col].dataType.simpleString()
    result = {"id": kind, "n_tokens": "long", "n_frequent": "long", "gain": "double", "others": "array<string>", "score": "double"}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, gains, model = shared.value
        for part in _parts(batches):
            words, ends = split_words(pc.ascii_lower(part["text"]))
            places = pc.index_in(words, value_set=frequent)
            rare = places.is_null()
            found = np.append(0, np.cumsum(rare.to_numpy(zero_copy_only=False)))[ends]
            sums = np.append(0, np.cumsum(gains[places.fill_null(len(frequent)).to_numpy()]))[ends]
            others = pa.ListArray.from_arrays(pa.array(found, pa.int32()), words.filter(rare))
            sizes = np.diff(ends)
            texts = (part["ids"].slice(at, 200).to_pylist() for at in range(0, part.num_rows, 200))
            scores = np.concatenate([model.log10([_ids(raw) for raw in some]) for some in texts])
            numbers = [pa.array(x) for x in (sizes + 1, sizes - np.diff(found), np.diff(sums), scores)]
            yield pa.RecordBatch.from_arrays([part["id"], *numbers[:3], others, numbers[3]], list(result))

    scored = rows.select("id", "text", "ids").mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in result.items()))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    others = (
        scored.select("row", F.explode("others").alias("word")).join(words, "word")
        .groupBy("row").agg(F.count("n").alias("n_others"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    least = float(np.log10(total + distinct + 1))
    return scored.drop("others").join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_others", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * least).alias("base_score"),
        "score",
    )
