"""Toxicity of texts by a small convolutional network over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import deflated, inflated, stored
from retention.llm.words import plain_words

BUCKETS = 1 << 17
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
STEM_BYTES = 4
#: Labelled rows of each class from which the first weights are fitted, before all rows are learnt from.
FIRST_ROWS = 2500
#: Where the thresholds may lie.
CUTS = np.linspace(0.3, 0.9, 61)
#: Words of fewer training texts keep a zero embedding, so that single texts are not learnt by heart.
MIN_TEXTS = 3
#: Texts of each class that every word counts as seen in besides, so that rare words say little.
SMOOTHING = 4


def _buckets(text: str) -> np.ndarray:
    """Two embeddings for each word: of the word, and of its first letters, which inflected forms share."""
    words = plain_words(text)
    whole = np.fromiter(map(crc32, words), np.uint32, len(words))
    stems = np.fromiter(map(crc32, [w[:STEM_BYTES] for w in words], repeat(1)), np.uint32, len(words))
    return np.stack([whole, stems], axis=1) % BUCKETS


@dataclass
class ToxicityModel:
    """Embeddings, filters of several widths, max pooling and one logistic output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.7

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter over a text, at least 0, and where it is."""
        padded = np.zeros((len(ids) + 2 * max(WIDTHS), SIZE), np.float32)
        padded[max(WIDTHS) : max(WIDTHS) + len(ids)] = self.embeddings[ids[:, 0]] + self.embeddings[ids[:, 1]]
        values, places = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            n = len(padded) - width + 1
            response = sum(padded[o : o + n] @ weights[o] for o in range(width))
            top = response.argmax(axis=0)
            places.append(top)
            values.append(response[top, np.arange(FILTERS)])
        return np.maximum(np.concatenate(values) + self.biases, 0), np.concatenate(places)

    def score(self, text: str) -> float:
        """Between 0 and 1; higher means toxic more likely."""
        logit = self.pooled(_buckets(text))[0] @ self.output + self.intercept
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


class _Learner:
    """Moves a model down the gradient text by text: embeddings at once, the other weights by Adam every 16 texts."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.steps = model, 0
        # Words of too few texts have a zero embedding and keep it.
        self.known = model.embeddings.any(axis=1)
        self.intercept = np.array([model.intercept], np.float32)
        self.state: dict[str, list[np.ndarray]] = {}

    def _step(self, name: str, values: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        mean, square = self.state.setdefault(name, [np.zeros_like(values), np.zeros_like(values)])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        values -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, order: np.ndarray, rate: float) -> None:
        """One pass over the texts in the given order."""
        model, n = self.model, FILTERS * len(WIDTHS)
        embeddings, filters = model.embeddings, model.filters
        for batch in np.array_split(order, max(1, len(order) // 16)):
            self.steps += 1
            g_out, g_bias, g_in = np.zeros(n, np.float32), np.zeros(n, np.float32), 0.0
            g_filters = [np.zeros_like(w) for w in filters]
            for i in batch:
                ids = texts[i]
                pooled, places = model.pooled(ids)
                error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + self.intercept[0], -30, 30))) - labels[i]
                g_out += error * pooled
                g_in += error
                back = error * model.output * (pooled > 0)
                g_bias += back
                for k, width in enumerate(WIDTHS):
                    mine, where = back[k * FILTERS : (k + 1) * FILTERS], places[k * FILTERS : (k + 1) * FILTERS]
                    for o in range(width):
                        at = where + o - max(WIDTHS)
                        inside = (at >= 0) & (at < len(ids))
                        for rows in ids[at[inside]].T:
                            g_filters[k][o][:, inside] += (embeddings[rows] * mine[inside, None]).T
                            change = filters[k][o].T[inside] * mine[inside, None] * self.known[rows, None]
                            np.add.at(embeddings, rows, -rate * 0.2 * change)
            self._step("output", model.output, g_out / len(batch) + 1e-4 * model.output, rate)
            self._step("biases", model.biases, g_bias / len(batch), rate)
            self._step("intercept", self.intercept, np.array([g_in / len(batch)], np.float32), rate)
            for k, weights in enumerate(filters):
                self._step(f"filters{k}", weights, g_filters[k] / len(batch), rate)
            model.intercept = float(self.intercept[0])


def _fit(
    texts: list[np.ndarray], labels: np.ndarray, seen: np.ndarray, totals: list[int], steps_least: int = 600, rate: float = 0.02
) -> ToxicityModel:
    """Fit the network to some texts in mixed order; the seed is fixed, so equal rows fit equally.

    `seen` holds for each class how many of all its texts, `totals`, have each word.
    """
    epochs = max(10, -(-steps_least * 16 // len(texts)))
    rng = np.random.default_rng(7)
    known = seen[0] + seen[1] >= MIN_TEXTS
    odds = np.log((seen[1] + SMOOTHING) / (totals[1] + SMOOTHING)) - np.log((seen[0] + SMOOTHING) / (totals[0] + SMOOTHING))
    embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = odds / 4
    embeddings[~known] = 0
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, :] += 1 / len(weights)
    n = FILTERS * len(WIDTHS)
    learner = _Learner(ToxicityModel(embeddings, filters, np.zeros(n, np.float32), np.full(n, 0.1, np.float32), -1.0))
    for epoch in range(epochs):
        rate *= 0.1 ** (1 / epochs) if epoch else 1
        learner.learn(texts, labels, rng.permutation(len(texts)), rate)
    return learner.model


def _texts_with_word(rows: DataFrame) -> np.ndarray:
    """For each class, how many of the texts have each word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[np.unique(_buckets(text)) + label * BUCKETS] += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"place": used, "n": seen[used]})

    sums = rows.select("text", "label").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(2 * BUCKETS, np.int64)
    seen[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return seen.reshape(2, BUCKETS)


def _flat(model: ToxicityModel) -> np.ndarray:
    """All weights in rows of SIZE: one for each embedding, then the others."""
    others = np.concatenate([*[w.ravel() for w in model.filters], model.biases, model.output, np.full(SIZE, model.intercept)])
    return np.concatenate([model.embeddings, others.reshape(-1, SIZE)]).astype(np.float64)


def _unflat(rows: np.ndarray) -> ToxicityModel:
    n = FILTERS * len(WIDTHS)
    sizes = [w * SIZE * FILTERS for w in WIDTHS] + [n, n]
    *filters, biases, output, intercept = np.split(rows[BUCKETS:].ravel().astype(np.float32), np.cumsum(sizes))
    filters = [x.reshape(w, SIZE, FILTERS) for x, w in zip(filters, WIDTHS, strict=True)]
    return ToxicityModel(rows[:BUCKETS].astype(np.float32), filters, biases, output, float(intercept[0]))


def _learn_everywhere(rows: DataFrame, model: ToxicityModel, rate: float = 0.002) -> ToxicityModel:
    """The model after every task has learnt from all its texts: the mean of their weights.

    Embeddings are weighted by how often a task saw the word, the other weights by its texts.  Tasks hand on only
    what they changed, and Spark adds it up, so what reaches the driver has the size of one model.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_flat(model))
    moves = [f"move{k}" for k in range(SIZE)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = shared.value
        learner, rng = _Learner(_unflat(start)), np.random.default_rng(7)
        seen = np.zeros(len(start))
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                texts = [_buckets(x) for x in part["text"]]
                learner.learn(texts, part["label"].to_numpy(), rng.permutation(len(texts)), rate)
                seen[:BUCKETS] += np.bincount(np.concatenate(texts).ravel(), minlength=BUCKETS)
                seen[BUCKETS:] += len(texts)
        used = np.flatnonzero(seen)
        moved = (_flat(learner.model)[used] - start[used]) * seen[used, None]
        yield pd.DataFrame(moved, columns=moves).assign(place=used, seen=seen[used])

    schema = "place long, seen double, " + ", ".join(f"{x} double" for x in moves)
    changes = rows.select("text", "label").mapInPandas(learn, schema)
    sums = changes.groupBy("place").agg(*[F.sum(x).alias(x) for x in ("seen", *moves)]).toArrow().to_pandas()
    weights = shared.value.copy()
    weights[sums["place"].to_numpy()] += sums[moves].to_numpy() / sums[["seen"]].to_numpy()
    shared.unpersist()
    return _unflat(weights)


def _threshold(reached: pd.DataFrame) -> float:
    """The middle of the CUTS that make the fewest mistakes, from (label, cuts reached, n)."""
    above = reached["cuts"].to_numpy()[:, None] > np.arange(len(CUTS))
    wrong = ((above != (reached[["label"]].to_numpy() == 1)) * reached[["n"]].to_numpy()).sum(axis=0)
    return float(np.median(CUTS[wrong == wrong.min()]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    language_col: str = "lang",
    first_rows: int = FIRST_ROWS,
) -> ToxicityModel:
    """Fit the network on the whole texts of all labels.

    Words are counted in all texts.  The first weights come from at most `first_rows` labels of each class, chosen
    by a hash of the id; if there are more, every task then goes on learning from all its texts.

    A fifth of the labels is held back to set a threshold for each language with at least 50 of them; other
    languages get the threshold of all.  The language never enters a score.  Labels that are null or have no
    document are left out, a null text is empty, and without texts of both classes every score is near 0.
    """
    marks = labels.select(
        F.col(id_col), F.xxhash64(F.col(id_col).cast("string")).alias("draw"), F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    texts = docs.select(
        F.col(id_col), deflated(F.coalesce(F.col(text_col), F.lit(""))).alias("packed"), F.col(language_col).alias("lang")
    )
    held = F.col("draw") % 5 == 0
    # Labels grow with the documents, so they are never broadcast; the join moves compressed texts.
    labelled = texts.join(marks.hint("merge"), id_col)
    rows = stored(labelled.select(inflated(F.col("packed")).alias("text"), "lang", "draw", "label", held.alias("held")), "labelled-texts")
    counts = {(r["label"], r["held"]): r["count"] for r in rows.groupBy("label", "held").count().collect()}
    totals = [counts.get((k, False), 0) + counts.get((k, True), 0) for k in (0, 1)]
    if not all(totals):
        n = FILTERS * len(WIDTHS)
        empty = [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS]
        return ToxicityModel(np.zeros((BUCKETS, SIZE), np.float32), empty, np.zeros(n), np.zeros(n), -10.0)
    if (0, False) in counts and (1, False) in counts:
        learning, learnt = rows.filter("not held"), [counts[k, False] for k in (0, 1)]
    else:
        learning, learnt = rows, totals
    picked = [_first(learning.filter(F.col("label") == k), first_rows) for k in (0, 1)]
    drawn = pd.concat(picked, ignore_index=True)
    seen = _texts_with_word(learning)
    model = _fit([_buckets(x) for x in drawn["text"]], drawn["label"].to_numpy(), seen, learnt)
    # The first rows hold other shares of the classes than the labels do.
    model.intercept += float(np.log(learnt[1] / len(picked[1])) - np.log(learnt[0] / len(picked[0])))
    if len(drawn) < sum(learnt):
        model = _learn_everywhere(learning, model)
    scored = score_toxicity(rows.filter("held"), model)
    cuts = sum((F.col("score") >= float(c)).cast("int") for c in CUTS)
    reached = scored.groupBy("lang", "label", cuts.alias("cuts")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    if reached["n"].sum() >= 50:
        model.threshold = _threshold(reached)
    for language, mine in reached.groupby("lang"):
        if mine["n"].sum() >= 50:
            model.thresholds[language] = _threshold(mine)
    return model


def _first(rows: DataFrame, count: int) -> pd.DataFrame:
    """The first rows by draw; the last draw is found first, so that few texts are sorted."""
    last = rows.select("draw").orderBy("draw").limit(count).agg(F.max("draw")).first()[0]
    return rows.filter(F.col("draw") <= last).select("text", "label", "draw").orderBy("draw", "text").limit(count).toPandas()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows with a column `score` for the whole text (null: empty), replacing one of that name.

    The model's size is fixed (about 4 MB), and Spark sends it to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(x) for x in texts], dtype="float64")

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit(""))))


def rejected(model: ToxicityModel, language_col: str = "lang"):
    """Whether a scored row reaches the threshold of its language."""
    cut = F.lit(model.threshold)
    for language, threshold in model.thresholds.items():
        cut = F.when(F.col(language_col) == language, threshold).otherwise(cut)
    return F.col("score") >= cut
