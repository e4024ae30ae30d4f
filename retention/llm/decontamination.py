"""Documents that hold benchmark passages, verbatim or reworded."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.words import plain_words

#: Dimensions of the latent space, and parts of items that share one, about.
DIMENSIONS, BLOCK_PARTS = 128, 2000
#: Items of more than 1.5 times PART words are searched for by parts of that length, which overlap by half.
PART = 40
#: Passages of documents are these many blocks of STRIDE words, at every block.
STRIDE, SCALES = 8, (2, 5)
#: Share of an item's own cosine with its place in the latent space from which a passage is compared word by word.
CANDIDATE = 0.4
#: Least and greatest weight of a word.  A fifth of an item's words can be missing, also its rarest, so these stay close.
LIGHTEST, HEAVIEST = 1.0, 4.0


def common_subsequence(words: list[bytes], other: list[bytes]) -> int:
    """Length of the longest common subsequence of words, by bits of one integer."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(words)) - 1
    row = full
    for word in other:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(words) - row.bit_count()


def _aligned(
    words: list[bytes], held: set[bytes], places: dict[int, float], passage: list[bytes], answer: list[bytes], overlap: float
) -> tuple[float, int, float]:
    """Share of an item in a document, first word (negative) and cosine of the best of the places; zeros if none is a match.

    `held` are the document's distinct words.  A common subsequence has only words of both sides, so nothing is aligned
    where these are too few.
    """

    def shares_enough(others: set[bytes]) -> bool:
        return sum(map(others.__contains__, passage)) / len(passage) >= overlap

    best = (0.0, 0, 0.0)
    if not shares_enough(held):
        return best
    for middle, cosine in sorted(places.items()):
        begin = max(0, middle - len(passage) - STRIDE)
        if best[0] == 1 and begin > -best[1]:
            break  # later places cannot be better than the first whole copy
        around = words[begin : middle + len(passage) + STRIDE]
        if not shares_enough(set(around)):
            continue
        share = common_subsequence(passage, around) / len(passage)
        if share >= overlap and (not answer or 2 * common_subsequence(answer, around) > len(answer)):
            best = max(best, (share, -begin, cosine))
    return best


def _parts(words: list[int]) -> list[list[int]]:
    """An item as it is searched for: whole, or in overlapping parts that together hold every word."""
    if 2 * len(words) <= 3 * PART:
        return [words]
    return [words[at : at + PART] for at in [*range(0, len(words) - PART, PART // 2), len(words) - PART]]


def _signs(numbers: list[list[int]], counts: np.ndarray, overlap: float) -> dict[int, int]:
    """Terms of which every match of an item holds one, with the length of the longest item they stand for.

    A match lacks at most a share of 1 - `overlap` of an item's words, so it holds one of the rarest words if these are
    one more than that.
    """
    signs: dict[int, int] = {}
    for terms in numbers:
        rarest = sorted(terms, key=lambda term: (counts[term], term))
        for term in rarest[: len(terms) - math.ceil(overlap * len(terms) - 1e-9) + 1]:
            signs[term] = max(len(terms), signs.get(term, 0))
    return signs


def _stretches(words: list[bytes], signs: dict[bytes, int]) -> Iterator[tuple[int, int]]:
    """Begin and end of the stretches of a document that can hold a match: around each sign, joined where they meet."""
    if signs.keys().isdisjoint(words):
        return
    begin, end = 0, -1
    for i, word in enumerate(words):
        if reach := signs.get(word, 0):
            if end >= 0 and i - reach - STRIDE > end:
                yield begin, end
                end = -1
            begin, end = max(0, i - reach - STRIDE) if end < 0 else min(begin, max(0, i - reach - STRIDE)), max(end, i + reach + STRIDE)
    yield begin, end


def _document_counts(docs: DataFrame, terms: dict[bytes, int]) -> np.ndarray:
    """In how many documents each term stands; tasks add up their own documents first."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, totals = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = known.keys() & set(plain_words(text))
                totals[np.fromiter(map(known.__getitem__, found), np.int64, len(found))] += 1
        here = np.flatnonzero(totals)
        yield pd.DataFrame({"term": here, "n": totals[here]})

    sums = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms), np.int64)
    counts[sums["term"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def latent_space(passages: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = 3) -> np.ndarray:
    """Right singular vectors of the TF-IDF matrix of passages (`terms`: their term numbers), one row per term.

    Randomised SVD: a random start is multiplied by the matrix and its transpose `rounds` times.  Every task
    multiplies its own rows, and only sums of the size terms x dimensions reach the driver.
    """
    context = passages.sparkSession.sparkContext

    def multiplied(basis: np.ndarray) -> np.ndarray:
        shared = context.broadcast(basis)

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for terms in batch["terms"]:
                    row = weights[terms] / max(float(np.linalg.norm(weights[terms])), 1e-9)
                    np.add.at(total, terms, row[:, None] * (row @ shared.value[terms]))
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = passages.coalesce(8).mapInPandas(part, "total binary").toLocalIterator()
        return sum((np.frombuffer(x["total"], np.float64).reshape(basis.shape) for x in parts), np.zeros_like(basis))

    size = min(dimensions, len(weights))
    basis = np.linalg.qr(np.random.default_rng(11).normal(size=(len(weights), size)))[0]
    for _ in range(rounds):
        product = multiplied(basis)
        values, turned = np.linalg.eigh(basis.T @ product)
        basis = np.linalg.qr(product @ turned[:, ::-1])[0]
    return basis


def _passages(words: list[bytes], terms: dict[bytes, int], latent: np.ndarray, squares: np.ndarray):
    """Number of blocks and latent vectors, over their TF-IDF lengths, of the passages from each block on."""
    unknown = len(terms)
    ids = np.fromiter(map(terms.get, words, repeat(unknown)), np.int64, len(words))
    ids = np.append(ids, np.full(-len(ids) % STRIDE, unknown + 1)).reshape(-1, STRIDE)
    blocks, squares = np.einsum("abc->ac", latent[ids]), squares[ids].sum(axis=1)
    for scale in SCALES:
        scale = min(scale, len(ids))
        count = len(ids) - scale + 1
        vectors, lengths = blocks[:count].copy(), squares[:count].copy()
        for k in range(1, scale):
            vectors += blocks[k : k + count]
            lengths += squares[k : k + count]
        vectors /= np.sqrt(np.maximum(lengths, 1e-9))[:, None]
        yield scale, vectors


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Benchmark items found in documents: (id, item id, first_word, cosine, overlap), a row per pair.

    Passages of every document and all items are compared in a latent semantic space of the items' TF-IDF
    weights, whose document counts come from all documents; long items are searched for by their parts.  Only stretches
    around the rarest words of an item are compared, because every match holds one of them.  Documents are then aligned with the whole item wherever a passage is near it:
    the longest common subsequence of words must hold `overlap` of the item, and most of its answer if the answer
    column gives one.

    Items are taken in blocks of about BLOCK_PARTS parts, so what is sent to executors is bounded however long the
    benchmark is.  Null texts have no words, and items without words match nothing.  Repeated documents each
    give their rows, repeated items one; empty tables give no rows, and other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(
        F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"), answer.alias("answer")
    ).distinct()
    parts = F.greatest(F.lit(1), F.floor(F.size(F.split("text", r"\s+")) / (PART // 2)) - 1)
    blocks = -(-(items.agg(F.sum(parts)).first()[0] or 0) // BLOCK_PARTS)
    result = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, `{item_col}` " + (
        f"{benchmark.schema[item_col].dataType.simpleString()}, first_word long, cosine double, overlap double"
    )
    found = docs.sparkSession.createDataFrame([], result)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = found.unionByName(_search(rows, part, overlap, result))
    return found


def _search(docs: DataFrame, items: DataFrame, overlap: float, result: str) -> DataFrame:
    spark = docs.sparkSession
    wanted = [
        (item, words, plain_words(answer or ""))
        for item, text, answer in items.orderBy("item", "text").collect() if (words := plain_words(text))
    ]
    if not wanted:
        return spark.createDataFrame([], result)
    terms = {word: i for i, word in enumerate(sorted({w for _, words, _ in wanted for w in words}))}
    counts = _document_counts(docs, terms)
    # Weights depend on shares of documents, not on their number, so growing corpora do not push reworded passages away.
    weights = np.clip(np.log((1 + counts.max()) / (1 + counts)), LIGHTEST, HEAVIEST)
    parts = [_parts([terms[w] for w in words]) for _, words, _ in wanted]
    numbers = [part for item in parts for part in item]
    owners = np.repeat(np.arange(len(parts)), [len(item) for item in parts]).tolist()
    basis = latent_space(spark.createDataFrame([(x,) for x in numbers], "terms array<int>"), weights)
    latent = np.zeros((len(terms) + 2, basis.shape[1]), np.float32)
    latent[: len(terms)] = basis * weights[:, None]
    # Words that no item holds count for nothing, like the filling of the last block.
    squares = np.append(weights**2, [0.0, 0.0]).astype(np.float32)
    targets = np.array([latent[x].sum(axis=0) for x in numbers])
    lengths = np.sqrt([squares[x].sum() for x in numbers])
    targets *= (lengths / np.maximum(np.linalg.norm(targets, axis=1), 1e-9) ** 2)[:, None]
    names = list(terms)
    signs = {names[i]: n for i, n in _signs([[terms[w] for w in words] for _, words, _ in wanted], counts, overlap).items()}
    shared = spark.sparkContext.broadcast((wanted, owners, terms, latent, squares, targets.T.astype(np.float32), signs))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, owners, terms, latent, squares, targets, signs = shared.value
        for batch in batches:
            out = []
            for doc, text in batch.itertuples(index=False, name=None):
                words = plain_words(text)
                near: dict[int, dict[int, float]] = {}
                for start, end in _stretches(words, signs):
                    for scale, vectors in _passages(words[start:end], terms, latent, squares):
                        cosines = vectors @ targets
                        if cosines.max() < CANDIDATE:
                            continue
                        for at, part in np.argwhere(cosines >= CANDIDATE).tolist():
                            middle = start + (2 * at + scale) * STRIDE // 2
                            places = near.setdefault(owners[part], {})
                            places[middle] = max(places.get(middle, 0.0), float(cosines[at, part]))
                held = set(words) if near else set()
                for item, places in near.items():
                    name, passage, answer = wanted[item]
                    best = _aligned(words, held, places, passage, answer, overlap)
                    if best[0]:
                        out.append((doc, name, -best[1], best[2], best[0]))
            yield pd.DataFrame(out, columns=range(5)).set_axis([x.split()[0].strip("`") for x in result.split(", ")], axis=1)

    return docs.mapInPandas(search, result)
