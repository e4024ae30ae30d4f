"""Token counts of documents, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.bpe_stream import sufficient_lookahead
from retention.llm.tokens import WORD_STARTS, word_memo

#: Texts longer than this many characters are encoded chunk by chunk.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512


def _cut(left, left_at: int, right, right_at: int, text: str, low: int, high: int) -> tuple[int, int] | None:
    """Token numbers in both encodings at their last stable common boundary between low and high, if any.

    A single space between two visible characters starts a new word however the text before it was read, so
    both encodings agree from there on; the offsets must show a token boundary there in each.
    """
    for found in reversed([m.start() + low for m in WORD_STARTS.finditer(text[low:high])]):
        at = []
        for encoded, origin in ((left, left_at), (right, right_at)):
            spans = np.asarray(encoded.offsets, np.int64).reshape(-1, 2) + origin
            n = int(np.searchsorted(spans[:, 1], found, "right"))
            if n == len(spans) or spans[n, 0] < found:
                break
            at.append(n)
        if len(at) == 2:
            return at[0], at[1]
    return None


def _cut_in_letters(left, left_at: int, right, right_at: int, text: str, high: int, lookahead: int) -> tuple[int, int] | None:
    """As `_cut`, inside a run of letters, which scripts without spaces have.

    Tokens that end `lookahead` characters before the end of the left chunk cannot change any more.  Where the right chunk
    has a boundary at such a place too, both agree from there on, because no merge crosses it.
    """
    early, end = {}, None
    for n in range(len(right)):
        begin, after = right.token_to_chars(n)
        if begin + right_at > high - lookahead:
            break
        if end is not None and begin >= end:
            early[begin + right_at] = n
        end = after
    for n in range(len(left) - 1, 0, -1):
        found = left.token_to_chars(n)[0] + left_at
        if found < right_at:
            break
        if found in early and left.token_to_chars(n - 1)[1] + left_at <= found and text[found - 1 : found + 1].isalpha():
            return n, early[found]
    return None


@lru_cache(maxsize=2)
def _lookahead(tokenizer) -> int | None:
    """The sufficient lookahead of a byte-level tokeniser; other kinds may treat the ends of words apart."""
    settings = json.loads(tokenizer.to_str())
    if (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel" or settings["normalizer"]:
        return None
    return sufficient_lookahead([tuple(m) for m in settings["model"]["merges"]])


def chunked_ids(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The ids of a text, never encoding more than is needed at once.

    Neighbouring chunks overlap and are spliced at a stable common boundary.  Where the overlap has none (a
    run without single spaces) it is doubled, and the chunk itself grows when the overlap has covered it.
    """
    parts, start, end, width, done = [], 0, chunk, overlap, 0
    left = tokenizer.encode(text[:end], add_special_tokens=False)
    while end < len(text):
        begin = max(start, end - width)
        right = tokenizer.encode(text[begin : end + chunk], add_special_tokens=False)
        cut = _cut(left, start, right, begin, text, begin, end) if begin > start else None
        if cut is None and begin > start and (reach := _lookahead(tokenizer)) is not None:
            cut = _cut_in_letters(left, start, right, begin, text, end, reach)
        if cut:
            parts.append(np.asarray(left.ids, "<u4")[done : cut[0]])
            left, start, done, end, width = right, begin, cut[1], end + chunk, overlap
        elif begin > start:
            width *= 2
        else:
            left, end, width = right, end + chunk, overlap
    return np.concatenate([*parts, np.asarray(left.ids, "<u4")[done:]])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: (id, n_bytes, n_tokens), one row per input row.

    `tokenizer` is the path of a BPE tokeniser file that executors can read.  Ids are those of the library
    without added special tokens; special strings inside a text count as it reads them by default.  A null
    text counts as empty, with no bytes or tokens; repeated rows each give their row; an empty table gives
    none.  Other columns are not read.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = word_memo(tokenizer)
        for texts in batches:
            yield pd.Series(
                [
                    len(memo.encode(x)) // 4 if len(x) <= CHUNK_CHARS else len(chunked_ids(memo.tokenizer, x))
                    for x in texts
                ],
                dtype="int64",
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    )
