"""Byte-level BPE as a streaming transducer: texts to token ids and back, whatever their length."""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.tokens import byte_letters

#: Where byte-level tokenisers cut a text before they merge anything.
PIECES = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces of more than this many characters are encoded part by part.
PART_CHARS = 2048
#: Pieces taken from a text at once, and pieces remembered by one Python worker.
PIECES_AT_ONCE, MEMO_PIECES = 65_536, 400_000
#: Texts that leave a Python worker at once.
TEXTS_AT_ONCE = 1000


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How much text after a token is enough to know that no further text can change it.

    Apply all merges, in order, to a text and to the same text continued.  Both agree up to some place, at first
    the end of the shorter one.  A merge (a, b) moves that place back, by the length of a, only if it crosses it; the
    next merge to do so comes later in the list, and its second part starts with this a, which both hold there.  So the
    place moves back by no more than the longest such chain of merges.  The list must build every token before it
    merges it.
    """
    rank = {a + b: i for i, (a, b) in enumerate(merges)}
    if len(rank) < len(merges) or any(max(rank.get(a, -1), rank.get(b, -1)) >= i for i, (a, b) in enumerate(merges)):
        raise ValueError("the merge list uses a token before it builds it, or builds one twice")
    first = {a + b: a for a, b in merges}
    longest: dict[str, int] = {}  # by token: the longest chain among later merges whose second part starts with it
    for a, b in reversed(merges):
        chain = len(a) + longest.get(a, 0)
        start: str | None = b
        while start:
            longest[start] = max(chain, longest.get(start, 0))
            start = first.get(start)
    return max(longest.values(), default=0)


class _UnsettledLetter(Exception):
    """A character whose kind differs between versions of Unicode."""


class _Spacing(Exception):
    """Spaces that do not stand singly between two visible characters."""


class _Words(dict):
    """Ids of words that follow a single space and end before another: such a space always begins a piece."""

    def __init__(self, pieces: Transducer) -> None:
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        if word == "" or word[0].isspace() or word[-1].isspace():
            raise _Spacing
        if word.isalpha():
            ids = self.pieces.piece(" " + word)
        elif word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self.pieces[word[-1]]
        else:
            ids = b"".join(map(self.pieces.__getitem__, PIECES.findall(" " + word)))
        if len(word) <= 32 and "\n" not in word:
            self[word] = ids
        return ids


class Transducer(dict):
    """Encodes with the merge list of a tokeniser file, and remembers the ids of short pieces."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        cut = settings["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or settings["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokeniser")
        tokenizer = Tokenizer.from_file(path)
        self.model, self.cutter = tokenizer.model, tokenizer.pre_tokenizer
        self.letters, self.words = byte_letters(), _Words(self)
        self.lookahead = sufficient_lookahead([tuple(m) for m in settings["model"]["merges"]])
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        names = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        back = {chr(letter): byte for byte, letter in self.letters.items()}
        vocabulary = settings["model"]["vocab"] | self.added
        self.bytes_of = {
            i: bytes(map(back.__getitem__, x)) if back.keys() >= set(x) else x.encode() for x, i in vocabulary.items()
        }

    def _merged(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def emit(self, parts: Iterable[str]) -> Iterator[bytes]:
        """Ids of one piece that arrives in parts; each leaves as soon as no further part can change it."""
        held = ""
        for part in parts:
            held += part.encode().decode("latin-1").translate(self.letters)
            stable, done, ids = len(held) - self.lookahead, 0, array("I")
            for token in self.model.tokenize(held) if stable > 0 else ():
                if done + len(token.value) > stable:
                    break
                done += len(token.value)
                ids.append(token.id)
            held = held[done:]
            yield ids.tobytes()
        yield self._merged(held)

    def piece(self, piece: str) -> bytes:
        """Ids of one piece of a text."""
        if len(piece) <= PART_CHARS:
            return self._merged(piece.encode().decode("latin-1").translate(self.letters))
        return b"".join(self.emit(piece[i : i + PART_CHARS] for i in range(0, len(piece), PART_CHARS)))

    def __missing__(self, piece: str) -> bytes:
        if not piece.isascii() and any(category(c) == "Cn" for c in piece):
            raise _UnsettledLetter
        ids = self.piece(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def _short(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                ids = b"".join(map(self.words.__getitem__, words))
                return b"".join(map(self.__getitem__, PIECES.findall(first))) + ids
            except _Spacing:
                pass
        return b"".join(map(self.__getitem__, PIECES.findall(text)))

    def _plain(self, text: str) -> Iterator[bytes]:
        """Ids of a text without special tokens, for some of its pieces at a time."""
        for memo in (self, self.words):
            if len(memo) > MEMO_PIECES:
                memo.clear()
        try:
            if len(text) <= PIECES_AT_ONCE:
                yield self._short(text)
                return
            # Nothing may have left when a letter proves unsettled, so long texts are looked through first.
            if any(category(c) == "Cn" for c in set(text)):
                raise _UnsettledLetter
            found = (match.group() for match in PIECES.finditer(text))
            while some := list(islice(found, PIECES_AT_ONCE)):
                yield b"".join(map(self.__getitem__, some))
        except _UnsettledLetter:
            for _, (begin, end) in self.cutter.pre_tokenize_str(text):
                yield self.piece(text[begin:end])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens inside it become those tokens."""
        parts = self.special.split(text) if self.special else [text]
        out = []
        for i, part in enumerate(parts):
            out += [array("I", [self.added[part]]).tobytes()] if i % 2 else self._plain(part) if part else []
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD.

        The decoder takes ids some at a time and keeps the bytes of an unfinished character for the next ones.  Ids
        that the vocabulary lacks have no text.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [
            machine.decode(b"".join([self.bytes_of.get(i, b"") for i in ids[at : at + PIECES_AT_ONCE].tolist()]))
            for at in range(0, len(ids), PIECES_AT_ONCE)
        ]
        return "".join([*parts, machine.decode(b"", True)])


@lru_cache(maxsize=1)
def transducer(path: str) -> Transducer:
    """The transducer of this Python process for a tokeniser file."""
    return Transducer(path)


def _decoded(ids: Column, tokenizer: str) -> Column:
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = transducer(tokenizer)
        for batch in batches:
            yield pd.Series([codec.decode(np.asarray(x)) for x in batch], dtype=object)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_texts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded_col: str | None = None
) -> DataFrame:
    """Token ids of every whole text: (id, ids), one row per input row.

    `tokenizer` is the path of a byte-level BPE tokeniser file that executors can read.  Ids are those of the
    tokenizers library without added special tokens.  With `decoded_col` a column of that name follows, with the text
    that the ids decode to.  Texts of any length are encoded piece by piece, and pieces of any length in parts, so working
    memory stays constant beside the ids themselves.  A null or empty text has no ids; repeated rows each give their
    row; an empty table gives none.  Other columns are not read.
    """

    @F.pandas_udf("ids array<int>, text string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = transducer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                ids = [codec.encode(x) for x in batch.iloc[at : at + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"ids": ids, "text": [codec.decode(x) if decoded_col else None for x in ids]})

    coded = docs.select(F.col(id_col), encode(F.coalesce(F.col(text_col), F.lit(""))).alias("coded"))
    decoded = [F.col("coded.text").alias(decoded_col)] if decoded_col else []
    return coded.select(F.col(id_col), "coded.ids", *decoded)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """`encoded` with the text of its token ids as the last column; null ids, or none, have an empty text.

    The text column replaces a column of that name.
    """
    kept = [F.col(f"`{c}`") for c in encoded.columns if c != text_col]
    return encoded.select(*kept, _decoded(F.col(ids_col), tokenizer).alias(text_col))
