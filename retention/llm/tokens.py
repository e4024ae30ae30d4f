"""Token ids of whole texts through a memo of their words."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Before a single space between two visible characters every pre-tokeniser of the supported kind breaks.
WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
#: A single line break between two visible characters is a piece of its own.
LINE_BREAKS = re.compile(r"(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
#: Words remembered by one Python worker, at up to 360 bytes each.
MEMO_WORDS = 700_000


class _OddSpacing(Exception):
    """A text has spaces that do not stand singly between two visible characters."""


def byte_letters() -> dict[int, int]:
    """The printable stand-ins that byte-level BPE vocabularies use for bytes: unprintable ones move up from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs without ASCII white space of all texts in order, and where each text's begin and the last one's end."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words, ends = lists.flatten(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
    blank = pc.equal(words, "")
    if pc.any(blank).as_py():
        ends = ends - np.append(0, np.cumsum(blank.to_numpy(zero_copy_only=False)))[ends]
        words = words.filter(pc.invert(blank))
    return words, ends


class WordMemo(dict):
    """Maps a word that follows a space to its token ids, as little-endian 32-bit integers.

    Byte-level and word-level BPE tokenisers cut a text into words before they merge anything, so the ids of
    a text are those of its words in order.  The library encodes each word once, and words of letters only go
    straight to its BPE model.  The memo is emptied when it reaches MEMO_WORDS, which bounds memory and
    changes no result.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.folds_case = self.plain("The Xy") == self.plain("the xy")
        self.space = "" if self.plain(" the") == self.plain("the") else chr(self.letters[32])
        self.marks = {mark: self.plain(mark) for mark in ".,\n"}
        #: White space only parts words, whichever and however much of it.
        self.spaceless = self.plain("\n The \t\r\n cat\x0b\x0c, ") == self.plain("The") + self.plain("cat") + self.plain(",")
        self.direct = True
        self.direct = all(
            self._piece(word, lead) == self.plain(lead + word) for word in ("the", "Ab", "été", "ñandú") for lead in ("", " ")
        )

    def plain(self, text: str) -> bytes:
        """The ids of a text as the library gives them."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, word: str, lead: str) -> bytes:
        """The ids of a word, or of a line break, after a space or nothing."""
        if word in self.marks and not lead:
            return self.marks[word]
        if not (self.direct and word.isalpha() and is_normalized("NFC", word)):
            return self.plain(lead + word)
        if self.folds_case and not word.islower():
            word = "".join([c.lower() for c in word])
            if not word.isalpha():
                return self.plain(lead + word)
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(self.space + shown if lead else shown)
        return array("I", [token.id for token in tokens]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word == "" or word[0].isspace() or word[-1].isspace():
            raise _OddSpacing
        # Lower-casing a dotted capital I leaves a mark that would join the full stop.
        if word[-1] in ".," and word[:-1].isalpha() and "İ" not in word:
            ids = self[word[:-1]] + self.marks[word[-1]]
        elif "\n" in word:
            first, *rest = LINE_BREAKS.split(word)
            ids = self[first] + b"".join([self._piece(x, "") for x in rest]) if rest else self.plain(" " + word)
        else:
            ids = self._piece(word, " ")
        if len(word) <= 64 and "\n" not in word:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if not text:
            return b""
        if len(self) > MEMO_WORDS:
            self.clear()
        first, space, rest = text.partition(" ")
        if not space or not first or first[-1].isspace():
            return self._encode_slowly(text)
        try:
            return self._piece(first, "") + b"".join(map(self.__getitem__, rest.split(" ")))
        except _OddSpacing:
            return self._encode_slowly(text)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, four bytes each; where white space only parts words, each different word is looked up once."""
        if not self.spaceless:
            return pa.array([self.encode(text) for text in texts.to_pylist()], pa.binary())
        words, ends = split_words(texts)
        words = words.dictionary_encode()
        if len(self) + len(words.dictionary) > MEMO_WORDS:
            self.clear()
        ids = pa.array(map(self._word, words.dictionary.to_numpy(zero_copy_only=False)), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(words.indices)), b"")

    def _word(self, word: str) -> bytes:
        try:
            return self[word]
        except _OddSpacing:
            return self.plain(word)

    def _encode_slowly(self, text: str) -> bytes:
        first, *rest = WORD_STARTS.split(text)
        return self.plain(first) + b"".join(
            self[x[1:]] if not x[-1].isspace() else self.plain(x) for x in rest
        )


def tokenizer_file(name: str) -> str:
    """Path of a tokeniser file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def word_memo(path: str) -> WordMemo:
    """The memo of this Python process for a tokeniser file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordMemo(path)
