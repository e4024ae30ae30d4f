"""Licence detection: known phrases, and templates compiled to automata over words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.license_texts import PHRASES, TEMPLATES
from retention.llm.words import plain_words

ANY = b"*"
_MARKUP = re.compile(r"\{optional:|\{any (\d+)\}|\}")


class Template:
    """A licence wording as an automaton: state i reads one word and leads to state i + 1, or may be skipped."""

    def __init__(self, markup: str) -> None:
        self.reads: list[bytes] = []
        skips: dict[int, set[int]] = {}
        opened: list[int] = []
        at = 0
        for mark in [*_MARKUP.finditer(markup), None]:
            self.reads += plain_words(markup[at : mark.start() if mark else len(markup)])
            if mark is None:
                break
            at, here = mark.end(), len(self.reads)
            if mark[1]:
                end = here + int(mark[1])
                self.reads += [ANY] * int(mark[1])
                for state in range(here, end):
                    skips.setdefault(state, set()).add(end)
            elif mark[0] == "}":
                skips.setdefault(opened.pop(), set()).add(here)
            else:
                opened.append(here)
        self.end = len(self.reads)
        self.reach = [{state} for state in range(self.end + 1)]
        for state in range(self.end, -1, -1):
            for target in skips.get(state, ()):
                self.reach[state] |= self.reach[target]
        left_out = {i for state, targets in skips.items() for i in range(state, max(targets))}
        first = next((i for i in range(self.end) if i not in left_out), self.end)
        after = next((i for i in range(first, self.end) if i in left_out), self.end)
        #: The first words that stand together in every match, by which texts are looked through quickly.
        self.anchor = b" " + b" ".join(self.reads[first : min(after, first + 3)]) + b" "
        self.lead = first

    def match(self, words: list[bytes], start: int) -> bool:
        """Whether the wording stands at a word of the text, complete but for what may be left out."""
        states = self.reach[0]
        for word in words[start:]:
            if self.end in states:
                return True
            states = {r for s in states if self.reads[s] in (word, ANY) for r in self.reach[s + 1]}
            if not states:
                return False
        return self.end in states

    def found(self, words: list[bytes], line: bytes) -> bool:
        """Whether the wording stands anywhere; `line` is the words joined by spaces, with one at each end."""
        at = line.find(self.anchor)
        while at >= 0:
            word = line.count(b" ", 0, at)
            if any(self.match(words, start) for start in range(max(0, word - self.lead), word + 1)):
                return True
            at = line.find(self.anchor, at + 1)
        return False


def _places(line: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which a phrase, with a space at each end, stands in a line of words."""
    places, at, words, counted = [], line.find(phrase), 0, 0
    while at >= 0:
        words, counted = words + line.count(b" ", counted, at), at
        places.append(words)
        at = line.find(phrase, at + 1)
    return places


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence phrases and wordings in every whole text; `templates` has the forms of wording of each label.

    Gives per input row: id, n_words, n_base (places of all phrases), first_word and last_word (of those places,
    words counted from 0, null without any), base_labels (of the phrases), labels (also of the templates found;
    both sorted and comma-joined) and score: 1 where a template's mandatory wording stands in full, 0.5 where
    only a phrase does, else 0.

    A null text has no words; repeated rows each give their row, an empty table gives none, and other columns
    are not read.
    """
    result = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )

    @F.pandas_udf(result)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automata = [(label, Template(markup)) for label, forms in templates.items() for markup in forms]
        wanted = [(b" " + b" ".join(plain_words(phrase)) + b" ", label) for phrase, label in phrases.items()]
        for texts in batches:
            rows = []
            for text in texts:
                words = plain_words(text)
                line = b" " + b" ".join(words) + b" "
                places = [(at, label) for phrase, label in wanted for at in _places(line, phrase)]
                base = {label for _, label in places}
                more = {label for label, automaton in automata if automaton.found(words, line)}
                rows.append((
                    len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                    ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if more else 0.5 if base else 0.0,
                ))
            out = pd.DataFrame(rows, columns=[x.split()[0] for x in result.split(", ")])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("found")).select(
        id_col, "found.*"
    )
