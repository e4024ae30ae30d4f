"""Many texts at a time get the ids that the library gives them one by one."""

from __future__ import annotations

import pyarrow as pa
import pytest

from retention.llm.tokens import WordMemo, split_words, tokenizer_file

#: Made up for the tests: odd spacing, marks, cases and special strings.
TEXTS = [
    "", "  ", "The cat, the CAT.\n\nthe  cat\t", "\x0b a\x0c", "a\xa0b \xa0 c\x1c d\x85", "a ́b J̌ x", "İx İ Σας",
    "<|endoftext|> <|endoftext|>z", "don't 's ' s 12 3　4",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_texts_are_encoded_as_one_by_one(name):
    memo = WordMemo(tokenizer_file(name))
    texts = pa.array(["left out", *TEXTS]).slice(1)
    assert memo.encode_all(texts).to_pylist() == [memo.plain(text) for text in TEXTS]


def test_a_word_that_many_texts_share_is_looked_up_once(monkeypatch):
    memo, asked = WordMemo(tokenizer_file("word_bpe_49k.json")), []
    word = memo._word
    monkeypatch.setattr(memo, "_word", lambda x: asked.append(x) or word(x))
    memo.encode_all(pa.array(["one two one", " two\n", "one"]))
    assert sorted(asked) == ["one", "two"]


def test_words_are_split_at_ascii_white_space_only():
    words, ends = split_words(pa.array(TEXTS))
    found = [words.slice(begin, end - begin).to_pylist() for begin, end in zip(ends, ends[1:])]
    assert found == [[word.decode() for word in text.encode().split()] for text in TEXTS]
