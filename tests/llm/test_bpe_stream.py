"""Streaming BPE against the tokenizers library.  All texts are made up for these tests."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retention.llm.bpe_stream import PART_CHARS, Transducer, decode_ids, encode_texts, sufficient_lookahead
from retention.llm.token_counts import chunked_ids
from retention.llm.tokens import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
# The last ones are letters in newer versions of Unicode only, a control character and parts of special tokens.
SCRAPS = ["a", "the", " ", "  ", "\n", "'s", "'", "é", "中文", "२", "1", "🙂", "...", "՘", "\x1c", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def codec():
    return Transducer(PATH)


def test_random_texts(codec, library):
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(SCRAPS, k=draw.randint(0, 25)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(np.array(ids, np.int32)) == text


def test_ids_that_split_characters(codec, library):
    draw = random.Random(6)
    for _ in range(1000):
        ids = [draw.choice([draw.randrange(256), draw.randrange(50257)]) for _ in range(10)]
        assert codec.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)
    assert codec.decode(np.array([10**6])) == ""


def test_pieces_longer_than_a_part(codec, library):
    draw = random.Random(7)
    for text in ("中文字符的長文本" * 2000, " " * 9001, "".join(draw.choices("theandingofzxq", k=30_000)), "x ՘" * 30_000):
        assert len(text) > PART_CHARS
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_chunks_of_texts_without_spaces(library):
    draw = random.Random(9)
    for letters in ("中文字符的長文本", "abcdefgh", "éàüß中"):
        text = "".join(draw.choices(letters, k=12_000))
        ids = library.encode(text, add_special_tokens=False).ids
        assert chunked_ids(library, text, chunk=1500, overlap=100).tolist() == ids


def _merged(text: str, merges: list[tuple[str, str]]) -> list[str]:
    """BPE as defined: every merge of the list in order, from left to right."""
    tokens = list(text)
    for a, b in merges:
        at = 0
        while at + 1 < len(tokens):
            if (tokens[at], tokens[at + 1]) == (a, b):
                tokens[at : at + 2] = [a + b]
            at += 1
    return tokens


def test_no_text_after_the_lookahead_changes_a_token():
    draw = random.Random(8)
    for _ in range(150):
        known, merges = ["a", "b", "c"], []
        while len(merges) < 7:
            a, b = draw.choices(known, k=2)
            if a + b not in known:
                merges.append((a, b))
                known.append(a + b)
        reach = sufficient_lookahead(merges)
        for _ in range(40):
            text, more = "".join(draw.choices("abc", k=25)), "".join(draw.choices("abc", k=6))
            stable, end = [], 0
            for token in _merged(text, merges):
                end += len(token)
                stable += [token] if end <= len(text) - reach else []
            assert _merged(text + more, merges)[: len(stable)] == stable


def test_lists_out_of_order_are_refused():
    with pytest.raises(ValueError):
        sufficient_lookahead([("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError):
        Transducer(tokenizer_file("word_bpe_49k.json"))


def test_tables(spark, library):
    # Null and empty texts, repeated rows, a very long text, and columns named like those of the result.
    texts = [None, "", "one two", "one two", "a b " * 50_000]
    docs = spark.createDataFrame([(i // 2, x, [1], "n") for i, x in enumerate(texts)], "doc_id long, text string, ids array<int>, n string")
    back = decode_ids(encode_texts(docs, PATH), PATH).collect()
    want = sorted((i // 2, x or "") for i, x in enumerate(texts))
    assert sorted((r["doc_id"], r["text"]) for r in back) == want
    assert all(r["ids"] == library.encode(r["text"], add_special_tokens=False).ids for r in back)
    at_once = encode_texts(docs, PATH, decoded_col="again").collect()
    assert sorted((r["doc_id"], r["again"]) for r in at_once) == want
    assert decode_ids(encode_texts(docs.limit(0), PATH), PATH).collect() == []


def test_settings_are_read_from_the_file(tmp_path):
    with open(PATH, encoding="utf-8") as file:
        settings = json.load(file)
    settings["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(settings), encoding="utf-8")
    with pytest.raises(ValueError):
        Transducer(str(tmp_path / "other.json"))
