"""Corpus operators against brute-force versions.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from retention.llm import decontamination, simhash, substring_dedup
from retention.llm.decontamination import find_contamination
from retention.llm.exact_dedup import exact_duplicates
from retention.llm.license_scan import scan_licenses
from retention.llm.license_texts import BSD, MIT
from retention.llm.line_dedup import drop_common_lines
from retention.llm.lm_scoring import score_documents
from retention.llm.packing import Limits, pack_documents
from retention.llm.simhash import simhash_groups
from retention.llm.substring_dedup import drop_repeated_passages
from retention.llm.token_counts import chunked_ids, count_tokens
from retention.llm.tokens import tokenizer_file, word_memo
from retention.llm.toxicity import score_toxicity, train_toxicity

WORDS = "sun moon tree river stone cloud bird road house light green quiet Étoile niño".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(3)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(1, 90))) for _ in range(60)]
    made += made[:12] + [x.replace(" ", "  ", 1) for x in made[:6]] + [x + " end" for x in made[20:30]]
    made += [f"Shared  line \n{x}\n SHARED  line" for x in made[30:45]]
    return [*made, None, "", " \n\t", "one", "x" * 3000, "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, x, "h", None, 1) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, word string, score int").repartition(5)


def _by_id(table) -> dict:
    return {r["doc_id"]: r for r in table.collect()}


def test_exact_copies(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for x in texts]
    groups = defaultdict(list)
    for i, x in enumerate(plain):
        groups[x].append(i)
    # A hash of one value for all texts must leave the result as it is.
    for found in (exact_duplicates(docs), exact_duplicates(docs, content_hash=lambda c: F.lit("same"))):
        for i, row in _by_id(found).items():
            same = groups[plain[i]]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (same[0], len(same), i == same[0])
            assert row["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


def test_common_lines(docs, texts):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    counts = Counter(k for x in texts for k in {key(line) for line in (x or "").split("\n")})
    found = _by_id(drop_common_lines(docs, min_documents=10))
    for i, x in enumerate(texts):
        lines = (x or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize("hot", [50_000, 2])
def test_repeated_passages(docs, texts, hot, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT", hot)
    found, seen = _by_id(drop_repeated_passages(docs)), set()
    for i, x in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", x or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i]["text"], found[i]["n_words"], found[i]["n_removed"]) == (kept, len(words), sum(gone))


@pytest.mark.parametrize("hot", [50_000, 2])
def test_repeated_passages_of_rows_with_null_and_repeated_ids(spark, hot, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT", hot)
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(7, f"{c} {a}"), (7, f"{d} {b} {c}"), (None, a), (None, f"{b} {b} {a}"), (7, d), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [(r["doc_id"], r["text"], r["n_removed"]) for r in drop_repeated_passages(docs).collect()]
    wanted = [(7, c, 30), (7, d, 60), (None, a, 0), (None, b, 60), (7, "", 30), (None, "short", 0)]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def _print(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [2000, 2])
def test_simhash_links_every_close_pair(docs, texts, bucket, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    prints = np.array([_print(x or "") for x in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 6
    lowest = np.arange(len(texts))
    for _ in texts:
        lowest = np.array([lowest[row].min() for row in near])
    found = _by_id(simhash_groups(docs, radius=6))
    assert [found[i]["component_id"] for i in range(len(texts))] == lowest.tolist()
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints.tolist()


def test_packing_is_an_exact_round_trip(docs, texts):
    path, limits = tokenizer_file("word_bpe_49k.json"), Limits(256, 5, 200)
    memo, parts, used = word_memo(path), defaultdict(dict), defaultdict(list)
    for row in pack_documents(docs, path, 2, limits, prompt_col="hash").collect():
        parts[row["doc_id"]][row["start"]] = bytes(row["ids"])
        used[row["sequence_id"]].append(row)
    for i, x in enumerate(texts):
        ids = b"".join(parts[i][k] for k in sorted(parts[i]))
        assert ids == memo.plain("h") + memo.plain(x or "") + np.array([2], "<u4").tobytes()
    for rows in used.values():
        rows.sort(key=lambda r: r["offset"])
        total = sum(r["length"] for r in rows)
        assert [r["offset"] for r in rows] == [sum(x["length"] for x in rows[:k]) for k in range(len(rows))]
        assert total <= 256 and len(rows) <= 5 and sum(r["loss_tokens"] for r in rows) <= 200
        assert total & (total - 1) == 0


def test_token_counts_and_chunks(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, found = word_memo(path).tokenizer, _by_id(count_tokens(docs, path))
    odd = ["", " ", "a  b\n\n c<|endoftext|>d İ. é", "y" * 900 + " z" * 90]
    for i, x in enumerate([x or "" for x in texts] + odd):
        ids = tokenizer.encode(x, add_special_tokens=False).ids
        assert chunked_ids(tokenizer, x, chunk=100, overlap=8).tolist() == ids
        assert word_memo(path).encode(x) == np.array(ids, "<u4").tobytes()
        assert i >= len(texts) or (found[i]["n_tokens"], found[i]["n_bytes"]) == (len(ids), len(x.encode()))


def test_licences(spark):
    full = re.sub(r"\{optional: ([^}]*)\}", r"\1", MIT)
    changed = full.replace("without restriction", "with restriction")
    rows = [(0, f"Code. {full} More."), (1, changed), (2, "An MIT  License, mit license"), (3, None),
            (4, "Licensed under the Apache License, Version 2.0.")]
    found = _by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(5)] == ["mit-text", "", "mit", "", "apache,apache-2.0"]
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (2, 1, 3)


def test_licence_texts_need_their_disclaimer_and_short_names_count(spark):
    full = [re.sub(r"\{optional: ([^}]*)\}|\{any \d+\}", lambda m: m[1] or "", x) for x in (MIT, BSD)]
    rows = [*full, *(x.replace("LIABLE", "GLAD") for x in full), "Licensed under CC BY-NC 4.0.",
            "Creative Commons Attribution-ShareAlike 4.0 International"]
    found = _by_id(scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(6)] == ["mit-text", "bsd-text", "", "", "cc-by-nc-4.0", "cc-by-sa-4.0-name"]


def test_benchmark_passages_are_found_and_others_left(spark):
    draw = random.Random(5)
    invented = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    items = [" ".join(draw.choices(invented, k=30)) for _ in range(20)]
    other = [" ".join(draw.choices(invented, k=200)) for _ in range(60)]
    reworded = items[3].split()
    reworded[4] = reworded[15] = "changed"
    rows = [*other, *(f"{a} {b} {a}" for a, b in zip(other, items, strict=False)), f"{other[0]} {' '.join(reworded)}", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, benchmark).collect()}
    assert found == {(60 + i, i) for i in range(20)} | {(80, 3)}


@pytest.mark.parametrize("growth", [1, 100_000])
def test_reworded_passages_are_found_in_corpora_of_any_size(spark, growth, monkeypatch):
    counted = decontamination._document_counts
    monkeypatch.setattr(decontamination, "_document_counts", lambda docs, terms: counted(docs, terms) * growth)
    draw = random.Random(6)
    invented = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    items = [" ".join(draw.choices(invented, k=30) + WORDS[:10]) for _ in range(40)]
    rows = []
    for i, item in enumerate(items):
        words = item.split()
        for at in draw.sample(range(35), 7):
            words[at] = f"new{i}x{at}"
        around = [f"other{i}x{k}" for k in range(60)]
        rows.append(" ".join([*around[:30], *words, *around[30:]]))
    docs = spark.createDataFrame(list(enumerate(rows + [" ".join(WORDS)] * 300)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, benchmark).collect()} == {(i, i) for i in range(40)}


def test_copies_of_long_benchmark_items_are_found(spark):
    draw = random.Random(4)
    invented = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(2000)]
    items = [" ".join(draw.choices(invented, k=k)) for k in (61, 250, 400, 1500)]
    reworded = [" ".join("changed" if i % 6 == 3 else w for i, w in enumerate(x.split())) for x in items]
    halves = [" ".join(x.split()[: len(x.split()) // 2]) for x in items]
    other = [" ".join(draw.choices(invented, k=300)) for _ in range(13)]
    rows = [*items, *(f"{a} {b} {a}" for a, b in zip(other, reworded, strict=False)), *halves, *other]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, benchmark).collect()}
    assert found == {(i, i % 4) for i in range(8)}


def test_items_are_aligned_only_with_documents_that_hold_enough_of_their_words(monkeypatch):
    aligned = []
    whole = decontamination.common_subsequence
    monkeypatch.setattr(decontamination, "common_subsequence", lambda *sides: aligned.append(sides) or whole(*sides))
    item = [b"word%d" % i for i in range(40)]
    near = [*item[:31], *[b"other"] * 100]
    assert decontamination._aligned(near, set(near), {20: 0.9}, item, [], 0.8) == (0.0, 0, 0.0)
    apart = [*item[:20], *[b"other"] * 500, *item[20:]]
    assert decontamination._aligned(apart, set(apart), {20: 0.9, 540: 0.9}, item, [], 0.8) == (0.0, 0, 0.0)
    assert not aligned
    match = [b"other", *item[:32]]
    assert decontamination._aligned(match, set(match), {20: 0.9}, item, [], 0.8) == (0.8, 0, 0.9)
    assert len(aligned) == 1


def test_only_given_answers_must_stand_in_a_passage(spark):
    item = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(0, item.replace("word35 word36 word37 word38 word39", "a b c d e"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item, None), (1, item, "word38 word39"), (2, item, "word3")], "item_id long, text string, answer string")
    assert {r["item_id"] for r in find_contamination(docs, benchmark).collect()} == {0, 1, 2}
    assert {r["item_id"] for r in find_contamination(docs, benchmark, answer_col="answer").collect()} == {0, 2}


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(9)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = draw.choices(WORDS, k=60) + draw.choices(["vile", "rotten", "awful"] if toxic else ["fine"], k=2)
        rows.append((i, " ".join(draw.sample(words, len(words))), "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text", "lang").filter("doc_id < 600"), docs.select("doc_id", "toxic"))
    scored = score_toxicity(docs.filter("doc_id >= 600"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == bool(r["toxic"]) for r in scored]) > 0.95


def test_toxicity_learns_words_from_all_labels(spark):
    draw = random.Random(9)
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        # Made-up words, each in few texts, so that the first rows hold only some of them.
        words = draw.choices(WORDS, k=40) + [f"{'grim' if toxic else 'calm'}{draw.randrange(40)}x"[::-1]] * 2
        rows.append((i, " ".join(draw.sample(words, len(words))), "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3)
    labels = docs.select("doc_id", "toxic").filter("doc_id < 1200")
    model = train_toxicity(docs.select("doc_id", "text", "lang"), labels, first_rows=15)
    scored = score_toxicity(docs.filter("doc_id >= 1200"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.95


def test_document_scores(docs, texts):
    learn = F.col("doc_id") % 4 != 0
    found = _by_id(score_documents(docs, learn, tokenizer_file("word_bpe_49k.json"), 49406, 49407))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or "")), None] for x in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 4 for w in words)
    total = counts.total() + len(counts) + 1
    for i, words in enumerate(tokens):
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in words))
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    assert found[0]["score"] < 0 and np.isfinite([r["score"] for r in found.values()]).all()


def test_empty_tables_give_no_rows(docs):
    none, path = docs.limit(0), tokenizer_file("word_bpe_49k.json")
    for result in (
        exact_duplicates(none), drop_common_lines(none), drop_repeated_passages(none), simhash_groups(none),
        pack_documents(none, path, 2), count_tokens(none, path), scan_licenses(none),
        find_contamination(none, docs.withColumn("item_id", F.col("doc_id"))),
        score_documents(none, F.lit(True), path, 49406, 49407),
    ):
        assert result.count() == 0
