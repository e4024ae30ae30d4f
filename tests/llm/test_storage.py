"""Texts keep every character when they are compressed for a shuffle, and labels are joined without a broadcast.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from retention.llm import toxicity
from retention.llm.storage import deflated, inflated, stored


def test_compressed_texts_are_smaller_and_whole(spark):
    texts = ["", " \n\t", "a\x00b", "Ünï 漢字 🙂", "the quick brown fox and the lazy dog " * 30]
    rows = spark.createDataFrame([(x,) for x in texts], "text string").withColumn("packed", deflated(F.col("text")))
    found = rows.select("text", F.octet_length("packed").alias("size"), inflated(F.col("packed")).alias("again")).collect()
    assert sorted(r["again"] for r in found) == sorted(texts)
    assert max(r["size"] for r in found) < 100


def test_labels_meet_documents_without_a_broadcast(spark, monkeypatch, capsys):
    def recorded(table, name):
        table.explain()
        return stored(table, name)

    monkeypatch.setattr(toxicity, "stored", recorded)
    rows = [(i, None if i == 3 else f"{'vile' if i % 2 else 'fine'} words", "en", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert model.score("vile words") > model.score("fine words")
