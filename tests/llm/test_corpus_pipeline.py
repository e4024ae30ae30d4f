"""The corpus pipeline on a small folder.  All texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
from retention.llm.storage import stored


def test_documents_with_null_and_repeated_ids_are_treated_like_others(spark, tmp_path):
    draw = random.Random(8)
    invented = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]
    a, b, c, d, e, leaked = (" ".join(draw.sample(invented, 80)) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (4, c), (None, c), (3, f"{c} "), (9, d), (9, e), (9, a), (None, leaked), (5, leaked[:200])]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    item = " ".join(leaked.split()[:28])
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, str(tmp_path)), name.replace(" ", "-"))
    wanted = [(9, a), (None, b), (3, f"{c} "), (9, d), (9, e)]
    assert sorted([(r["doc_id"], r["text"]) for r in left.collect()], key=str) == sorted(wanted, key=str)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {None, 3, 9}


def test_columns_of_any_name_and_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string, lang string, row string, score string, document int, first int"
    for name, rows in (("some", [(1, "one two", "en", "r", "s", 3, 4), (2, None, None, None, None, None, None)]), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        left = spark.read.parquet(f"{folder}/documents.parquet")
        for step, stage in corpus_pipeline.STAGES[:-1]:
            left = stored(stage(spark, left, folder), step.replace(" ", "-"))
        assert sorted([tuple(r)[:-1] for r in left.collect()], key=str) == sorted(rows, key=str)
        assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {r[0] for r in rows}
