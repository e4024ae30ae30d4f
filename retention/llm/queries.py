"""Corpus jobs: each applies one operator, with production settings, to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.bpe_stream import encode_texts
from retention.llm.decontamination import find_contamination
from retention.llm.exact_dedup import exact_duplicates
from retention.llm.line_dedup import drop_common_lines
from retention.llm.license_scan import scan_licenses
from retention.llm.lm_scoring import score_documents
from retention.llm.packing import pack_documents
from retention.llm.simhash import simhash_groups
from retention.llm.substring_dedup import drop_repeated_passages
from retention.llm.token_counts import count_tokens
from retention.llm.tokens import tokenizer_file
from retention.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which piece of which document fills which place of which 4096-token training sequence."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    counts = count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines are shared by ten or more documents, and a digest of the rest."""
    kept = drop_common_lines(_table(spark, folder, "documents"), min_documents=10, min_chars=1)
    return kept.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, folder, "documents"), shingle=3, radius=3)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and wordings in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a network that never sees the held-out third of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words belong to 20-word windows seen earlier, and a digest of the rest."""
    kept = drop_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model that has not learnt from the held-out seventh."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(
        docs, learn=~held_out, tokenizer=tokenizer_file("word_bpe_49k.json"), start_id=49406, end_id=49407
    )
    return scores.withColumn("held_out", held_out)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    docs = _table(spark, folder, "documents")
    texts = encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), decoded_col="text")
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
