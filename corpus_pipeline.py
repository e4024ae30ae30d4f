"""From raw documents to packed training sequences: five stages, each stored before the next one reads it.

The first stage numbers the rows in a last column, whose name no column of the documents has.  The next stages tell
documents apart by that number, so documents that share an id, or have none, are treated like all others.  Null and
empty texts are texts like others: all but one of them go as copies.  Other columns, whatever their names, are passed
on as they are.  An empty table passes all stages without a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.decontamination import find_contamination
from retention.llm.exact_dedup import exact_duplicates
from retention.llm.packing import pack_documents
from retention.llm.simhash import simhash_groups
from retention.llm.storage import stored
from retention.llm.tokens import tokenizer_file
from retention.llm.toxicity import rejected, score_toxicity, train_toxicity

#: Documents that go to a Python worker at once; more only cost memory.
BATCH_DOCUMENTS = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, numbered; the network learns from all labels."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs.select("doc_id", "text", "lang"), labels)
    number = "row"
    while number in docs.columns:
        number = f"_{number}"
    # The document lies in one column meanwhile, beyond the reach of the score's name.
    whole = docs.select("text", "lang", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    kept = score_toxicity(whole, model).filter(~rejected(model))
    return kept.select("document.*", F.monotonically_increasing_id().alias(number))


def _keyed(docs: DataFrame) -> DataFrame:
    """Number, id and text of numbered documents: all that the stages decide by."""
    return docs.select(F.col(f"`{docs.columns[-1]}`").alias("row"), "doc_id", "text")


def _first_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document with the smallest id of each group (row, group); one without an id only if no other has one."""
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = _keyed(docs).drop("text").join(groups, "row").groupBy("group").agg(F.min(place).alias("first"))
    return docs.join(first.select(F.col("first.row").alias(docs.columns[-1])), docs.columns[-1], "left_semi").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    groups = exact_duplicates(_keyed(docs), id_col="row")
    return _first_of_each(docs, groups.select("row", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = simhash_groups(_keyed(docs), shingle=3, radius=3, id_col="row")
    return _first_of_each(docs, groups.select("row", F.col("component_id").alias("group")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = find_contamination(_keyed(docs), benchmark, id_col="row").select(F.col("row").alias(docs.columns[-1]))
    return docs.join(leaks, docs.columns[-1], "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of 4096-token sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
