"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Texts without the lines found in at least `min_documents` documents: (id, text, n_lines, n_dropped).

    Lines are compared without ASCII white space at their ends and with A-Z as a-z; a compared line of fewer
    than `min_chars` characters always stays.  The lines that stay keep their order and spelling.

    Lines are hashed to 128 bits and counted once per document, in the tasks that read them first, so a line
    of every document costs one row per task.  What is joined is a position and a hash per line; Spark splits
    the join where one line is very common.

    A null text counts as one empty line.  Each input row is a document and gives one row, repeated rows
    included; an empty table gives none, and other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("none")), F.lit("\n"), text))
    texts = docs.select(F.col(id_col), text.alias("text"), row.alias("row"))
    lines = texts.select("row", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(ASCII_SPACES)), UPPER, LOWER)
    lines = lines.select("row", "position", F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key))).alias("hash"))

    in_document = F.array_distinct(
        F.transform(
            F.split(text, "\n"), lambda x: F.unhex(F.md5(F.translate(F.btrim(x, F.lit(ASCII_SPACES)), UPPER, LOWER)))
        )
    )
    common = (
        docs.select(F.explode(in_document).alias("hash"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("hash", F.lit(True).alias("common"))
    )
    flags = (
        lines.join(common, "hash", "left")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("position", F.coalesce("common", F.lit(False)).alias("common")))).alias("flags"))
        .filter(F.exists("flags", lambda x: x["common"]))
    )
    kept = F.array_join(F.zip_with(F.split("text", "\n"), "flags", lambda x, flag: F.when(~flag["common"], x)), "\n")
    return texts.join(flags, "row", "left").select(
        F.col(id_col),
        F.when(F.col("flags").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("flags").isNull(), 0).otherwise(F.size(F.filter("flags", lambda x: x["common"]))).cast("long").alias("n_dropped"),
    )
