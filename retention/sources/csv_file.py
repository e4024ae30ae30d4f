"""Reading one large CSV file in parallel, with line breaks inside quoted fields.

Spark splits a text file into blocks at line ends, but a line end inside
quotes ends no record.  Whether a line starts a record follows from the number
of quotes before it: even outside a quoted field, odd inside.  A first pass
counts quotes per block; running sums over the blocks (one small row each)
tell every block how it starts.  Lines then go to the block in which their
record starts, where records are put together.  No task holds more than a
block and the rest of its last record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retention.sources.landing import RESCUED, csv_fields


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file: block (its first byte), at (increasing in a block), line and its number of quotes."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )


def _block_starts(lines: DataFrame) -> DataFrame:
    """Per block: first_start, its first line that starts a record (null if none), and before, the last earlier
    block with such a line."""
    odd = F.col("quotes") % 2 == 1
    blocks = lines.groupBy("block").agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        (F.sum("quotes") % 2).alias("odd"),
        # In a block that starts inside quotes, the first line with an odd number of them closes the field.
        (F.min(F.when(odd, F.col("at"))) + 1).alias("after_quotes"),
    )
    order = Window.orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1
    start = F.when(inside, F.col("after_quotes")).otherwise(F.col("first"))
    marked = blocks.select(
        "block", F.when(start <= F.col("last"), start).alias("first_start"),
        (F.sum("odd").over(Window.partitionBy(F.lit(0))) % 2 == 1).alias("unclosed"),
    )
    return marked.withColumn("before", F.last(F.when(F.col("first_start").isNotNull(), F.col("block")), True).over(earlier))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of one CSV file as text: block, number (from 1 in each block) and record, without its line end.

    The file is UTF-8 with records ending in LF or CRLF.  A file whose last quoted field is never closed is an
    error, since its record borders are unknown.
    """
    lines = _lines(spark, path)
    home = (
        F.when(F.col("unclosed"), F.raise_error(F.lit(f"unclosed quotes in {path}")).cast("long"))
        .when(F.col("at") >= F.col("first_start"), F.col("block"))
        .otherwise(F.col("before"))
    )
    placed = lines.join(_block_starts(lines), "block").select(home.alias("home"), "block", "at", "line", "quotes")
    order = Window.partitionBy("home").orderBy("block", "at")
    quotes_before = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.withColumn("starts", (quotes_before % 2 == 0).cast("int"))
    numbered = starts.withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    records = numbered.groupBy("home", "number").agg(F.array_join(F.transform(parts, lambda x: x["line"]), "\n").alias("record"))
    return records.select(F.col("home").alias("block"), "number", F.regexp_replace("record", r"\r\z", "").alias("record"))


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of one CSV file with a header line, bound to the columns of ``schema`` by name.

    An empty field is NULL, quoted or not; other text comes back exactly.  Columns that the file lacks are NULL.
    ``_rescued_data`` holds, as JSON, values of the wrong type and of columns that the schema lacks, or under
    ``_raw`` a whole record whose number of fields differs from the header's.  Blank lines between records give
    no row, and neither does an empty file.
    """
    first = _lines(spark, path).filter("block = 0").select(F.regexp_replace("line", r"\r\z", "").alias("line"))
    header = first.select(csv_fields(F.col("line")).alias("names")).first()
    names = header["names"] if header else schema.names
    if len(set(names)) < len(names):
        raise ValueError(f"{path} names a column twice: {names}")
    records = csv_records(spark, path).filter("(block > 0 OR number > 1) AND record <> ''")
    rows = records.select("record", csv_fields(F.col("record")).alias("fields"))
    fits = F.size("fields") == len(names)
    text = {name: F.when(fits, F.nullif(F.get("fields", F.lit(i)), F.lit(""))) for i, name in enumerate(names)}
    typed = {f.name: text.get(f.name, F.lit(None)).try_cast(f.dataType) for f in schema.fields}
    wrong = [
        F.when(value.isNotNull() & typed[name].isNull() if name in typed else value.isNotNull(),
               F.struct(F.lit(name).alias("key"), value.alias("value")))
        for name, value in text.items()
    ]
    found = F.filter(F.array(*wrong), lambda x: x.isNotNull())
    rescued = F.when(~fits, F.to_json(F.create_map(F.lit("_raw"), F.col("record")))).when(
        F.size(found) > 0, F.to_json(F.map_from_entries(found)))
    return rows.select(*[value.alias(name) for name, value in typed.items()], rescued.alias(RESCUED))
