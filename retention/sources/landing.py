"""Parsing landed feed files into bronze rows, with a rescue column.

Landed files are handled as *landed lines*: one row per line with
``source_file``, ``landed_at``, ``line_no`` (1-based) and ``line``.
``read_landed_lines`` builds that shape from a landing folder; tables of that
shape can also be given directly.

JSON lines (users, orders) are parsed with Spark's VARIANT functions, which
keep the JSON kind of every value: a double field takes only JSON numbers, a
boolean only ``true``/``false``, a string any scalar.  Values of the wrong
kind and fields the schema does not list are moved to ``_rescued_data``, a
JSON object of the raw values; a line that is not one JSON object keeps all
fields NULL and is rescued whole under ``_raw``.  Blank lines give no row.

CSV files (events) bind fields to columns by the header name on line 1 of
each file, never by position.  Fields follow RFC 4180 quoting.  Header
columns outside the schema are rescued when non-empty; a line whose field
count differs from its header is rescued whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

LINE_COLUMNS = ["source_file", "landed_at", "line_no", "line"]
META_COLUMNS = ["source_file", "landed_at"]
RESCUED = "_rescued_data"

# One CSV field: a quoted field (quotes doubled inside) or an unquoted run
# without commas.  The look-behind makes each match start after a comma
# without consuming it, so empty fields are found too.
CSV_FIELD = '(?:^|(?<=,))("(?:[^"]|"")*+"|[^,]*)'


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files below ``folder``: path, size and modification time (contents are not read).

    An empty result means the feed has nothing landed.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return listing.select("path", "length", "modificationTime")


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines of every file below ``folder`` (recursively).

    Each file is read whole so that line numbers are exact; landing files
    are expected to be modest in size, as feed drops usually are.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            F.col("value"),
        )
    )
    lines = files.select(
        *META_COLUMNS,
        F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("pos", "line"),
    )
    return lines.select(*META_COLUMNS, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def dated_files(reader, folder: str):
    """Whole files below ``folder``, in subfolders ``source_file=<name>/landed_at=<time>``, from a batch or stream reader."""
    return reader.format("text").option("wholetext", True).schema(
        "value string, source_file string, landed_at timestamp_ntz").load(folder)


def numbered_lines(files: DataFrame) -> DataFrame:
    """Landed lines of whole files (source_file, landed_at, value)."""
    return files.select(
        *META_COLUMNS, F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("pos", "line"),
    ).select(*META_COLUMNS, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def _kind_ok_sql(data_type, kind: str) -> str:
    """SQL testing that a VARIANT kind (as given by schema_of_variant) fits ``data_type``."""
    number = f"({kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR {kind} LIKE 'DECIMAL%')"
    if isinstance(data_type, DoubleType):
        return number
    if isinstance(data_type, BooleanType):
        return f"({kind} = 'BOOLEAN')"
    if isinstance(data_type, StringType):
        return f"({number} OR {kind} IN ('STRING', 'BOOLEAN'))"
    raise TypeError(f"unsupported bronze field type {data_type}")


def json_fields(bronze_schema: StructType) -> StructType:
    """The JSON fields of a bronze schema: everything but file metadata and rescue."""
    return StructType([f for f in bronze_schema.fields if f.name not in META_COLUMNS + [RESCUED]])


def json_object(line: Column) -> Column:
    """The line as a map of field name to VARIANT value; NULL unless it is one JSON object."""
    return F.try_parse_json(line).try_cast("map<string, variant>")


def parse_json_lines(lines: DataFrame, fields: StructType, keep: tuple[str, ...] = (),
                     any_kind: frozenset[str] = frozenset()) -> DataFrame:
    """Bronze rows (``fields``, source_file, landed_at, _rescued_data) from JSON lines.

    Columns named in ``keep`` (such as ``line_no``) are passed through at the end.  String fields named in
    ``any_kind`` also take objects and lists, as JSON text.
    """
    parsed = lines.filter(~is_blank(F.col("line"))).select(
        *LINE_COLUMNS, *[c for c in keep if c not in LINE_COLUMNS], json_object(F.col("line")).alias("_obj")
    )
    columns = []
    for f in fields.fields:
        value = f"try_element_at(_obj, '{f.name}')"
        ok = F.expr(_kind_ok_sql(f.dataType, f"schema_of_variant({value})"))
        typed = F.when(ok, F.expr(f"try_variant_get({value}, '$', '{f.dataType.simpleString()}')"))
        if f.name in any_kind:
            typed = typed.when(F.expr(f"schema_of_variant({value}) <> 'VOID'"), F.expr(f"to_json({value})"))
        columns.append(typed.alias(f.name))

    # Rescue a field when it is unknown, or non-null and of the wrong kind.
    kind = "schema_of_variant(v)"
    cases = " ".join(
        f"WHEN name = '{f.name}' THEN "
        + ("false" if f.name in any_kind else f"NOT ({kind} = 'VOID' OR {_kind_ok_sql(f.dataType, kind)})")
        for f in fields.fields
    )
    rescued_map = F.expr(f"map_filter(_obj, (name, v) -> CASE {cases} ELSE true END)")
    rescued = (
        F.when(F.col("_obj").isNull(), F.to_json(F.create_map(F.lit("_raw"), F.col("line"))))
        .when(F.size(rescued_map) > 0, F.to_json(rescued_map))
    )
    return parsed.select(*columns, *META_COLUMNS, rescued.alias(RESCUED), *keep)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted (RFC 4180)."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def parse_csv_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Bronze rows (``columns`` as text, source_file, landed_at, _rescued_data) from CSV files.

    The header (line 1 of each file) is joined to the file's data lines; a
    file's lines are keyed by its name and landing time.  Adaptive execution
    splits the data side if one file holds a large share of the lines.
    """
    keys = ["source_file", "landed_at"]
    headers = lines.filter(F.col("line_no") == 1).select(*keys, csv_fields(F.col("line")).alias("_header"))
    data = lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line"))).select(
        *keys, "line", csv_fields(F.col("line")).alias("_fields")
    )
    joined = data.join(headers, keys, "inner")
    # A header that repeats a name cannot bind fields, so all lines of its file are rescued.
    fits = (F.size("_fields") == F.size("_header")) & (F.size(F.array_distinct("_header")) == F.size("_header"))
    record = F.when(fits, F.map_from_arrays("_header", "_fields"))
    known = F.array(*[F.lit(c) for c in columns])
    extra = F.map_filter(record, lambda k, v: ~F.array_contains(known, k) & (v != F.lit("")))
    rescued = (
        F.when(~fits, F.to_json(F.create_map(F.lit("_raw"), F.col("line"))))
        .when(F.size(extra) > 0, F.to_json(extra))
    )
    values = [F.nullif(F.try_element_at(record, F.lit(c)), F.lit("")).alias(c) for c in columns]
    return joined.select(*values, *keys, rescued.alias(RESCUED))
