"""Reading landing folders, listing files and evolving bronze schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retention.plans.common import new_store
from retention.plans.ingest import bronze_feed
from retention.sources.landing import list_files, read_landed_lines


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_landed_lines_keep_order_blanks_and_numbers(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # Made-up feed files: one with a blank line and no trailing newline, one with CRLF endings.
    _write(root, "users/2024/02/01/a.json", '{"id":"x1"}\n\n{"id":"x2"}')
    _write(root, "users/2024/02/02/b.json", '{"id":"x3"}\r\n{"id":"x4"}\r\n')
    lines = read_landed_lines(spark, root).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.source_file), []).append((r.line_no, r.line))
    assert sorted(by_file["a.json"]) == [(1, '{"id":"x1"}'), (2, ""), (3, '{"id":"x2"}')]
    assert sorted(by_file["b.json"]) == [(1, '{"id":"x3"}'), (2, '{"id":"x4"}')]
    files = list_files(spark, root).collect()
    assert len(files) == 2 and all(f.length > 0 for f in files)


def test_evolved_schema_parses_new_field_instead_of_rescuing(spark, odd):
    store = new_store(spark, "evolve_load")
    plain = bronze_feed(spark, odd, store, "orders")
    # A made-up landed orders line with a field the bronze table does not have.
    landed = spark.createDataFrame(
        [("landing/orders/new/x.json", None, 1, '{"id":"o-1","user_id":"u-1","amount":5.0,"coupon":"C1"}')],
        "source_file string, landed_at timestamp_ntz, line_no int, line string",
    ).withColumn("landed_at", F.lit("2024-02-03 00:00:00").cast("timestamp_ntz"))
    evolved = plain.evolve(StructType([StructField("coupon", StringType(), True)]))
    evolved.load(landed)
    table = evolved.read()
    new = table.filter(F.col("id") == "o-1").first()
    assert new.coupon == "C1" and new._rescued_data is None
    assert table.filter(F.col("id") != "o-1").filter(F.col("coupon").isNotNull()).count() == 0

    other = bronze_feed(spark, odd, new_store(spark, "no_evolve_load"), "orders")
    other.load(landed)
    row = other.read().filter(F.col("id") == "o-1").first()
    assert "coupon" not in other.read().columns and '"coupon":"C1"' in row._rescued_data
