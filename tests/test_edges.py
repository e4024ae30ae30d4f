"""Edges of dates, times, CSV lines, saves and erasure.  All rows are made up for these tests."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from retention.functions.columns import RAW_DATE_LENIENT, parse_raw_date
from retention.operators.erasure import mention_keys
from retention.operators.snapshots import SnapshotTable
from retention.session import run_folder
from retention.sources.landing import csv_fields, parse_csv_lines
from retention.sources.sinks import read_csv, write_csv
from retention.sources.store import Store


def test_long_hours_and_signed_years_are_no_dates(spark):
    texts = ["01-05-2024 3:04:05", "01-05-2024 003:04:05", "01-05-+12024 03:04:05", "01-05-2024 03:04:05\n"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    parsed = [r[0] for r in rows.select(parse_raw_date("t", RAW_DATE_LENIENT)).collect()]
    assert parsed[0] is not None and parsed[1:] == [None, None, None]


def test_day_counts_do_not_move_with_the_machines_time_zone():
    code = (
        "from retention.session import build_session\n"
        "from retention.functions.columns import as_of_literal, AS_OF\n"
        "from retention.plans.tables import COMPLIANCE_CUTOFF\n"
        "from pyspark.sql import functions as F\n"
        "s = build_session('local[1]')\n"
        "print(s.range(1).select(as_of_literal(AS_OF).cast('string'), F.lit(COMPLIANCE_CUTOFF).cast('string')).first())"
    )
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "Europe/Paris"}, capture_output=True, text=True)
    assert "2024-02-01 00:00:00" in out.stdout and "2016-01-01 03:38:55" in out.stdout, out.stderr[-500:]


def test_very_long_quoted_field(spark):
    line = 'a,"' + 'x""' * 50_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert fields == ["a", 'x"' * 50_000, "b"]


def test_a_repeated_header_name_rescues_that_file_only(spark):
    rows = [("bad", 1, "id,id"), ("bad", 2, "1,2"), ("good", 1, "id,x"), ("good", 2, "3,")]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string").withColumn(
        "landed_at", F.lit("2024-02-01").cast("timestamp_ntz")
    )
    found = {r["source_file"]: (r["id"], r["_rescued_data"]) for r in parse_csv_lines(lines, ["id"]).collect()}
    assert found["good"] == ("3", None) and found["bad"][0] is None and "1,2" in found["bad"][1]


def test_csv_keeps_spaces_at_both_ends(spark):
    rows = spark.createDataFrame([("  a ", " b")], "x string, y string")
    path = run_folder(spark, "csv")
    write_csv(rows, path, 1)
    assert read_csv(spark, path, rows.schema).collect() == rows.collect()


def test_a_save_that_stopped_is_redone_in_place(spark, monkeypatch):
    store = Store(spark, run_folder(spark, "saves"))
    table, rows = SnapshotTable(store, "t"), spark.range(3)

    def stop(*args, **kwargs):
        raise OSError("stopped before the audit row")

    with monkeypatch.context() as patch:
        patch.setattr(store, "append", stop)
        with pytest.raises(OSError):
            table.save(rows, "first")
    assert table.save(rows, "again") == 0
    assert table.as_of_version(0).count() == 3


def test_erased_ids_of_any_shape_and_number_are_found(spark):
    ids = spark.range(20_000).select(F.concat(F.lit("user-"), F.col("id")).alias("id"))
    lines = spark.createDataFrame([(1, "x user-19999 y"), (2, "nobody"), (3, "user-7")], "n int, line string")
    assert {r["n"] for r in mention_keys(lines, "line", ["n"], ids).collect()} == {1, 3}
