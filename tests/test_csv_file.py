"""One CSV file read by many tasks, with record borders that do not depend on where it is split."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from retention.sources.csv_file import read_csv_file

SCHEMA = StructType().add("id", StringType()).add("note", StringType()).add("size", DoubleType()).add("ok", BooleanType())


def _file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "customers.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


@pytest.fixture
def block_size(spark):
    """Sets the size of the blocks that files are split into."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, str(size)) for name in names]
    for name, value in before.items():
        spark.conf.set(name, value)


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\n\r') else text


@pytest.mark.parametrize("size", [7, 64, 1000, 10_000_000])
def test_records_do_not_depend_on_the_blocks(spark, block_size, size):
    draw = random.Random(3)
    # Made-up notes from pieces that are hard to split.
    pieces = ["a", " ", "\n", "\r", "\r\n", '"', '""', ",", "\\", "é", "\n\n", '",', '"\n"']
    notes = ["".join(draw.choices(pieces, k=draw.randrange(9))) for _ in range(40)]
    notes += ["long\n" * 60, '"' * 50, "\n"]
    lines = ["ok,note,id"] + [f"true,{_quoted(note)},{i}" for i, note in enumerate(notes)]
    path = _file("\n".join(lines) + "\n")
    with open(path, encoding="utf-8", newline="") as handle:
        assert [row[1] for row in csv.reader(handle)][1:] == notes
    block_size(size)
    rows = read_csv_file(spark, path, SCHEMA).collect()
    assert sorted((int(r["id"]), r["note"], r["size"], r["ok"], r["_rescued_data"]) for r in rows) == [
        (i, note or None, None, True, None) for i, note in enumerate(notes)
    ]


def test_one_file_uses_many_tasks(spark, block_size):
    path = _file("id\n" + "x\n" * 10_000)
    block_size(1000)
    assert spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions() > 10
    assert read_csv_file(spark, path, SCHEMA).count() == 10_000


def test_values_that_do_not_fit_are_rescued(spark):
    path = _file('id,size,more\r\n1,2.5,\r\n2,big,"x,y"\r\n\r\n3,1\r\n"","",""')
    rows = read_csv_file(spark, path, SCHEMA).collect()
    assert sorted((r["id"] or "", r["size"], r["_rescued_data"]) for r in rows if r["id"] or not r["_rescued_data"]) == [
        ("", None, None), ("1", 2.5, None), ("2", None, '{"size":"big","more":"x,y"}'),
    ]
    assert [r["_rescued_data"] for r in rows if not r["id"] and r["_rescued_data"]] == ['{"_raw":"3,1"}']


def test_empty_file_unclosed_quotes_and_repeated_names(spark):
    assert read_csv_file(spark, _file(""), SCHEMA).count() == 0
    assert read_csv_file(spark, _file("id,note\n"), SCHEMA).count() == 0
    with pytest.raises(PySparkException, match="unclosed quotes"):
        read_csv_file(spark, _file('id,note\n1,"never closed\n2,x\n'), SCHEMA).collect()
    with pytest.raises(ValueError, match="twice"):
        read_csv_file(spark, _file("id,id\n1,2\n"), SCHEMA)
