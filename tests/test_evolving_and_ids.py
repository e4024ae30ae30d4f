"""Folders whose schema grows, ids that last and gold that follows changes.  All feed lines are made up for these tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from retention.operators.incremental import withdrawn_files
from retention.operators.keys import LastingIds, assign_identity
from retention.plans.common import new_store
from retention.plans.ingest import bronze_feed, ingest, load_evolving_folders


def _land(spark, root, feed, name, day, lines):
    rows = [(n, line, name, f"2024-02-{day:02} 00:00:00") for n, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "n int, line string, source_file string, landed_at string").coalesce(1)
    ordered = table.sortWithinPartitions("source_file", "landed_at", "n").drop("n")
    ordered.write.mode("append").partitionBy("source_file", "landed_at").text(f"{root}/{feed}")


def test_new_fields_fill_columns_in_this_and_later_loads(spark, sf0001):
    store = new_store(spark, "test-evolving")
    landing = store.path("landing")
    _land(spark, landing, "users", "new/a.json", 1, [
        json.dumps({"id": "u1", "tier": {"level": 2}, "points": 5}), "", json.dumps({"id": "u2", "tier": "gold", "gender": "x"})])
    _land(spark, landing, "orders", "new/o.json", 1, [json.dumps({"user_id": "u1", "id": "o1", "amount": 20})])
    _land(spark, landing, "events", "new/e.csv", 1, ["referrer,user_id,event_id", "mail,u1,e1", ",u2,e2"])

    def counts():
        found = load_evolving_folders(spark, sf0001, landing, store).collect()
        assert len(found) == len({(r["feed"], r["source_file"], r["column_name"]) for r in found})
        return {(r["feed"], r["source_file"], r["column_name"]): r["filled"] for r in found}

    first = counts()
    assert [first["users", "new/a.json", c] for c in ("source_file", "id", "tier", "points", "gender", "_rescued_data")] == [2, 2, 2, 1, 0, 1]
    assert (first["events", "new/e.csv", "referrer"], first["events", "new/e.csv", "event_id"]) == (1, 2)
    assert {n for (feed, name, column), n in first.items() if column in ("tier", "points", "referrer") and not name.startswith("new/")} == {0}
    assert counts() == first

    # A later load of any kind finds the recorded columns, and their kind stays.
    _land(spark, landing, "users", "new/b.json", 2, [json.dumps({"id": "u3", "points": "many", "tier": [1], "extra": True})])
    second = counts()
    assert [second["users", "new/b.json", c] for c in ("points", "tier", "extra", "_rescued_data")] == [0, 1, 1, 1]
    users = bronze_feed(spark, sf0001, store, "users").read()
    assert [r[0] for r in users.filter("id in ('u1', 'u2', 'u3')").orderBy("id").select("tier").collect()] == ['{"level":2}', "gold", "[1]"]
    assert dict(users.dtypes)["points"] == "double"


def test_ids_last_and_are_never_given_again(spark):
    store = new_store(spark, "test-ids")
    ids = LastingIds(store, "ids", "user_id")

    def add(names, load):
        table = spark.createDataFrame([(n,) for n in names], "user_id string")
        ids.add(table, [F.col("user_id")], load)
        return {r["user_id"]: (r["number"], r["first_load"]) for r in ids.read().collect()}

    assert add(["b", "a"], 1) == {"a": (1, 1), "b": (2, 1)}
    assert add(["a", "b"], 2) == {"a": (1, 1), "b": (2, 1)}
    # Load 3 stopped after it had written its numbers but before its entry in the log.
    store.overwrite_partition(spark.createDataFrame([("z", 3)], "user_id string, number bigint"), "ids", "first_load", 3)
    third = add(["d", "b", "c"], 3)
    assert third == {"a": (1, 1), "b": (2, 1), "c": (3, 3), "d": (4, 3)}
    assert add(["x"], 3) == third
    # Users of load 3 are removed; their numbers stay taken.
    store.overwrite_partition(spark.createDataFrame([], "user_id string, number bigint"), "ids", "first_load", 3)
    assert add(["e", "c"], 4) == {"a": (1, 1), "b": (2, 1), "c": (5, 4), "e": (6, 4)}


def test_withdrawn_files(spark):
    names = ["a.json", "a-resend.json", "b-resend.json", "c.csv", "c-resend.csv", "d.json", "d-resend.csv", "a-resend.json"]
    found = withdrawn_files(spark.createDataFrame([(n,) for n in names], "source_file string")).collect()
    assert sorted(r[0] for r in found) == ["a-resend.json", "c-resend.csv"]
