"""Landing-to-bronze jobs checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from retention.plans import ingest as jobs
from retention.plans.common import new_store
from retention.sources.landing import csv_fields

JSON_TYPES = {
    "users": {"id": "s", "firstname": "s", "lastname": "s", "email": "s", "address": "s", "channel": "s",
              "country": "s", "creation_date": "s", "last_activity_date": "s", "gender": "d",
              "age_group": "d", "churn": "b", "coupon": "s"},
    "orders": {"user_id": "s", "id": "s", "transaction_date": "s", "item_count": "d", "amount": "d"},
}
EVENT_COLUMNS = ["user_id", "event_id", "platform", "date", "action", "session_id", "url"]
TABLE = {"users": "shoppers", "orders": "purchases", "events": "app_actions"}


def _scalar_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def parse_json_line(line: str, types: dict):
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(types), {"_raw": line}
    values, rescued = [], {}
    for name, t in types.items():
        v = obj.get(name)
        ok = v is None or (
            (t == "d" and isinstance(v, (int, float)) and not isinstance(v, bool))
            or (t == "b" and isinstance(v, bool))
            or (t == "s" and not isinstance(v, (dict, list)))
        )
        if not ok:
            rescued[name] = v
            values.append(None)
        elif v is None:
            values.append(None)
        else:
            values.append(float(v) if t == "d" else v if t == "b" else _scalar_text(v))
    for k, v in obj.items():
        if k not in types:
            rescued[k] = v
    return values, (rescued or None)


def expected_bronze(folder: str, feed: str):
    con = duckdb.connect()
    base = con.execute(f"SELECT * FROM read_parquet('{folder}/{TABLE[feed]}.parquet')").fetchall()
    names = {r[0] for r in con.execute(f"SELECT DISTINCT source_file FROM read_parquet('{folder}/{TABLE[feed]}.parquet')").fetchall()}
    lines = con.execute(
        f"SELECT source_file, landed_at, line_no, line FROM read_parquet('{folder}/feed_lines.parquet') "
        f"WHERE feed = '{feed}' ORDER BY source_file, line_no").fetchall()
    rows = [tuple(r) + (None,) for r in base]
    headers = {}
    for source, landed, no, line in lines:
        if source in names:
            continue
        if feed == "events" and no == 1:
            headers[source] = next(csv.reader([line]))
    for source, landed, no, line in lines:
        if source in names or not line.strip():
            continue
        if feed == "events":
            if no == 1:
                continue
            header = headers[source]
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                rows.append((None,) * 7 + (source, landed, {"_raw": line}))
                continue
            rec = dict(zip(header, fields))
            extra = {k: v for k, v in rec.items() if k not in EVENT_COLUMNS and v != ""}
            rows.append(tuple((rec.get(c) or None) for c in EVENT_COLUMNS) + (source, landed, extra or None))
        else:
            values, rescued = parse_json_line(line, JSON_TYPES[feed])
            rows.append(tuple(values) + (source, landed, rescued))
    return rows


def _key(row):
    return tuple((x is None, json.dumps(x, sort_keys=True, default=str)) for x in row)


@pytest.mark.parametrize("feed", ["users", "orders", "events"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bronze_equals_plain_python_reading(spark, request, which, feed):
    folder = request.getfixturevalue(which)
    job = {"users": jobs.ingest_users_bronze, "orders": jobs.ingest_orders_bronze,
           "events": jobs.ingest_events_bronze}[feed]
    got = [tuple(r) for r in job(spark, folder).collect()]
    got = [r[:-1] + ((json.loads(r[-1]) if r[-1] is not None else None),) for r in got]
    want = expected_bronze(folder, feed)
    assert len(got) == len(want)
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_rerun_adds_nothing_and_uncommitted_load_is_invisible(spark, odd):
    store = new_store(spark, "rerun")
    first = jobs.ingest(spark, odd, store, "orders")
    n = first.read().count()
    again = jobs.bronze_feed(spark, odd, store, "orders")
    assert again.load(jobs.landed_lines(spark, odd, "orders"))["load_id"] is None
    assert again.read().count() == n
    # A load that stopped before its commit is never read.
    store.overwrite_partition(again.base.limit(3).withColumn("_rescued_data", F.lit("x")),
                              again.name, "load_id", 99)
    assert again.read().count() == n


@pytest.mark.parametrize("line", [
    'a,b,c', ',,a', 'a,', '', '"x,y",z', '"he said ""hi""",2', '"",""', 'a,"",b', ',',
])
def test_csv_fields_match_python_csv(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).collect()[0][0]
    want = next(csv.reader([line]), [""])
    assert got == (want or [""])


def test_rescue_report_lists_every_rescued_json_line(spark, odd):
    rows = jobs.rescue_bad_records(spark, odd).collect()
    expected = 0
    con = duckdb.connect()
    for feed in ("users", "orders"):
        lines = con.execute(f"SELECT line FROM read_parquet('{odd}/feed_lines.parquet') WHERE feed = '{feed}'").fetchall()
        expected += sum(1 for (line,) in lines if line.strip() and parse_json_line(line, JSON_TYPES[feed])[1])
    assert len(rows) == expected > 0


def test_quality_counts_cover_every_rule(spark, odd):
    rows = {(r.dataset, r.rule): r for r in jobs.quality_rule_counts(spark, odd).collect()}
    assert set(rows) == {
        ("churn_users_bronze", "correct_schema"), ("churn_orders_bronze", "orders_correct_schema"),
        ("churn_app_events", "correct_schema"), ("churn_users", "user_valid_id"),
        ("churn_orders", "order_valid_id"), ("churn_orders", "order_valid_user_id")}
    users = jobs.ingest_users_bronze(spark, odd)
    r = rows[("churn_users", "user_valid_id")]
    assert r.passed + r.failed == users.count()
    assert r.failed == users.filter("id IS NULL").count()


def test_full_refresh_takes_latest_landing_per_name(spark, odd):
    out = {(r.feed, r.source_file): r for r in jobs.full_refresh_feeds(spark, odd).collect()}
    con = duckdb.connect()
    for feed in ("users", "orders", "events"):
        redelivered = con.execute(
            f"SELECT DISTINCT source_file FROM read_parquet('{odd}/feed_lines.parquet') WHERE feed = '{feed}' "
            f"AND source_file IN (SELECT source_file FROM read_parquet('{odd}/{TABLE[feed]}.parquet'))").fetchall()
        for (name,) in redelivered:
            lines = con.execute(
                f"SELECT count(*) FROM read_parquet('{odd}/feed_lines.parquet') WHERE feed = '{feed}' "
                f"AND source_file = '{name}' AND trim(line) <> '' {'AND line_no > 1' if feed == 'events' else ''}"
            ).fetchone()[0]
            assert out[(feed, name)].rows == lines


def test_landed_file_listing(spark, odd):
    rows = jobs.list_landed_files(spark, odd).collect()
    unloaded = [r for r in rows if not r.loaded]
    assert unloaded and all(r.feed in ("users", "orders", "events") for r in unloaded)
    con = duckdb.connect()
    n_lines = con.execute(f"SELECT count(*) FROM read_parquet('{odd}/feed_lines.parquet')").fetchone()[0]
    n_bronze = sum(con.execute(f"SELECT count(*) FROM read_parquet('{odd}/{t}.parquet')").fetchone()[0]
                   for t in TABLE.values())
    assert sum(r.records for r in rows) == n_lines + n_bronze


def _python_inferred(folder):
    con = duckdb.connect()
    lines = con.execute(f"SELECT feed, line_no, line FROM read_parquet('{folder}/feed_lines.parquet')").fetchall()
    kinds = {}
    for feed, no, line in lines:
        if feed == "events":
            if no == 1:
                for name in next(csv.reader([line])):
                    kinds.setdefault((feed, name), set()).add("str")
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            kind = ("null" if v is None else "bool" if isinstance(v, bool)
                    else "num" if isinstance(v, (int, float)) else "str")
            kinds.setdefault((feed, k), set()).add(kind)
    out = {}
    for key, ks in kinds.items():
        ks = ks - {"null"}
        out[key] = "double" if ks == {"num"} else "boolean" if ks == {"bool"} else "string"
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inferred_schema_equals_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.feed, r.column_name): r.data_type for r in jobs.infer_feed_schema(spark, folder).collect()}
    assert got == _python_inferred(folder)


def test_evolved_schema_adds_only_new_columns(spark, odd):
    rows = jobs.evolve_feed_schema(spark, odd).collect()
    inferred = _python_inferred(odd)
    for r in rows:
        table = spark.read.parquet(f"{odd}/{TABLE[r.feed]}.parquet")
        if r.is_new:
            assert r.column_name not in table.columns and r.column_name != "_rescued_data"
            assert inferred[(r.feed, r.column_name)] == r.data_type
        else:
            assert r.column_name in table.columns + ["_rescued_data"]
    assert {(r.feed, r.column_name) for r in rows if r.is_new} == {
        k for k in inferred if k[1] not in spark.read.parquet(f"{odd}/{TABLE[k[0]]}.parquet").columns}
