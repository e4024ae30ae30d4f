"""Profile versions and the reports built on them, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections import defaultdict

import pytest
from retention.operators.reports import campaign_reach
from retention.plans import reports, tables
from retention.plans.common import strict_users
from retention.sources.tables import read_table


def _title(text):
    return None if text is None else " ".join(w[:1].upper() + w[1:].lower() for w in text.split(" "))


def _cleaned(row):
    email = None if row["email"] is None else hashlib.sha1(row["email"].encode()).hexdigest()
    return (email, _title(row["firstname"]), _title(row["lastname"]), row["address"], row["channel"], row["country"])


def _changes(spark, folder):
    found = defaultdict(dict)
    for r in read_table(spark, folder, "shopper_updates").filter("id is not null").collect():
        at = r["changed_at"]
        if at not in found[r["id"]] or found[r["id"]][at]["change_seq"] < r["change_seq"]:
            found[r["id"]][at] = r
    return found


@pytest.mark.parametrize("rows", [
    [(f"u{i}", (i * 7 % 11) / 11, int(i % 3 == 0)) for i in range(47)], [("a", 0.5, 1), ("b", 0.5, 0), ("c", 0.9, 0)], [("a", 0.1, 0)], []])
def test_campaign_reach(spark, rows):
    table = spark.createDataFrame(rows, "user_id string, probability double, churn int")
    tenths, total = defaultdict(list), sum(r[2] for r in rows)
    for rank, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        tenths[math.ceil(10 * rank / len(rows))].append(row)
    wanted, churners, seen = [], 0, 0
    for k, some in sorted(tenths.items()):
        churners, seen = churners + sum(r[2] for r in some), seen + len(some)
        reached = churners / total if total else None
        lift = pytest.approx(reached * len(rows) / seen) if total else None
        wanted.append((k, len(some), sum(r[2] for r in some), min(r[1] for r in some), reached, lift))
    assert [tuple(r) for r in campaign_reach(table).collect()] == wanted
