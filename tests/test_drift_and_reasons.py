"""Drift, reasons for predictions and labelled users against plain definitions.  All rows are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retention.operators import ml, synth
from retention.operators.stats import event_stats
from retention.plans import ml as jobs
from retention.plans.common import gold
from tests.conftest import rows_of


def test_reasons_are_those_of_the_saved_model(spark, sf0001):
    reasons = jobs.explain_churn_predictions(spark, sf0001).collect()
    home = jobs.current_model(spark, sf0001)
    model, _ = jobs._load(home)
    rows = gold(spark, sf0001).persist()
    train = ml.with_split(jobs._feature_table(spark, sf0001, jobs.new_store(spark, "test-reasons"))).filter("split = 'train'")
    table = train.toPandas()
    predicted = [r for r in ml.churn_probability(model, rows).collect() if r["churn_prediction"]]
    assert len(reasons) == 13 * len(predicted)
    times = Counter(r["user_id"] for r in predicted)
    plain = {r["user_id"]: r["probability"] for r in predicted if times[r["user_id"]] == 1}
    for name in ("event_count", "age_group", "country"):
        values = sorted(table[name])
        typical = min(Counter(values).items(), key=lambda x: (-x[1], x[0]))[0] if name == "country" else values[(len(values) - 1) // 2]
        changed = rows.withColumn(name, F.lit(typical).cast(rows.schema[name].dataType))
        usual = {r["user_id"]: r["probability"] for r in ml.churn_probability(model, changed).collect()}
        for r in reasons:
            if r["input"] == name and r["user_id"] in plain:
                assert r["probability"] == pytest.approx(plain[r["user_id"]])
                assert r["effect"] == pytest.approx(plain[r["user_id"]] - usual[r["user_id"]], abs=1e-9)
    for user in plain:
        mine = sorted((-r["effect"], r["input"], r["main_reason"]) for r in reasons if r["user_id"] == user)
        assert [main for *_, main in mine] == [True] + [False] * 12


def test_labels_follow_the_rules_under_any_partitioning(spark):
    def labelled(parts):
        users = synth.generate_users(spark, 0.05, partitions=parts)
        orders = synth.generate_orders(users)
        return synth.draw_churn(users, orders, event_stats(synth.generate_events(orders)))

    table = labelled(3).toPandas()
    assert rows_of(table) == rows_of(labelled(11).toPandas())
    total = sum(synth.cohort_sizes(0.05))
    assert abs(len(table) - 0.678 * total) <= 2 * total**0.5 and table["id"].is_unique
    created = table["creation_date"].str[6:10] + table["creation_date"].str[:2] + table["creation_date"].str[3:5]
    sure = table[(table["country"] == "USA") | (created <= "20231103")]
    others = table.drop(sure.index)
    assert abs(sure["churn"].sum() - 0.85 * len(sure)) <= 1.5 * len(sure) ** 0.5
    assert 0.25 * len(others) - 2 * len(others) ** 0.5 <= others["churn"].sum() <= 0.85 * len(others) + 2 * len(others) ** 0.5
