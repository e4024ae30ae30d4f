"""Model jobs: feature table, split, preprocessing, metrics and scoring."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from retention.operators import ml
from retention.plans import ml as jobs
from retention.plans.common import new_store
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.prepare_training_rows, jobs.PREPARE_TRAINING_ROWS_SQL),
    (jobs.write_feature_table, jobs.WRITE_FEATURE_TABLE_SQL),
    (jobs.fit_preprocessing_stats, jobs.FIT_PREPROCESSING_STATS_SQL),
    (jobs.one_hot_vocabulary, jobs.ONE_HOT_VOCABULARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_feature_table_rejects_repeated_keys(spark, odd):
    # The odd tables repeat user rows, so the key check must fail and write nothing.
    with pytest.raises(ValueError):
        jobs.write_feature_table(spark, odd)


def test_split_is_repeatable_and_balanced(spark, sf001):
    a = {r.user_id: r.split for r in jobs.train_test_split_users(spark, sf001).collect()}
    b = {r.user_id: r.split for r in jobs.train_test_split_users(spark, sf001).repartition(3).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.3) <= 3 / math.sqrt(n)


def test_vectors_follow_stats_and_vocabulary(spark, sf001):
    con = duck(sf001)
    stats = {f: (m, s) for f, m, s in con.execute(jobs.FIT_PREPROCESSING_STATS_SQL).fetchall()}
    vocab = {}
    for f, cat, slot in con.execute(jobs.ONE_HOT_VOCABULARY_SQL).fetchall():
        vocab.setdefault(f, {})[cat] = slot
    table = {r["user_id"]: r for r in con.execute(jobs.WRITE_FEATURE_TABLE_SQL).df().to_dict("records")}
    got = {r.user_id: r.features for r in jobs.assemble_feature_vectors(spark, sf001).collect()}
    assert set(got) == set(table)
    for user, vec in list(got.items())[:50]:
        row = table[user]
        want = []
        for c in ml.NUMERIC_INPUTS:
            m, s = stats[c]
            want.append((row[c] - m) / (s if s else 1.0))
        for c in ml.ONE_HOT_INPUTS:
            block = [0.0] * len(vocab[c])
            block[vocab[c][str(row[c])]] = 1.0
            want.extend(block)
        assert vec == pytest.approx(want)


def _brute_metrics(rows):
    """Plain-Python metric definitions on (label, score, prediction) rows."""
    tp = sum(1 for y, p, h in rows if y == 1 and h == 1)
    fp = sum(1 for y, p, h in rows if y == 0 and h == 1)
    tn = sum(1 for y, p, h in rows if y == 0 and h == 0)
    fn = sum(1 for y, p, h in rows if y == 1 and h == 0)
    pos = [p for y, p, _ in rows if y == 1]
    neg = [p for y, p, _ in rows if y == 0]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    pr = 0.0
    for t in sorted({p for _, p, _ in rows}, reverse=True):
        above = [(y, p) for y, p, _ in rows if p >= t]
        gained = sum(1 for y, p, _ in rows if p == t and y == 1)
        pr += gained / len(pos) * sum(y for y, _ in above) / len(above)
    clip = [min(max(p, 1e-15), 1 - 1e-15) for _, p, _ in rows]
    ll = sum(-(y * math.log(c) + (1 - y) * math.log(1 - c)) for (y, _, _), c in zip(rows, clip)) / len(rows)
    prec, rec = tp / (tp + fp), tp / (tp + fn)
    return {"tp": tp, "fp": fp, "tn": tn, "fn": fn, "accuracy": (tp + tn) / len(rows), "precision": prec,
            "recall": rec, "f1": 2 * prec * rec / (prec + rec), "log_loss": ll, "roc_auc": auc, "pr_auc": pr}


def test_trained_model_scores_every_row_and_reloads(spark, sf001):
    store = new_store(spark, "model_laws")
    model, path, train, test = jobs._train(spark, sf001, store, home=store)
    assert train.join(test, "user_id", "inner").count() == 0
    gold = jobs.gold(spark, sf001)
    scored = ml.score(model, gold)
    assert scored.count() == gold.count()
    assert scored.filter(F.col("churn_prediction").isNull()).count() == 0
    reloaded, inputs = jobs._load(store)
    assert inputs == ml.MODEL_INPUTS
    a = sorted(tuple(r) for r in scored.select("user_id", "churn_prediction").collect())
    b = sorted(tuple(r) for r in ml.score(reloaded, gold).select("user_id", "churn_prediction").collect())
    assert a == b
    auc = {r.metric: r.value for r in ml.evaluate(model, test).collect()}["test_roc_auc"]
    assert auc >= 0.6


def test_sql_function_agrees_with_model(spark, sf001):
    by_sql = jobs.score_via_sql_function(spark, sf001)
    by_model = jobs.score_churn_users(spark, sf001)
    key = ["user_id", "email", "creation_date", "last_activity_date"]
    a = sorted(tuple(r) for r in by_sql.select(*key, "churn_prediction").collect())
    b = sorted(tuple(r) for r in by_model.select(*key, "churn_prediction").collect())
    assert a == b


def test_scorer_handles_empty_null_and_unseen_categories(spark):
    # Made-up feature rows: an empty channel, NULL categories and values unseen in training.
    import random as _random

    rng = _random.Random(3)
    cols = ml.MODEL_INPUTS + ["user_id", "churn"]
    rows = []
    for i in range(300):
        rows.append({
            "event_count": rng.randint(0, 30), "gender": rng.randint(0, 1), "total_amount": rng.randint(10, 400),
            "order_count": rng.randint(1, 6), "total_item": rng.randint(1, 12),
            "days_since_last_activity": rng.randint(0, 300), "days_last_event": rng.randint(0, 200),
            "days_since_creation": rng.randint(0, 900), "session_count": rng.randint(0, 9),
            "age_group": rng.randint(0, 10), "channel": rng.choice(["WEBAPP", "MOBILE", "", None]),
            "country": rng.choice(["FR", "USA", "SPAIN"]), "platform": rng.choice(["ios", "android", None]),
            "user_id": f"u{i}", "churn": rng.randint(0, 1),
        })
    schema = ("event_count bigint, gender int, total_amount bigint, order_count bigint, total_item bigint, "
              "days_since_last_activity int, days_last_event int, days_since_creation int, session_count bigint, "
              "age_group int, channel string, country string, platform string, user_id string, churn int")
    train = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    stats = ml.scaling_constants(train)
    model = ml.fit_model(train, stats=stats)
    store = new_store(spark, "scorer_categories")
    model.write().overwrite().save(store.path("m"))
    unseen = spark.createDataFrame([(5, 1, 50, 2, 3, 10, 5, 100, 2, 42, "PIGEON", None, "blackberry", "x1", 0),
                                    (None, None, None, None, None, None, None, None, None, None, None, None, None,
                                     "x2", 1)], schema)
    rows_all = train.unionByName(unseen)
    ml.register_scorer(spark, "predict_categories", ml.export_forest(spark, store.path("m"), model, stats))
    rows_all.createOrReplaceTempView("category_rows")
    args = ", ".join(ml.MODEL_INPUTS)
    by_sql = {r.user_id: r.p for r in spark.sql(f"SELECT user_id, predict_categories({args}) AS p FROM category_rows").collect()}
    by_model = {r.user_id: r.churn_prediction for r in ml.score(model, rows_all).collect()}
    assert by_sql == by_model and len(by_sql) == 302


def test_split_label_rates_and_train_only_fitting(spark, sf001):
    store = new_store(spark, "split_laws")
    model, _, train, test = jobs._train(spark, sf001, store, home=store)
    whole = train.unionByName(test)
    rate = whole.agg(F.avg("churn")).first()[0]
    for part in (train, test):
        n = part.count()
        assert abs(part.agg(F.avg("churn")).first()[0] - rate) <= 4 / math.sqrt(n)
    stored = jobs._load(store)[0]
    fitted = {r.feature: r.mean for r in ml.preprocessing_stats(train).collect()}
    statement = stored.stages[0].getStatement()
    for feature, mean in fitted.items():
        assert repr(mean) in statement  # scaling constants come from training rows only


def test_model_search_chooses_exactly_the_best(spark, sf001):
    rows = jobs.select_best_churn_model(spark, sf001).collect()
    assert len(rows) >= 2 and "random_forest(trees=100,depth=10)" in {r.candidate for r in rows}
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = max(r.validation_roc_auc for r in rows)
    ties = sorted(r.candidate for r in rows if r.validation_roc_auc == best)
    assert chosen[0].candidate == ties[0]
