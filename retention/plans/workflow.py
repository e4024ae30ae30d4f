"""The scheduled churn job end to end.

1. refresh the bronze, silver and gold tables (``ChurnPipeline.refresh``);
2. rebuild the feature table and retrain the model, or load the saved one;
3. score every gold customer and replace the predictions table;
4. refresh the seven reports from orders, gold and the predictions.

Each step writes its tables to the store, so a later step (or a rerun after
a failure) starts from stored results instead of recomputing lineage.
"""

from __future__ import annotations

import json
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import ml, reports
from retention.operators.cleaning import clean_orders
from retention.operators.features import prepare_training_rows
from retention.plans.common import new_store, start
from retention.plans.ml import FEATURE_TABLE, MODEL
from retention.plans.pipeline import ChurnPipeline
from retention.sources.store import Store


def run_workflow(spark: SparkSession, folder: str, store: Store, retrain: bool = True) -> DataFrame:
    steps = []

    def timed(name, fn):
        t0 = time.time()
        out = fn()
        steps.append((name, out.count() if isinstance(out, DataFrame) else int(out), time.time() - t0))
        return out

    pipeline = ChurnPipeline(spark, folder, store)
    gold = timed("refresh_tables", pipeline.refresh)

    def features():
        rows = prepare_training_rows(gold).dropDuplicates()
        ml.check_key(rows, "user_id")
        table = store.replace(rows, FEATURE_TABLE)
        store.set_properties(FEATURE_TABLE, {"primary_key": "user_id", "description": ml.FEATURE_TABLE_DESCRIPTION})
        return table

    if retrain or not store.properties(MODEL):
        table = timed("feature_table", features)
        train = ml.with_split(table).filter(F.col("split") == "train").drop("split")

        def fit():
            stats = ml.scaling_constants(train)
            model = ml.fit_model(train, stats=stats)
            model.write().overwrite().save(store.path(MODEL))
            store.set_properties(MODEL, {"inputs": json.dumps(ml.MODEL_INPUTS), "scaling": json.dumps(stats)})
            return train

        timed("train_model", fit)
    model = PipelineModel.load(store.path(MODEL))
    predictions = timed("score_customers", lambda: store.replace(ml.score(model, gold), "churn_prediction"))

    orders = clean_orders(pipeline.bronze["orders"].read(), strict=False)
    users = pipeline.silver("users")
    events = pipeline.bronze["events"].read()
    report_jobs = {
        "report_total_mrr": lambda: reports.total_mrr(orders),
        "report_mrr_at_risk": lambda: reports.mrr_at_risk(orders, predictions),
        "report_customers_at_risk": lambda: reports.customers_at_risk(predictions),
        "report_customer_tenure": lambda: reports.customer_tenure(gold),
        "report_events_by_platform": lambda: reports.events_by_platform(events, users),
        "report_churn_by_channel": lambda: reports.churn_by_channel(predictions),
        "report_churn_by_country": lambda: reports.churn_by_country(predictions),
    }
    for name, build in report_jobs.items():
        timed(name, lambda build=build, name=name: store.replace(build(), name))
    return spark.createDataFrame(steps, "step string, rows bigint, seconds double")


def churn_workflow_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, retrain, score and report; one row per step with its output rows and time."""
    start(spark)
    return run_workflow(spark, folder, new_store(spark, "churn_workflow_run"))
