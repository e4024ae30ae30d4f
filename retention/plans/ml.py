"""Model jobs: training rows, feature table, split, preprocessing, forest,
evaluation, scoring (as a table and as a SQL function) and model search."""

from __future__ import annotations

import hashlib
import json

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import ml
from retention.operators.cleaning import clean_orders
from retention.operators.features import GOLD_COLUMNS, prepare_training_rows as prepare_rows
from retention.operators.profile import drift
from retention.operators.history import PROFILE_FIELDS, current_profiles
from retention.operators.reports import campaign_reach, mrr_at_risk
from retention.operators.stats import order_stats
from retention.plans.common import gold, new_store, start
from retention.plans.gold import CHURN_FEATURES_SQL
from retention.plans.pipeline import refresh_churn_tables
from retention.session import shared_folder
from retention.sources.store import Store
from retention.sources.tables import read_table

TRAINING_COLUMNS = [
    "user_id", "channel", "country", "gender", "age_group", "churn", "order_count", "total_amount", "total_item",
    "last_transaction", "platform", "event_count", "session_count", "days_since_creation",
    "days_since_last_activity", "days_last_event",
]

PREPARE_TRAINING_ROWS_SQL = f"""
SELECT {", ".join(TRAINING_COLUMNS)} FROM ({CHURN_FEATURES_SQL})
WHERE {" AND ".join(c + " IS NOT NULL" for c in TRAINING_COLUMNS)}
"""

WRITE_FEATURE_TABLE_SQL = f"SELECT DISTINCT * FROM ({PREPARE_TRAINING_ROWS_SQL})"

FIT_PREPROCESSING_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS stddev "
    f"FROM ({WRITE_FEATURE_TABLE_SQL})"
    for c in ml.NUMERIC_INPUTS
)

ONE_HOT_VOCABULARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS slot
    FROM (SELECT DISTINCT CAST({c} AS VARCHAR) AS category FROM ({WRITE_FEATURE_TABLE_SQL}) WHERE {c} IS NOT NULL)
    UNION ALL SELECT '{c}', NULL, CAST(count(DISTINCT {c}) AS INTEGER) FROM ({WRITE_FEATURE_TABLE_SQL})"""
    for c in ml.ONE_HOT_INPUTS
)

FEATURE_TABLE = "churn_user_features"
MODEL = "churn_model"


def _feature_table(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Prepared training rows, identical rows once, key-checked, stored and read back."""
    # Kept for the key check and the write, so gold is computed once.
    rows = prepare_rows(gold(spark, folder)).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ml.check_key(rows, "user_id")
        table = store.replace(rows, FEATURE_TABLE)
    finally:
        rows.unpersist()
    store.set_properties(FEATURE_TABLE, {"primary_key": "user_id", "description": ml.FEATURE_TABLE_DESCRIPTION})
    return table


# Bump when the model's inputs or preprocessing change, so older saved models are not loaded.
MODEL_FORMAT = "v2"


def model_home(spark: SparkSession, folder: str) -> Store:
    """Where the current churn model for a data folder is published.

    Scoring jobs load the model from here; training publishes to it.  It
    sits in the shared folder, keyed by the data folder and the model format.
    One writer at a time is assumed.
    """
    key = hashlib.md5(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Store(spark, f"{shared_folder(spark)}/models/churn-{MODEL_FORMAT}-{key}")


def _publish(model: PipelineModel, stats: dict, home: Store) -> None:
    model.write().overwrite().save(home.path(MODEL))
    home.set_properties(MODEL, {"inputs": json.dumps(ml.MODEL_INPUTS), "label": ml.LABEL,
                                "scaling": json.dumps(stats)})


def current_model(spark: SparkSession, folder: str) -> Store:
    """The store holding the published model for ``folder``, training one if there is none."""
    home = model_home(spark, folder)
    if "inputs" not in home.properties(MODEL):
        _train(spark, folder, new_store(spark, "train_churn_forest"), home)
    return home


def _train(spark: SparkSession, folder: str, store: Store, home: Store | None = None):
    """Fit the churn model on the training split and publish it with its input list.

    The feature table is written to ``store``; the model goes to ``home``
    (by default the published location for ``folder``).
    """
    split = ml.with_split(_feature_table(spark, folder, store))
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    stats = ml.scaling_constants(train)
    model = ml.fit_model(train, stats=stats)
    home = home or model_home(spark, folder)
    _publish(model, stats, home)
    return model, home.path(MODEL), train, test


def _load(store: Store) -> tuple[PipelineModel, list[str]]:
    inputs = json.loads(store.properties(MODEL)["inputs"])
    return PipelineModel.load(store.path(MODEL)), inputs


def prepare_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows without identifying and raw time columns, then without incomplete rows."""
    start(spark)
    return prepare_rows(gold(spark, folder))


def write_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table keyed by user_id, replaced and read back."""
    start(spark)
    return _feature_table(spark, folder, new_store(spark, "write_feature_table"))


def train_test_split_users(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 70/30 split of feature-table users by a hash of user_id and seed."""
    start(spark)
    table = _feature_table(spark, folder, new_store(spark, "train_test_split_users"))
    return ml.with_split(table).select("user_id", "split")


def fit_preprocessing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each numeric input over the feature table."""
    start(spark)
    return ml.preprocessing_stats(_feature_table(spark, folder, new_store(spark, "fit_preprocessing_stats")))


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Categories and slots of each one-hot input, with a shared NULL/unseen slot."""
    start(spark)
    return ml.vocabulary(_feature_table(spark, folder, new_store(spark, "one_hot_vocabulary")))


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature-table row as one model input vector (plain array)."""
    start(spark)
    table = _feature_table(spark, folder, new_store(spark, "assemble_feature_vectors"))
    prep = ml.fit_preprocessing(table)
    return prep.transform(table).select("user_id", vector_to_array("features").alias("features"))


def train_churn_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the churn model; score the held-out test rows."""
    start(spark)
    model, _, _, test = _train(spark, folder, new_store(spark, "train_churn_forest"))
    return ml.churn_probability(model, test).select("user_id", "probability", "churn_prediction")


def evaluate_churn_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of the trained churn model."""
    start(spark)
    model, _, _, test = _train(spark, folder, new_store(spark, "evaluate_churn_forest"))
    return ml.evaluate(model, test)


def score_churn_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every gold row with the published model's prediction; the predictions table is replaced."""
    start(spark)
    model, _ = _load(current_model(spark, folder))
    scored = ml.score(model, gold(spark, folder)).select(*GOLD_COLUMNS, "churn_prediction")
    return new_store(spark, "score_churn_users").replace(scored, "churn_prediction")


def report_mrr_at_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the highest month number from users whom the published model predicts to churn."""
    predictions = score_churn_users(spark, folder)
    return mrr_at_risk(clean_orders(read_table(spark, folder, "purchases"), strict=False), predictions)


def _exported(spark: SparkSession, home: Store, model: PipelineModel) -> dict:
    stats = {k: tuple(v) for k, v in json.loads(home.properties(MODEL)["scaling"]).items()}
    return ml.export_forest(spark, home.path(MODEL), model, stats)


def explain_churn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """What drives each churn prediction: the effect of every input against its typical value among the training rows."""
    predicted = score_churn_users(spark, folder).filter(F.col("churn_prediction") == 1)
    home = current_model(spark, folder)
    model, _ = _load(home)
    split = ml.with_split(_feature_table(spark, folder, new_store(spark, "explain_churn_predictions")))
    typical = ml.typical_values(split.filter(F.col("split") == "train"))
    reasons = ml.prediction_reasons(predicted, _exported(spark, home, model), typical)
    return reasons.select("user_id", "input", "probability", "effect", "main_reason")


def retention_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Contact details and revenue of every user predicted to churn, from the latest change or else the latest feed row."""
    predicted = score_churn_users(spark, folder).filter(F.col("churn_prediction") == 1)
    contacts = current_profiles(read_table(spark, folder, "shoppers"), read_table(spark, folder, "shopper_updates"))
    revenue = order_stats(clean_orders(read_table(spark, folder, "purchases"))).select("user_id", "total_amount")
    users = predicted.select("user_id").distinct().join(contacts, "user_id").join(revenue, "user_id", "left")
    return users.select("user_id", *PROFILE_FIELDS, "total_amount")


def report_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How many churners of the test split a campaign reaches, tenth by tenth of the predicted probability."""
    start(spark)
    model, _ = _load(current_model(spark, folder))
    table = ml.with_split(_feature_table(spark, folder, new_store(spark, "report_campaign_reach")))
    scored = ml.churn_probability(model, table.filter(F.col("split") == "test"))
    return campaign_reach(scored.select("user_id", "probability", F.col(ml.LABEL).alias("churn")))


def monitor_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input moved between gold over the given tables and gold after a refresh."""
    start(spark)
    store = new_store(spark, "monitor_feature_drift")
    before = store.replace(gold(spark, folder), "gold_before")
    texts = [c for c in ml.MODEL_INPUTS if c not in ml.NUMERIC_INPUTS]
    return drift(before, refresh_churn_tables(spark, folder), ml.NUMERIC_INPUTS, texts)


def score_via_sql_function(spark: SparkSession, folder: str, function: str = "churn_predict") -> DataFrame:
    """Gold rows scored by the published model exposed as a session SQL function."""
    start(spark)
    home = current_model(spark, folder)
    model, inputs = _load(home)
    ml.register_scorer(spark, function, _exported(spark, home, model))
    store = new_store(spark, "score_via_sql_function")
    view = f"gold_{store.root.rsplit('-', 1)[-1]}"
    gold(spark, folder).createOrReplaceTempView(view)
    args = ", ".join(f"`{c}`" for c in inputs)
    return spark.sql(f"SELECT *, {function}({args}) AS churn_prediction FROM {view}")


def select_best_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate classifiers by validation ROC area on the training split; the best is saved."""
    start(spark)
    store = new_store(spark, "select_best_churn_model")
    split = ml.with_split(_feature_table(spark, folder, store))
    train = split.filter(F.col("split") == "train").drop("split")
    rows, best = ml.select_best(train)
    best.write().overwrite().save(store.path("best_churn_model"))
    return spark.createDataFrame(rows, "candidate string, validation_roc_auc double, chosen boolean")
