"""Churn model: feature table, split, preprocessing, forest, scoring.

Training rows stay distributed throughout: preprocessing statistics are one
aggregation, the vocabularies are distinct values, and the forest is MLlib's.
Only fitted constants (ten means and deviations, category lists, tree nodes)
reach the driver.

Preprocessing, fitted on training rows only:

* numeric inputs -> ``(x - mean) / stddev`` with the population deviation; a
  NULL becomes the mean (so 0); a zero or missing deviation divides by 1;
* one-hot inputs -> their text, indexed alphabetically (by code point) with
  one extra slot shared by NULL and unseen values, then one-hot encoded;
* all blocks are assembled into one vector: ten numbers, then the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from retention.functions import forest_eval
from retention.functions.columns import key_uniform
from retention.operators.metrics import classifier_metrics
from retention.operators.profile import describe

# Model inputs, in the order the model uses them.
NUMERIC_INPUTS = [
    "event_count", "gender", "total_amount", "order_count", "total_item",
    "days_since_last_activity", "days_last_event", "days_since_creation", "session_count", "age_group",
]
ONE_HOT_INPUTS = ["age_group", "channel", "country", "event_count", "gender", "order_count", "platform", "session_count"]
MODEL_INPUTS = NUMERIC_INPUTS + [c for c in ONE_HOT_INPUTS if c not in NUMERIC_INPUTS]
LABEL = "churn"
SEED = 42
CATEGORY_PREFIX = "="
FEATURE_TABLE_DESCRIPTION = "churn features per user"


# ---------------------------------------------------------------------------
# Feature table and split
# ---------------------------------------------------------------------------

def check_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is non-NULL and unique (one aggregation)."""
    row = df.agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
    ).collect()[0]
    if row["nulls"]:
        raise ValueError(f"{row['nulls']} rows have a NULL {key}")
    if row["rows"] != row["keys"]:
        raise ValueError(f"{row['rows'] - row['keys']} rows repeat a {key}")


def with_split(df: DataFrame, key: str = "user_id", seed: int = SEED, test_share: float = 0.3) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of the key and seed only."""
    return df.withColumn(
        "split", F.when(key_uniform(key, seed, "split") < test_share, "test").otherwise("train")
    )


def sample_by_key(df: DataFrame, fraction: float, key: str = "user_id", seed: int = SEED) -> DataFrame:
    """Rows whose key hash falls below ``fraction``: repeatable under any partitioning."""
    return df.filter(key_uniform(key, seed, "sample") < fraction)


# ---------------------------------------------------------------------------
# Preprocessing statistics and vocabularies (distributed)
# ---------------------------------------------------------------------------

def preprocessing_stats(train: DataFrame, inputs: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """(feature, mean, stddev): mean and population deviation of the non-NULL values."""
    agg = train.agg(*[
        e for c in inputs for e in (
            F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"),
        )
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("stddev"))
        for c in inputs
    ])
    return agg.select(F.inline(rows))


def vocabulary(train: DataFrame, inputs: list[str] = ONE_HOT_INPUTS) -> DataFrame:
    """(feature, category, slot): distinct values as text by code point, then a NULL slot."""
    values = None
    for c in inputs:
        part = train.select(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
        values = part if values is None else values.unionByName(part)
    distinct = values.filter(F.col("category").isNotNull()).distinct()
    ranked = distinct.withColumn(
        "slot", (F.row_number().over(Window.partitionBy("feature").orderBy("category")) - 1).cast("int")
    )
    unknown = ranked.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("slot")).select(
        "feature", F.lit(None).cast("string").alias("category"), "slot"
    )
    empty = F.lit(0)
    seen = ranked.select("feature").distinct()
    missing = (
        train.sparkSession.createDataFrame([(c,) for c in inputs], "feature string")
        .join(seen, "feature", "left_anti")
        .select("feature", F.lit(None).cast("string").alias("category"), empty.cast("int").alias("slot"))
    )
    return ranked.unionByName(unknown).unionByName(missing)


# ---------------------------------------------------------------------------
# Model building
# ---------------------------------------------------------------------------

def _scaler_sql(stats: dict[str, tuple[float | None, float | None]]) -> str:
    parts = []
    for c in NUMERIC_INPUTS:
        mean, sd = stats[c]
        if mean is None:
            expr = "CAST(0.0 AS DOUBLE)"
        else:
            divisor = sd if sd not in (None, 0.0) and not math.isnan(sd) else 1.0
            expr = f"coalesce((CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({divisor!r}), CAST(0.0 AS DOUBLE))"
        parts.append(f"{expr} AS `n_{c}`")
    # Category text gets a one-character prefix: MLlib rejects an empty category
    # name, and a common prefix keeps the alphabetical order.
    parts += [f"concat('{CATEGORY_PREFIX}', CAST(`{c}` AS STRING)) AS `c_{c}`" for c in ONE_HOT_INPUTS]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def scaling_constants(train: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population deviation) of each numeric input over ``train``."""
    return {r["feature"]: (r["mean"], r["stddev"]) for r in preprocessing_stats(train).collect()}


def fit_preprocessing(train: DataFrame, stats: dict | None = None) -> PipelineModel:
    """Fit scaling constants and vocabularies on ``train``; output column ``features``."""
    stats = stats or scaling_constants(train)
    sql = SQLTransformer(statement=_scaler_sql(stats))
    prepared = sql.transform(train)
    indexer = StringIndexer(
        inputCols=[f"c_{c}" for c in ONE_HOT_INPUTS], outputCols=[f"i_{c}" for c in ONE_HOT_INPUTS],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    ).fit(prepared)
    encoder = OneHotEncoder(
        inputCols=[f"i_{c}" for c in ONE_HOT_INPUTS], outputCols=[f"o_{c}" for c in ONE_HOT_INPUTS],
        dropLast=False,
    ).fit(indexer.transform(prepared))
    assembler = VectorAssembler(
        inputCols=[f"n_{c}" for c in NUMERIC_INPUTS] + [f"o_{c}" for c in ONE_HOT_INPUTS], outputCol="features"
    )
    return PipelineModel(stages=[sql, indexer, encoder, assembler])


def forest(seed: int = SEED) -> RandomForestClassifier:
    """The churn forest: 100 trees, depth at most 10, sqrt of the inputs per split.

    Node ids are cached per row (the same trees, fewer passes over the
    data); with a checkpoint directory set, that cache is checkpointed every
    ten iterations, so a lost executor does not replay the whole lineage.
    """
    return RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, numTrees=100, maxDepth=10,
        featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, checkpointInterval=10,
    )


def training_layout(train: DataFrame, key: str = "user_id") -> DataFrame:
    """Training rows dealt out by a hash of the key, sorted, in as many partitions as the session shuffles into.

    MLlib draws bootstrap samples per partition, so the order of the input
    must not change the model: the same rows and shuffle settings give the same one.
    """
    return train.repartition(key).sortWithinPartitions(key)


def fit_model(train: DataFrame, classifier=None, stats: dict | None = None) -> PipelineModel:
    """Preprocessing and a classifier fitted together on ``train`` as one model."""
    prep = fit_preprocessing(train, stats)
    labelled = training_layout(train).withColumn(LABEL, F.col(LABEL).cast("double"))
    fitted = (classifier or forest()).fit(prep.transform(labelled))
    return PipelineModel(stages=[*prep.stages, fitted])


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``probability`` (of churn 1) and ``churn_prediction`` (probability > 0.5)."""
    missing = [c for c in MODEL_INPUTS if c not in df.columns]
    if missing:
        raise ValueError(f"model inputs missing: {missing}")
    scored = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *[df[c] for c in df.columns],
        p.alias("probability"),
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("churn_prediction"),
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Every row of ``df`` with an int ``churn_prediction`` (never NULL)."""
    return churn_probability(model, df).drop("probability")


def evaluate(model: PipelineModel, test: DataFrame, prefix: str = "test_") -> DataFrame:
    """Held-out metrics of ``model`` on ``test`` (positive class 1)."""
    scored = churn_probability(model, test).select(
        F.col(LABEL).alias("label"), F.col("probability").alias("score"), F.col("churn_prediction").alias("prediction")
    )
    return classifier_metrics(scored, prefix=prefix)


# ---------------------------------------------------------------------------
# Candidate search
# ---------------------------------------------------------------------------

def candidates() -> dict:
    """Classifier settings tried by the model search, by name."""
    return {
        "gbt(iter=30,depth=4)": GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=30, maxDepth=4, seed=SEED),
        "logistic_regression(reg=0.01)": LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=0.01),
        "random_forest(trees=100,depth=10)": forest(),
        "random_forest(trees=50,depth=5)": RandomForestClassifier(
            featuresCol="features", labelCol=LABEL, numTrees=50, maxDepth=5, featureSubsetStrategy="sqrt", seed=SEED,
            cacheNodeIds=True),
    }


def select_best(train: DataFrame, validation_share: float = 0.2):
    """Fit each candidate on part of ``train`` and score the rest by exact ROC area.

    Returns (rows of (candidate, validation_roc_auc, chosen), chosen model).
    The best area wins; ties go to the first name by code point.
    """
    part = train.withColumn("_v", key_uniform("user_id", SEED, "validation") < validation_share)
    fit_rows, val_rows = part.filter(~F.col("_v")).drop("_v"), part.filter(F.col("_v")).drop("_v")
    results, models = [], {}
    for name, clf in sorted(candidates().items()):
        model = fit_model(fit_rows, clf)
        metrics = {r["metric"]: r["value"] for r in evaluate(model, val_rows, prefix="").collect()}
        results.append((name, metrics["roc_auc"]))
        models[name] = model
    best = sorted(results, key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))[0][0]
    rows = [(name, auc, name == best) for name, auc in results]
    return rows, models[best]


# ---------------------------------------------------------------------------
# The model as a SQL function
# ---------------------------------------------------------------------------

def export_forest(spark: SparkSession, model_path: str, model: PipelineModel, stats: dict) -> dict:
    """Constants needed to score without MLlib: scaling, vocabularies and tree nodes.

    ``stats`` are the scaling constants the model was fitted with.  Tree
    nodes are read from the saved model; their number is bounded by
    trees x 2^(depth+1), so the export is small whatever the data size.
    """
    _, indexer, _, _, rf = model.stages
    stage_dir = f"{model_path}/stages/{len(model.stages) - 1}_{rf.uid}/data"
    nodes = spark.read.parquet(stage_dir).select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cut"),
        F.col("nodeData.split.numCategories").alias("categories"),
    ).toPandas()
    trees = []
    for _, t in nodes.groupby("treeID"):
        t = t.sort_values("id")
        size = int(t["id"].max()) + 1
        left = np.full(size, -1)
        right = np.full(size, -1)
        feature = np.zeros(size, dtype=int)
        threshold = np.zeros(size)
        categorical = np.zeros(size, dtype=bool)
        left_values: list[set] = [set() for _ in range(size)]
        prob = np.zeros(size)
        for row in t.itertuples(index=False):
            i = int(row.id)
            counts = np.asarray(row.stats, dtype=float)
            prob[i] = counts[1] / counts.sum() if counts.sum() > 0 and len(counts) > 1 else 0.0
            left[i], right[i] = int(row.left), int(row.right)
            if left[i] >= 0:
                feature[i] = int(row.feature)
                if int(row.categories) > 0:
                    categorical[i] = True
                    left_values[i] = set(float(v) for v in row.cut)
                else:
                    threshold[i] = float(row.cut[0])
        trees.append((left, right, feature, threshold, categorical, left_values, prob))
    return {
        "stats": stats,
        "labels": [[label[len(CATEGORY_PREFIX):] for label in ls] for ls in indexer.labelsArray],
        "trees": trees,
    }


def register_scorer(spark: SparkSession, name: str, export: dict) -> None:
    """Register ``name(<13 model inputs>)`` returning the int churn prediction.

    A vectorised (Arrow-batched) pandas UDF evaluates the exported forest;
    the export is captured once in the function's closure and shipped with it.
    """
    # Ship the evaluator by value so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(forest_eval)

    @F.pandas_udf(IntegerType())
    def churn_predict(*cols: pd.Series) -> pd.Series:
        batch = dict(zip(MODEL_INPUTS, cols))
        x = forest_eval.input_matrix(export, batch, NUMERIC_INPUTS, ONE_HOT_INPUTS)
        return pd.Series((forest_eval.probability(export, x) > 0.5).astype("int32"))

    spark.udf.register(name, churn_predict)


# ---------------------------------------------------------------------------
# Reasons for a prediction
# ---------------------------------------------------------------------------

def typical_values(train: DataFrame) -> dict:
    """The lower median of each number and the most frequent text (ties: the first) of each other model input."""
    texts = [c for c in MODEL_INPUTS if c not in NUMERIC_INPUTS]
    typical = {r["feature"]: r["p50"] for r in describe(train, NUMERIC_INPUTS).collect()}
    for c in texts:
        top = train.filter(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first()
        typical[c] = top[0] if top else None
    return typical


def prediction_reasons(scored: DataFrame, export: dict, typical: dict) -> DataFrame:
    """``scored`` once per model input: (..., input, probability, effect, main_reason).

    The effect is by how much the probability falls when only that input is typical.  All variants of a row are
    evaluated next to the row, over the exported forest.  Stored rows are small and lie in few files, so they are
    first dealt out to all cores.
    """
    cloudpickle.register_pickle_by_value(forest_eval)
    owner = forest_eval.column_owners(export, MODEL_INPUTS, NUMERIC_INPUTS, ONE_HOT_INPUTS)
    usual = forest_eval.input_matrix(export, {c: pd.Series([typical[c]]) for c in MODEL_INPUTS}, NUMERIC_INPUTS, ONE_HOT_INPUTS)[0]

    @F.pandas_udf("array<double>")
    def variants(*cols: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(cols[0]), 1000):
            part = {name: col.iloc[at : at + 1000] for name, col in zip(MODEL_INPUTS, cols)}
            x = forest_eval.input_matrix(export, part, NUMERIC_INPUTS, ONE_HOT_INPUTS)
            found.extend(forest_eval.changed_probabilities(export, x, usual, owner))
        return pd.Series(found, dtype=object)

    dealt = scored.repartition(4 * scored.sparkSession.sparkContext.defaultParallelism)
    rows = dealt.withColumn("_p", variants(*[F.col(c) for c in MODEL_INPUTS]))
    effects = F.array(*[
        F.struct(F.lit(c).alias("input"), (F.col("_p")[0] - F.col("_p")[i]).alias("effect"))
        for i, c in sorted(enumerate(MODEL_INPUTS, 1), key=lambda x: x[1])
    ])
    largest = F.array_max(F.transform("_effects", lambda e: e["effect"]))
    main = F.filter("_effects", lambda e: e["effect"] == F.col("_largest"))[0]["input"]
    named = rows.withColumn("_effects", effects).withColumn("_largest", largest).withColumn("_main", main)
    return named.select(*scored.columns, F.col("_p")[0].alias("probability"), "_main", F.inline("_effects")).select(
        *scored.columns, "input", "probability", "effect", (F.col("input") == F.col("_main")).alias("main_reason"))
