"""Named data-quality rules.

A rule is a SQL predicate with a name and an action: ``warn`` rules count
failures and keep every row, ``drop`` rules count failures and remove the
failing rows.  A predicate that evaluates to NULL counts as a failure.

``rule_counts`` counts every rule in a single aggregation; it reads only the
columns the predicates use, so on Parquet input it is a cheap, pruned scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "warn"  # "warn" keeps failing rows, "drop" removes them

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The rules of the churn pipeline, per dataset.
BRONZE_RULES = {
    "churn_users_bronze": [Rule("correct_schema", "_rescued_data IS NULL")],
    "churn_orders_bronze": [Rule("orders_correct_schema", "_rescued_data IS NULL")],
    "churn_app_events": [Rule("correct_schema", "_rescued_data IS NULL")],
}
SILVER_RULES = {
    "churn_users": [Rule("user_valid_id", "id IS NOT NULL", "drop")],
    "churn_orders": [
        Rule("order_valid_id", "id IS NOT NULL", "drop"),
        Rule("order_valid_user_id", "user_id IS NOT NULL", "drop"),
    ],
}

COUNT_SCHEMA = "dataset string, rule string, action string, passed bigint, failed bigint"


def _count_exprs(rules: list[Rule]) -> list[Column]:
    exprs = []
    for i, rule in enumerate(rules):
        exprs.append(F.count_if(rule.passes()).alias(f"p{i}"))
        exprs.append(F.count_if(~rule.passes()).alias(f"f{i}"))
    return exprs


def rule_counts(df: DataFrame, dataset: str, rules: list[Rule]) -> DataFrame:
    """One row per rule with passed and failed row counts, in one pass over ``df``."""
    counts = df.agg(*_count_exprs(rules))
    rows = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"p{i}").alias("passed"),
            F.col(f"f{i}").alias("failed"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*rows)))


def drop_failing(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep only rows that pass every ``drop`` rule."""
    drops = [r.passes() for r in rules if r.action == "drop"]
    if not drops:
        return df
    return df.filter(reduce(lambda a, b: a & b, drops))
