"""Bronze to silver cleaning of users and orders.

There are two modes.  ``strict`` builds the training-side silver tables: a fixed
column list, the churn label kept as an int and rows without keys dropped by
the ``drop`` rules.  The lenient mode builds the scoring/report side: every
row is kept, other bronze columns pass through, the label is removed, and the
order's raw time text is kept beside the parsed one.  Both are plain
projections, so they run on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import (
    RAW_DATE_LENIENT,
    RAW_DATE_STRICT,
    cast_int,
    hash_sha1,
    parse_raw_date,
    title_case,
)
from retention.operators.quality import SILVER_RULES, drop_failing

STRICT_USER_COLUMNS = [
    "user_id", "email", "creation_date", "last_activity_date", "firstname", "lastname",
    "address", "channel", "country", "gender", "age_group", "churn",
]
STRICT_ORDER_COLUMNS = ["amount", "order_id", "user_id", "item_count", "creation_date"]


def _user_exprs(strict: bool) -> dict:
    creation_pattern = RAW_DATE_STRICT if strict else RAW_DATE_LENIENT
    return {
        "id": F.col("id").alias("user_id"),
        "email": hash_sha1("email").alias("email"),
        "creation_date": parse_raw_date("creation_date", creation_pattern).alias("creation_date"),
        "last_activity_date": parse_raw_date("last_activity_date").alias("last_activity_date"),
        "firstname": title_case("firstname").alias("firstname"),
        "lastname": title_case("lastname").alias("lastname"),
        "gender": cast_int("gender").alias("gender"),
        "age_group": cast_int("age_group").alias("age_group"),
        "churn": cast_int("churn").alias("churn"),
    }


def clean_users(bronze_users: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename ``id``, pseudonymise the email, parse dates, fix name case, cast numbers.

    In strict mode the columns named in ``keep`` (such as a load id) are
    carried after the fixed column list.
    """
    exprs = _user_exprs(strict)
    if strict:
        kept = drop_failing(bronze_users, SILVER_RULES["churn_users"])
        by_name = {**{c: F.col(c) for c in STRICT_USER_COLUMNS}, **{
            ("user_id" if k == "id" else k): v for k, v in exprs.items()}}
        return kept.select(*[by_name[c] for c in STRICT_USER_COLUMNS], *keep)
    columns = [
        exprs.get(c, F.col(c))
        for c in bronze_users.columns
        if c not in ("churn", "_rescued_data")
    ]
    return bronze_users.select(*columns)


def clean_orders(bronze_orders: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename ``id``, cast amount and item count to int, parse the order time.

    In strict mode the columns named in ``keep`` are carried at the end.
    """
    if strict:
        kept = drop_failing(bronze_orders, SILVER_RULES["churn_orders"])
        return kept.select(
            cast_int("amount").alias("amount"),
            F.col("id").alias("order_id"),
            F.col("user_id"),
            cast_int("item_count").alias("item_count"),
            parse_raw_date("transaction_date").alias("creation_date"),
            *keep,
        )
    renamed = {
        "id": F.col("id").alias("order_id"),
        "amount": cast_int("amount").alias("amount"),
        "item_count": cast_int("item_count").alias("item_count"),
    }
    columns = [renamed.get(c, F.col(c)) for c in bronze_orders.columns if c != "_rescued_data"]
    return bronze_orders.select(
        *columns, parse_raw_date("transaction_date", RAW_DATE_LENIENT).alias("creation_date")
    )
