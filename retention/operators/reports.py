"""The churn and revenue reports over orders, gold and predictions.

Revenue reports pre-aggregate orders per (user, month) before anything else,
so the plans shuffle at most one row per user and month from each map task,
whatever the skew of the order stream.  Periods:

* ``month_number`` -- the highest month number (1-12) over all orders, every
  year of that month counting (so on data spanning years it sums every such month);
* ``calendar_month`` -- the latest (year, month) present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.operators.ordered import running_sum

PERIODS = ("month_number", "calendar_month")
MOVEMENTS = ("MRR", "new_mrr", "returned_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr")


def _period_key(ts: Column, period: str) -> Column:
    if period == "month_number":
        return F.month(ts)
    if period == "calendar_month":
        return F.year(ts) * 100 + F.month(ts)
    raise ValueError(f"unknown period {period!r}; use one of {PERIODS}")


def _latest_period_sum(per_period: DataFrame, value: str, alias: str) -> DataFrame:
    """From (period, value) rows pick the value of the highest period, / 1000."""
    return per_period.agg(
        (F.max_by(value, "period") / F.lit(1000.0)).cast("double").alias(alias)
    )


def total_mrr(orders: DataFrame, period: str = "month_number") -> DataFrame:
    """One row ``MRR``: summed amount of orders in the latest period, divided by 1000."""
    per_period = (
        orders.select(_period_key(F.col("creation_date"), period).alias("period"), "amount")
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.sum("amount").alias("amount"))
    )
    return _latest_period_sum(per_period, "amount", "MRR")


def mrr_at_risk(orders: DataFrame, predictions: DataFrame, period: str = "month_number") -> DataFrame:
    """One row ``MRR_at_risk``: ``total_mrr`` restricted to users predicted to churn.

    The period is chosen from all orders.  Orders are summed per (user,
    period) first; that small table is left-joined to the distinct at-risk
    ids, so each order counts once however many prediction rows match.
    """
    per_user = (
        orders.select("user_id", _period_key(F.col("creation_date"), period).alias("period"), "amount")
        .filter(F.col("period").isNotNull())
        .groupBy("user_id", "period")
        .agg(F.sum("amount").alias("amount"))
    )
    at_risk = (
        predictions.filter(F.col("churn_prediction") == 1)
        .select("user_id")
        .distinct()
        .withColumn("at_risk", F.lit(True))
    )
    per_period = (
        per_user.join(at_risk, "user_id", "left")
        .groupBy("period")
        .agg(F.sum(F.when(F.col("at_risk"), F.col("amount"))).alias("amount"))
    )
    return _latest_period_sum(per_period, "amount", "MRR_at_risk")


def customers_at_risk(predictions: DataFrame) -> DataFrame:
    """``Customers`` per prediction, with the prediction shown as boolean ``At_Risk``."""
    return (
        predictions.groupBy("churn_prediction")
        .agg(F.count(F.lit(1)).alias("Customers"))
        .select("Customers", F.col("churn_prediction").cast("boolean").alias("At_Risk"))
    )


def customer_tenure(gold: DataFrame, merge_buckets: bool = False) -> DataFrame:
    """Customers by tenure (thirty-day units) and churn label, tenure under 1000 days.

    By default groups are per distinct day count and label (the label shown
    is the thirty-day unit), so one unit can appear on several rows.
    ``merge_buckets`` gives one row per unit and label instead.
    """
    recent = gold.filter(F.col("days_since_creation") < 1000)
    unit = (F.col("days_since_creation") / F.lit(30)).cast("int")
    if merge_buckets:
        return recent.groupBy(unit.alias("tenure_unit"), "churn").agg(
            F.count(F.lit(1)).alias("customers")
        )
    return (
        recent.groupBy("days_since_creation", "churn")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(unit.alias("days_since_creation"), "churn", "customers")
    )


def events_by_platform(events: DataFrame, users: DataFrame) -> DataFrame:
    """``event_count`` by event platform and the user's churn label.

    Events are counted per (user, platform) before the join, so the join
    sees one row per user and platform however many events a user has; a
    user id held by k user rows still multiplies its events by k.
    """
    per_user = (
        events.filter(F.col("platform").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "platform")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_user.join(users.select("user_id", "churn"), "user_id", "inner")
        .groupBy("platform", "churn")
        .agg(F.sum("n").alias("event_count"))
    )


def churn_by_channel(predictions: DataFrame) -> DataFrame:
    """``users`` predicted to churn per non-NULL channel."""
    return (
        predictions.filter((F.col("churn_prediction") == 1) & F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def churn_by_country(predictions: DataFrame) -> DataFrame:
    """``customers`` by country (NULL kept) and prediction."""
    return predictions.groupBy("country", "churn_prediction").agg(
        F.count(F.lit(1)).alias("customers")
    )


def churn_by_signup_cohort(gold: DataFrame) -> DataFrame:
    """Churn label rate per signup month (UTC): customers, churned and their share.

    Rows with a NULL creation date form no cohort; a NULL label counts as a
    customer but not as churned, and the rate is over labelled customers.
    """
    cohort = F.trunc(F.to_date("creation_date"), "month")
    return (
        gold.filter(F.col("creation_date").isNotNull())
        .groupBy(cohort.alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("churn").alias("labelled"),
            F.sum("churn").cast("bigint").alias("churned"),
        )
        .select(
            "cohort_month", "customers", "churned",
            F.when(F.col("labelled") > 0, F.col("churned") / F.col("labelled")).alias("churn_rate"),
        )
    )


def mrr_movements(orders: DataFrame) -> DataFrame:
    """Revenue per calendar month and where its change came from, all divided by 1000.

    A customer's revenue in a month is new in the month of the first order, returned after a month without
    orders, and otherwise an expansion or a contraction; it is lost in the month after it when no order follows.
    Orders without a user or a date are left out, and a NULL amount counts as 0.  Months without orders get a
    row too.  Orders are summed per user and month first, so the window sees one row per month of a user.
    """
    per_user = (
        orders.filter(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy("user_id", F.trunc("creation_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    months_of_user = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(months_of_user), F.lead("month").over(months_of_user)
    next_month = F.add_months("month", 1)
    zero = F.lit(0).cast("bigint")
    moves = per_user.select(
        "month", "amount", next_month.alias("next_month"),
        before.isNull().alias("first"),
        (before == F.add_months("month", -1)).alias("stayed"),
        (F.col("amount") - F.lag("amount").over(months_of_user)).alias("change"),
        F.coalesce(after == next_month, F.lit(False)).alias("stays"),
    )
    earned = F.struct(
        F.col("month"),
        F.col("amount").alias("MRR"),
        F.when(F.col("first"), F.col("amount")).otherwise(zero).alias("new_mrr"),
        F.when(~F.col("stayed"), F.col("amount")).otherwise(zero).alias("returned_mrr"),
        F.when(F.col("stayed"), F.greatest("change", zero)).otherwise(zero).alias("expansion_mrr"),
        F.when(F.col("stayed"), F.greatest(-F.col("change"), zero)).otherwise(zero).alias("contraction_mrr"),
        zero.alias("lost_mrr"),
    )
    lost = F.struct(
        F.col("next_month").alias("month"), *[zero.alias(c) for c in MOVEMENTS[:-1]],
        F.when(F.col("stays"), zero).otherwise(F.col("amount")).alias("lost_mrr"),
    )
    sums = moves.select(F.inline(F.array(earned, lost))).groupBy("month").agg(*[F.sum(c).alias(c) for c in MOVEMENTS])
    calendar = per_user.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    return calendar.join(sums, "month", "left").select(
        "month", *[(F.coalesce(c, zero) / F.lit(1000.0)).alias(c) for c in MOVEMENTS]
    )


def mrr_by_country_at_order(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue by the country of the profile that was valid at each order: (month, country, orders, customers, MRR).

    A user's versions never overlap, so an order meets one at most and no order counts twice.  Orders are summed per
    user first, which also gives distinct customers without a shuffle of all ids.
    """
    placed = orders.filter(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull()).select(
        "user_id", "creation_date", "amount").alias("o")
    lived = history.select("user_id", "country", "valid_from", "valid_to").alias("h")
    at = F.col("o.creation_date")
    valid = (F.col("o.user_id") == F.col("h.user_id")) & (
        F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    per_user = placed.join(lived, valid, "left").groupBy(
        F.to_date(F.trunc(at, "month")).alias("month"), "country", F.col("o.user_id").alias("user")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    return per_user.groupBy("month", "country").agg(
        F.sum("n").alias("orders"), F.count(F.lit(1)).alias("customers"), (F.sum("amount") / F.lit(1000.0)).alias("MRR"))


def campaign_reach(scored: DataFrame) -> DataFrame:
    """Share of churners reached by contacting the likeliest first, tenth by tenth: (tenth, customers, ..., reached, lift).

    ``scored`` holds user_id, probability and churn.  Ranks are running counts over ranges of the order, so no task
    sorts all customers.
    """
    ranked = running_sum(scored.withColumn("one", F.lit(1).cast("long")), [F.desc("probability"), F.col("user_id")], ["one"])
    count = scored.count()
    tenths = ranked.groupBy(F.ceil(F.lit(10) * F.col("cum_one") / F.lit(max(count, 1))).cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churners"),
        F.min("probability").alias("lowest_probability"))
    # At most ten rows from here on.
    so_far, every = Window.orderBy("tenth"), Window.partitionBy(F.lit(1))
    reached = F.sum("churners").over(so_far) / F.nullif(F.sum("churners").over(every), F.lit(0))
    contacted = F.sum("customers").over(so_far) / F.lit(max(count, 1))
    return tenths.select("*", reached.alias("reached"), (reached / contacted).alias("lift")).orderBy("tenth")
