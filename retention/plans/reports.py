"""Report jobs that need no model: revenue, tenure and events by platform.

Reports that use predictions take them as a DataFrame (see
``retention.operators.reports``); the scheduled workflow passes the model's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.operators import reports, visits
from retention.operators.cleaning import clean_orders
from retention.plans.common import gold, start, strict_orders, strict_users
from retention.plans.gold import (
    CHURN_FEATURES_SQL, CLEAN_ORDERS_LENIENT_SQL, CLEAN_ORDERS_STRICT_SQL, CLEAN_USERS_STRICT_SQL, STRICT_DATE_SQL,
)
from retention.plans.tables import build_profile_history
from retention.sources.tables import read_table

TOTAL_MRR_SQL = f"""
WITH o AS ({CLEAN_ORDERS_LENIENT_SQL}),
m AS (SELECT max(month(creation_date)) AS m FROM o)
SELECT CAST(sum(amount) AS DOUBLE) / 1000 AS MRR
FROM o WHERE month(creation_date) = (SELECT m FROM m)
"""

TOTAL_MRR_CALENDAR_MONTH_SQL = f"""
WITH o AS ({CLEAN_ORDERS_LENIENT_SQL}),
m AS (SELECT max(creation_date) AS t FROM o)
SELECT CAST(sum(amount) AS DOUBLE) / 1000 AS MRR
FROM o, m WHERE year(creation_date) = year(m.t) AND month(creation_date) = month(m.t)
"""

CUSTOMER_TENURE_SQL = f"""
WITH g AS ({CHURN_FEATURES_SQL})
SELECT CAST(trunc(days_since_creation / 30) AS INTEGER) AS days_since_creation, churn,
       count(*) AS customers
FROM g WHERE days_since_creation < 1000
GROUP BY g.days_since_creation, churn
"""

CUSTOMER_TENURE_MONTHLY_SQL = f"""
WITH g AS ({CHURN_FEATURES_SQL})
SELECT CAST(trunc(days_since_creation / 30) AS INTEGER) AS tenure_unit, churn, count(*) AS customers
FROM g WHERE days_since_creation < 1000
GROUP BY 1, 2
"""

EVENTS_BY_PLATFORM_SQL = f"""
WITH u AS ({CLEAN_USERS_STRICT_SQL})
SELECT e.platform, u.churn, count(*) AS event_count
FROM app_actions e JOIN u ON e.user_id = u.user_id
WHERE e.platform IS NOT NULL
GROUP BY 1, 2
"""


CHURN_BY_SIGNUP_COHORT_SQL = f"""
WITH g AS ({CHURN_FEATURES_SQL})
SELECT CAST(date_trunc('month', CAST(creation_date AS DATE)) AS DATE) AS cohort_month, count(*) AS customers,
       CAST(sum(churn) AS BIGINT) AS churned,
       CASE WHEN count(churn) > 0 THEN sum(churn) / count(churn) END AS churn_rate
FROM g WHERE creation_date IS NOT NULL GROUP BY 1
"""

MRR_MOVEMENTS_SQL = f"""
WITH u AS (SELECT user_id, CAST(date_trunc('month', creation_date) AS DATE) AS m, sum(coalesce(amount, 0)) AS a
           FROM ({CLEAN_ORDERS_LENIENT_SQL}) WHERE user_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT user_id, min(m) AS first FROM u GROUP BY 1),
p AS (SELECT user_id, CAST(m + INTERVAL 1 MONTH AS DATE) AS m, a AS before FROM u),
moves AS (SELECT m, first, a, before FROM u FULL JOIN p USING (user_id, m) JOIN f USING (user_id)),
c AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM u)
SELECT c.m AS month,
       CAST(coalesce(sum(a), 0) AS DOUBLE) / 1000 AS MRR,
       CAST(coalesce(sum(a) FILTER (WHERE moves.m = first), 0) AS DOUBLE) / 1000 AS new_mrr,
       CAST(coalesce(sum(a) FILTER (WHERE before IS NULL AND moves.m > first), 0) AS DOUBLE) / 1000 AS returned_mrr,
       CAST(coalesce(sum(a - before) FILTER (WHERE a > before), 0) AS DOUBLE) / 1000 AS expansion_mrr,
       CAST(coalesce(sum(before - a) FILTER (WHERE a < before), 0) AS DOUBLE) / 1000 AS contraction_mrr,
       CAST(coalesce(sum(before) FILTER (WHERE a IS NULL), 0) AS DOUBLE) / 1000 AS lost_mrr
FROM c LEFT JOIN moves USING (m) GROUP BY c.m
"""

ORDERS_WITH_VISITS_SQL = f"""
WITH e AS (SELECT user_id, {STRICT_DATE_SQL.format(c='date')} AS seen, event_id, session_id, platform FROM app_actions),
o AS (SELECT row_number() OVER () AS n, * FROM ({CLEAN_ORDERS_STRICT_SQL})),
v AS (SELECT n, e.*, row_number() OVER (PARTITION BY n ORDER BY seen DESC, event_id DESC NULLS LAST,
                                        session_id DESC NULLS LAST, platform DESC NULLS LAST) AS place
      FROM o JOIN e ON e.user_id = o.user_id AND e.seen <= o.creation_date)
SELECT order_id, o.user_id, creation_date, amount, session_id, platform,
       date_diff('second', v.seen, creation_date) AS seconds_before
FROM o LEFT JOIN v ON v.n = o.n AND place = 1
"""

ACTIVE_CUSTOMERS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, CAST({STRICT_DATE_SQL.format(c='date')} AS DATE) AS seen FROM app_actions
           WHERE user_id IS NOT NULL AND {STRICT_DATE_SQL.format(c='date')} IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
a AS (SELECT day, user_id, bool_or(seen = day) AS that_day, bool_or(seen > day - 30) AS now, bool_or(seen < day) AS before
      FROM c JOIN e ON seen BETWEEN day - 30 AND day GROUP BY ALL)
SELECT day, count(user_id) FILTER (WHERE that_day) AS active_day, count(user_id) FILTER (WHERE now) AS active_30_days,
       count(user_id) FILTER (WHERE now AND NOT before) AS joined, count(user_id) FILTER (WHERE NOT now) AS lapsed
FROM c LEFT JOIN a USING (day) GROUP BY day
"""


def _lenient_orders(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(read_table(spark, folder, "purchases"), strict=False)


def report_total_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """MRR of the highest month number over all orders, every year of it counting."""
    start(spark)
    return reports.total_mrr(_lenient_orders(spark, folder), "month_number")


def report_total_mrr_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    """MRR of the latest calendar month present in the orders."""
    start(spark)
    return reports.total_mrr(_lenient_orders(spark, folder), "calendar_month")


def report_mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month, split into new, returned, growing, shrinking and lost customers."""
    start(spark)
    return reports.mrr_movements(_lenient_orders(spark, folder))


def report_customer_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by tenure and label, one group per distinct day count and label."""
    start(spark)
    return reports.customer_tenure(gold(spark, folder), merge_buckets=False)


def report_customer_tenure_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by tenure unit and label, one row per unit and label."""
    start(spark)
    return reports.customer_tenure(gold(spark, folder), merge_buckets=True)


def report_events_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """App events by platform and the user's churn label."""
    start(spark)
    return reports.events_by_platform(read_table(spark, folder, "app_actions"), strict_users(spark, folder))


def report_churn_by_signup_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Churn label rate of gold customers per signup month."""
    start(spark)
    return reports.churn_by_signup_cohort(gold(spark, folder))


def report_mrr_by_country_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the country in which customers lived when they ordered."""
    history = build_profile_history(spark, folder)
    orders = clean_orders(read_table(spark, folder, "purchases"), strict=False)
    return reports.mrr_by_country_at_order(orders, history)


def attribute_orders_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Strict orders with the session and platform of the customer's last app visit before each."""
    start(spark)
    return visits.last_visit_before(strict_orders(spark, folder), read_table(spark, folder, "app_actions"))


def report_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per day who use the app, return to it or have been silent for thirty days."""
    start(spark)
    return visits.active_customers(read_table(spark, folder, "app_actions"))
