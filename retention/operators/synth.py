"""Synthetic users, orders and events in the shape of the landing feeds.

Generation runs on Spark: users come from ``spark.range`` and their index,
orders and events are exploded from their parent rows.  Every random draw is
``key_uniform(key, seed, purpose)``, a hash of a stable key, so the same
parameters give the same rows under any partitioning and after any retry.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.columns import AS_OF, RAW_DATE_STRICT, as_of_literal, key_uniform

# Signup cohorts: old accounts (created 2012-2015), then 23 monthly cohorts of
# 2000 + 200 i users created in the 30 days starting 30 (24 - i) days before the as-of date.
OLD_ACCOUNTS = 133
COHORTS = 23

# Category weights; they are normalised (NULL is one of the choices).
CHANNELS = [("WEBAPP", 50), ("MOBILE", 10), ("PHONE", 30), (None, 1)]
PLATFORMS = [("ios", 50), ("android", 10), ("other", 30), (None, 1)]
ACTIONS = [("view", 50), ("log", 10), ("click", 30), (None, 1)]
COUNTRIES = [("FR", 1), ("USA", 1), ("SPAIN", 1)]
ITEM_COUNTS = [(1.0, 1), (2.0, 2), (3.0, 1)]

# Syllables for invented names, streets and page paths.
SYLLABLES = ["ka", "lo", "mi", "ra", "to", "ne", "su", "vi", "da", "po", "re", "zu", "fa", "gi", "ho", "ly"]
STREETS = ["Road", "Street", "Avenue", "Lane", "Way"]
SECTIONS = ["home", "garden", "books", "audio", "toys", "sport", "shoes", "beauty", "kitchen", "outdoor"]


def uuid_text(key: Column, seed: int, purpose: str) -> Column:
    """UUID-formatted text from a hash of the key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def nullable(value: Column, key: Column, seed: int, purpose: str, null_rate: float = 0.02) -> Column:
    return F.when(key_uniform(key, seed, f"{purpose}:null") >= null_rate, value)


def weighted_choice(key: Column, choices: list, seed: int, purpose: str) -> Column:
    """One of ``choices`` ((value, weight) pairs) with probability proportional to its weight."""
    total = float(sum(w for _, w in choices))
    u = key_uniform(key, seed, purpose)
    expr, cum = None, 0.0
    for value, weight in choices[:-1]:
        cum += weight / total
        lit = F.lit(value)
        expr = F.when(u < cum, lit) if expr is None else expr.when(u < cum, lit)
    last = F.lit(choices[-1][0])
    return expr.otherwise(last) if expr is not None else last


def uniform_time(key: Column, seed: int, purpose: str, start: dt.datetime, end: dt.datetime) -> Column:
    """A whole-second time in [start, end) as raw feed date text."""
    lo = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    hi = int(end.replace(tzinfo=dt.timezone.utc).timestamp())
    secs = F.lit(lo) + F.floor(key_uniform(key, seed, purpose) * F.lit(hi - lo)).cast("long")
    return F.date_format(F.timestamp_seconds(secs), RAW_DATE_STRICT)


def word(key: Column, seed: int, purpose: str, parts: int = 2) -> Column:
    """An invented word of ``parts`` syllables."""
    pieces = []
    for p in range(parts):
        idx = F.floor(key_uniform(key, seed, f"{purpose}:{p}") * len(SYLLABLES)).cast("int") + 1
        pieces.append(F.element_at(F.array(*[F.lit(s) for s in SYLLABLES]), idx))
    return F.initcap(F.concat(*pieces))


def cohort_sizes(scale: float) -> list[int]:
    return [round(scale * OLD_ACCOUNTS)] + [round(scale * (2000 + 200 * i)) for i in range(1, COHORTS + 1)]


def generate_users(spark: SparkSession, scale: float, as_of: dt.datetime = AS_OF, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """Users in monthly signup cohorts with weighted categories and planted NULL ids."""
    sizes = cohort_sizes(scale)
    total = sum(sizes)
    idx = F.col("id")
    bounds, cohort = [], None
    acc = 0
    for i, size in enumerate(sizes):
        acc += size
        bounds.append(acc)
        cohort = F.when(idx < acc, F.lit(i)) if cohort is None else cohort.when(idx < acc, F.lit(i))
    rows = spark.range(0, total, numPartitions=partitions) if partitions else spark.range(0, total)
    rows = rows.withColumn("cohort", cohort.otherwise(F.lit(len(sizes) - 1)))
    old_start, old_end = dt.datetime(2012, 1, 1), dt.datetime(2016, 1, 1)
    u = key_uniform(idx, seed, "created")
    lo = F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())) - F.lit(30 * 86400) * (F.lit(24) - F.col("cohort"))
    recent = F.date_format(F.timestamp_seconds(lo + F.floor(u * F.lit(30 * 86400)).cast("long")), RAW_DATE_STRICT)
    created = F.when(F.col("cohort") == 0, uniform_time(idx, seed, "created_old", old_start, old_end)).otherwise(recent)
    first, last = word(idx, seed, "first"), word(idx, seed, "last", 3)
    number = (F.floor(key_uniform(idx, seed, "number") * 900) + 100).cast("string")
    street = F.element_at(F.array(*[F.lit(s) for s in STREETS]),
                          F.floor(key_uniform(idx, seed, "street") * len(STREETS)).cast("int") + 1)
    month_before = (as_of - dt.timedelta(days=1)).replace(day=1)
    return rows.select(
        nullable(uuid_text(idx, seed, "user"), idx, seed, "user").alias("id"),
        first.alias("firstname"),
        last.alias("lastname"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@example.com"))).alias("email"),
        F.concat(number, F.lit(" "), word(idx, seed, "street_name"), F.lit(" "), street,
                 F.lit("\nTown, "), F.lpad((F.floor(key_uniform(idx, seed, "zip") * 99999)).cast("string"), 5, "0"))
        .alias("address"),
        weighted_choice(idx, CHANNELS, seed, "channel").alias("channel"),
        weighted_choice(idx, COUNTRIES, seed, "country").alias("country"),
        created.alias("creation_date"),
        uniform_time(idx, seed, "activity", month_before, as_of).alias("last_activity_date"),
        F.when(key_uniform(idx, seed, "gender") < 0.7, 1.0).otherwise(0.0).alias("gender"),
        F.round(key_uniform(idx, seed, "age") * 10).alias("age_group"),
    )


def _copy_keys(rows: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Give every row a stable key, distinct for each copy of a repeated row.

    Identical rows are counted (a partial aggregate, safe for hot groups) and
    re-expanded with a copy number; the key hashes the row's content and its
    copy number.  The expanded rows are redistributed so a group with very
    many copies does not stay in one task.
    """
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)
    keyed = counted.select(*columns, content.alias("_content"),
                           F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    keyed = keyed.withColumn("_key", F.concat_ws(":", "_content", F.col("_copy").cast("string")))
    keyed = keyed.drop("_content", "_copy")
    return keyed.repartition(partitions, "_key") if partitions else keyed.repartition("_key")


def order_count(key: Column, seed: int) -> Column:
    """max(floor(x) - 1, 0) with x normal (mean 3, deviation 2), by Box-Muller on two draws."""
    u1 = F.greatest(key_uniform(key, seed, "orders:u1"), F.lit(1e-300))
    u2 = key_uniform(key, seed, "orders:u2")
    x = F.lit(3.0) + F.lit(2.0) * F.sqrt(-2 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.greatest(F.floor(x) - 1, F.lit(0)).cast("int")


def generate_orders(users: DataFrame, as_of: dt.datetime = AS_OF, seed: int = 42) -> DataFrame:
    """Orders for every user row (repeats too): a normally drawn count each."""
    keyed = _copy_keys(users.select("id"), ["id"])
    per_user = keyed.withColumn("_n", order_count(F.col("_key"), seed)).filter(F.col("_n") > 0)
    orders = per_user.select("id", "_key", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_k"))
    key = F.concat_ws(":", "_key", F.col("_k").cast("string"))
    items = weighted_choice(key, ITEM_COUNTS, seed, "items")
    price = F.floor(key_uniform(key, seed, "price") * 31) + 10
    start = (as_of - dt.timedelta(days=1)).replace(day=1)
    return orders.select(
        F.col("id").alias("user_id"),
        nullable(uuid_text(key, seed, "order"), key, seed, "order").alias("id"),
        uniform_time(key, seed, "ordered", start, as_of).alias("transaction_date"),
        items.alias("item_count"),
        (items * price).cast("double").alias("amount"),
    )


def replace_host(url: Column, host: str) -> Column:
    """Swap a URL's scheme and host for ``host`` and keep the path."""
    return F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", host)


def generate_events(orders: DataFrame, host: str = "https://shop.example", per_order: int = 1,
                    as_of: dt.datetime = AS_OF, seed: int = 42) -> DataFrame:
    """``per_order`` app events per order row, with the order's user."""
    keyed = _copy_keys(orders.select("user_id", "id", "transaction_date"), ["user_id", "id", "transaction_date"])
    events = keyed.select("user_id", "_key", F.explode(F.sequence(F.lit(1), F.lit(per_order))).alias("_k"))
    key = F.concat_ws(":", "_key", F.col("_k").cast("string"))
    section = F.element_at(F.array(*[F.lit(s) for s in SECTIONS]),
                           F.floor(key_uniform(key, seed, "section") * len(SECTIONS)).cast("int") + 1)
    raw_url = F.concat(F.lit("http://origin.invalid/"), section, F.lit("/"), F.lower(word(key, seed, "page")))
    start = (as_of - dt.timedelta(days=1)).replace(day=1)
    return events.select(
        "user_id",
        nullable(uuid_text(key, seed, "event"), key, seed, "event").alias("event_id"),
        weighted_choice(key, PLATFORMS, seed, "platform").alias("platform"),
        uniform_time(key, seed, "event_time", start, as_of).alias("date"),
        weighted_choice(key, ACTIONS, seed, "action").alias("action"),
        nullable(uuid_text(key, seed, "session"), key, seed, "session").alias("session_id"),
        replace_host(raw_url, host).alias("url"),
    )


def churn_rule_hits(users: DataFrame, orders: DataFrame, events_by_user: DataFrame,
                    as_of: dt.datetime = AS_OF) -> DataFrame:
    """Churn probability from the labelling rules, per user id with at least one order.

    ``users`` are bronze users (the earliest landed row per id is used),
    ``orders`` bronze orders and ``events_by_user`` per-user event statistics
    (``user_id, platform, event_count``).  A rule whose inputs are NULL does
    not hit.  Probability 0.85 when any rule hits, else 0.25.
    """
    from retention.functions.columns import days_between, parse_raw_date

    fields = ["gender", "age_group", "country", "creation_date"]
    first = (
        users.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("landed_at", "source_file", *fields)).alias("u"))
        .select(F.col("id").alias("user_id"), *[F.col(f"u.{f}").alias(f) for f in fields])
    )
    per_user = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("item_count").alias("items")
    )
    joined = first.join(per_user, "user_id").join(
        events_by_user.select("user_id", F.col("platform").alias("p"), F.col("event_count").alias("a")),
        "user_id", "left",
    )
    n, items, p, g, y = F.col("n"), F.col("items"), F.col("p"), F.col("gender"), F.col("age_group")
    a = F.coalesce(F.col("a"), F.lit(0))
    d = days_between(as_of_literal(as_of), parse_raw_date("creation_date"))
    rules = [
        (n >= 5) & (p == "ios"),
        (n == 3) & (g == 0),
        (n == 2) & (g == 1) & (y <= 3),
        (items <= 1) & (p == "android"),
        (items >= 10) & (p == "ios"),
        a >= 4,
        F.col("country") == "USA",
        d >= 90,
        (y >= 7) & (g == 0),
        (y <= 2) & (g == 1),
    ]
    hit = reduce_or([F.coalesce(r, F.lit(False)) for r in rules])
    return joined.select(
        "user_id", hit.alias("rule_hit"), F.when(hit, 0.85).otherwise(0.25).alias("churn_probability")
    )


def draw_churn(users: DataFrame, orders: DataFrame, events_by_user: DataFrame, as_of: dt.datetime = AS_OF,
               seed: int = 42) -> DataFrame:
    """Generated users with at least one order, with a churn label drawn by id with the probability of the rules."""
    landed = users.withColumns({"landed_at": F.lit(as_of), "source_file": F.lit("")})
    chances = churn_rule_hits(landed, orders, events_by_user, as_of).select(F.col("user_id").alias("id"), "churn_probability")
    churn = key_uniform("id", seed, "churn") < F.col("churn_probability")
    return users.join(chances, "id").select(*users.columns, churn.alias("churn"))


def reduce_or(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out
