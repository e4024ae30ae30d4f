"""Reports on app visits: the visit before each order, and customers who use the app or fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.columns import parse_raw_date

#: A customer is active for this many days from each visit, its own day included.
ACTIVE_DAYS = 30


def last_visit_before(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Strict orders with the user's last app event up to each: session_id, platform and seconds_before.

    Of events in the same second, the last by event id, session and platform counts (NULLs lowest).  Events are
    first reduced to one per user and second.  Orders then look for an event on their own day, in groups of one
    user and day, and otherwise take the last one of the user's earlier days; so a user with a large share of all
    rows is spread over many tasks.
    """
    at = F.col("at")
    day = F.to_date("at").alias("day")
    visits = (
        events.select("user_id", parse_raw_date("date").alias("at"), F.struct("event_id", "session_id", "platform").alias("visit"))
        .filter(F.col("user_id").isNotNull() & at.isNotNull())
        .groupBy("user_id", "at").agg(F.max("visit").alias("visit"))
        .select("user_id", day, "at", F.struct("at", "visit").alias("seen"))
    )
    placed = orders.select(
        "user_id", F.to_date("creation_date").alias("day"), F.col("creation_date").alias("at"),
        F.struct("order_id", "amount").alias("order"))

    same_day = Window.partitionBy("user_id", "day").orderBy("at", F.col("order").isNotNull())
    moments = placed.unionByName(visits, allowMissingColumns=True)
    linked = moments.withColumn("seen", F.last("seen", True).over(same_day.rowsBetween(Window.unboundedPreceding, 0)))
    linked = linked.filter(F.col("order").isNotNull())

    days = visits.groupBy("user_id", "day").agg(F.max("seen").alias("last"))
    days = days.unionByName(placed.filter(at.isNotNull()).select("user_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("user_id", "day").agg(F.max("last").alias("last"))
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("user_id", "day", F.last("last", True).over(earlier_days).alias("earlier"))

    found = linked.join(earlier, ["user_id", "day"], "left").withColumn("seen", F.coalesce("seen", "earlier"))
    return found.select(
        "order.order_id", "user_id", F.col("at").alias("creation_date"), "order.amount",
        "seen.visit.session_id", "seen.visit.platform",
        (F.unix_timestamp("at") - F.unix_timestamp("seen.at")).alias("seconds_before"),
    )


def active_customers(events: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per calendar day: customers active on it and in the last ``days`` days, and those who joined or lapsed.

    Every visit day is looked at once: a gap of more than ``days`` days before it means that the customer joins,
    and one after it that the customer lapses ``days`` days later.  The running sum goes over one row per day.
    """
    visited = (
        events.select("user_id", F.to_date(parse_raw_date("date")).alias("day"))
        .filter(F.col("user_id").isNotNull() & F.col("day").isNotNull()).distinct()
    )
    of_user = Window.partitionBy("user_id").orderBy("day")
    gap_before = F.datediff("day", F.lag("day").over(of_user))
    gap_after = F.datediff(F.lead("day").over(of_user), "day")
    changes = visited.select(
        "day",
        F.coalesce(gap_before > days, F.lit(True)).cast("int").alias("joined"),
        F.coalesce(gap_after > days, F.lit(True)).cast("int").alias("lapses"),
    ).select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("active"), "joined", F.lit(0).alias("lapsed")),
        F.struct(F.date_add("day", days).alias("day"), F.lit(0).alias("active"), F.lit(0).alias("joined"), F.col("lapses").alias("lapsed")),
    )))
    counts = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("active", "joined", "lapsed")])
    order = Window.orderBy("day")
    last = F.max(F.when(F.col("active") > 0, F.col("day"))).over(Window.partitionBy(F.lit(0)))
    totals = counts.select(
        "*", F.sum(F.col("joined") - F.col("lapsed")).over(order).alias("total"),
        last.alias("last"), F.date_sub(F.lead("day").over(order), 1).alias("until"),
    ).filter("day <= last")
    # Days on which nothing changes follow the row before them.
    each = totals.select("*", F.explode(F.sequence("day", F.least("until", "last"))).alias("shown"))
    changed = F.col("shown") == F.col("day")
    return each.select(
        F.col("shown").alias("day"), F.when(changed, F.col("active")).otherwise(0).alias("active_day"),
        F.col("total").alias(f"active_{days}_days"),
        *[F.when(changed, F.col(c)).otherwise(0).alias(c) for c in ("joined", "lapsed")],
    )
