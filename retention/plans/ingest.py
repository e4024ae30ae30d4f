"""Landing-to-bronze jobs: incremental loads, file listing, schema inference
and evolution, rescued records, rule counts and full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators.quality import BRONZE_RULES, COUNT_SCHEMA, SILVER_RULES, rule_counts
from retention.plans.common import new_store, start
from retention.sources import schema as schemas
from retention.sources.csv_file import read_csv_file
from retention.sources.ingest import BronzeFeed
from retention.sources.landing import LINE_COLUMNS, RESCUED, dated_files, json_fields, numbered_lines, parse_json_lines
from retention.sources.store import Store
from retention.sources.tables import FEED_TABLES, read_table

# Bronze dataset name and file format of each feed.
BRONZE_DATASETS = {"users": "churn_users_bronze", "orders": "churn_orders_bronze", "events": "churn_app_events"}
FEED_KINDS = {"users": "json", "orders": "json", "events": "csv"}


def landed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The landed lines of one feed from the ``feed_lines`` table."""
    lines = read_table(spark, folder, "feed_lines")
    return lines.filter(F.col("feed") == feed).select(*LINE_COLUMNS)


def bronze_feed(spark: SparkSession, folder: str, store: Store, feed: str) -> BronzeFeed:
    """The bronze table of ``feed``: the given table as base plus loads in ``store``, with the columns it has gained."""
    name = BRONZE_DATASETS[feed]
    base = read_table(spark, folder, FEED_TABLES[feed])
    return BronzeFeed(store, name, base, FEED_KINDS[feed], schemas.added_columns(store, name))


def load_feed(spark: SparkSession, folder: str, store: Store, feed: str,
              landed_before: str | None = None) -> tuple[BronzeFeed, list[tuple]]:
    """Load the feed's new files into bronze; returns the table and the load's rule counts.

    With ``landed_before`` (UTC), files that landed at that time or later wait for another load.
    """
    bronze = bronze_feed(spark, folder, store, feed)
    dataset = BRONZE_DATASETS[feed]
    rules = BRONZE_RULES[dataset]
    lines = landed_lines(spark, folder, feed)
    if landed_before is not None:
        lines = lines.filter(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
    result = bronze.load(lines, rules)
    if result["load_id"] is None:
        return bronze, []
    return bronze, [
        (dataset, r.name, r.action, result["rows"] - result["counts"][f"failed_{r.name}"],
         result["counts"][f"failed_{r.name}"])
        for r in rules
    ]


def ingest(spark: SparkSession, folder: str, store: Store, feed: str) -> BronzeFeed:
    """Load the feed's new files into bronze and log the bronze rule counts of the load."""
    bronze, counts = load_feed(spark, folder, store, feed)
    if counts:
        store.append(spark.createDataFrame(counts, COUNT_SCHEMA), "quality_log")
    return bronze


def _ingest_job(spark: SparkSession, folder: str, feed: str, job: str) -> DataFrame:
    start(spark)
    store = new_store(spark, job)
    return ingest(spark, folder, store, feed).read()


def ingest_users_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze users after loading newly landed users JSON files once."""
    return _ingest_job(spark, folder, "users", "ingest_users_bronze")


def ingest_orders_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders after loading newly landed orders JSON files once."""
    return _ingest_job(spark, folder, "orders", "ingest_orders_bronze")


def ingest_events_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze events after loading newly landed CSV files once, bound by header name."""
    return _ingest_job(spark, folder, "events", "ingest_events_bronze")


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with its landing time, records and whether it is loaded."""
    start(spark)
    loaded = []
    for feed, table in FEED_TABLES.items():
        loaded.append(
            read_table(spark, folder, table)
            .groupBy("source_file", "landed_at")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(feed).alias("feed"), "source_file", "landed_at", "records")
        )
    bronze_files = loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
    landed = (
        read_table(spark, folder, "feed_lines")
        .groupBy("feed", "source_file", "landed_at")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    known = bronze_files.select("feed", "source_file").distinct().withColumn("_known", F.lit(True))
    landed = landed.join(known, ["feed", "source_file"], "left").select(
        "feed", "source_file", "landed_at", "records", F.coalesce("_known", F.lit(False)).alias("loaded")
    )
    return bronze_files.withColumn("loaded", F.lit(True)).unionByName(landed)


def _inferred(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "feed_lines")
    json_lines = lines.filter(F.col("feed").isin("users", "orders"))
    csv_lines = lines.filter(F.col("feed") == "events")
    return schemas.infer_json_schema(json_lines).unionByName(schemas.infer_csv_schema(csv_lines))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of each feed, inferred from the landed lines."""
    start(spark)
    return _inferred(spark, folder)


def evolve_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze schema with newly seen columns added; stored for later runs."""
    start(spark)
    store = new_store(spark, "evolve_feed_schema")
    known = None
    for feed, table in FEED_TABLES.items():
        bronze = read_table(spark, folder, table)
        if RESCUED not in bronze.columns:
            bronze = bronze.withColumn(RESCUED, F.lit(None).cast("string"))
        rows = schemas.schema_rows(spark, feed, bronze.schema)
        known = rows if known is None else known.unionByName(rows)
    return store.replace(schemas.evolve(known, _inferred(spark, folder)), "bronze_schemas")


def rescue_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed users/orders JSON line with something rescued, loaded or not."""
    start(spark)
    out = None
    for feed in ("users", "orders"):
        fields = json_fields(read_table(spark, folder, FEED_TABLES[feed]).schema)
        parsed = parse_json_lines(landed_lines(spark, folder, feed), fields, keep=("line_no",))
        bad = parsed.filter(F.col(RESCUED).isNotNull()).select(
            F.lit(feed).alias("feed"), "source_file", "line_no", F.col(RESCUED).alias("rescued_data")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def bronze_and_silver_rule_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rule counts over whole bronze tables: warn rules and the silver drop rules."""
    counts = [rule_counts(bronze[f], BRONZE_DATASETS[f], BRONZE_RULES[BRONZE_DATASETS[f]]) for f in bronze]
    counts.append(rule_counts(bronze["users"], "churn_users", SILVER_RULES["churn_users"]))
    counts.append(rule_counts(bronze["orders"], "churn_orders", SILVER_RULES["churn_orders"]))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def quality_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passes and failures of every rule over the bronze tables of one refresh."""
    start(spark)
    store = new_store(spark, "quality_rule_counts")
    bronze = {feed: ingest(spark, folder, store, feed).read() for feed in FEED_TABLES}
    return store.replace(bronze_and_silver_rule_counts(bronze), "quality_counts")


def full_refresh_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three bronze tables from every landed file, latest landing per name.

    A new store means a new progress record and a new output location
    together; the old loads are never read.  Each file name is read once,
    from its latest landing: given bronze rows stand for their file, landed
    lines for theirs.
    """
    start(spark)
    store = new_store(spark, "full_refresh_feeds")
    out = None
    for feed, table in FEED_TABLES.items():
        bronze = bronze_feed(spark, folder, store, feed)
        base = bronze._with_rescue(bronze.base)
        lines = landed_lines(spark, folder, feed)
        landings = base.select("source_file", "landed_at").unionByName(lines.select("source_file", "landed_at"))
        latest = landings.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
        rebuilt = base.join(latest, ["source_file", "landed_at"], "left_semi").unionByName(
            bronze.parse(lines.join(latest, ["source_file", "landed_at"], "left_semi"))
        )
        stored = store.replace(rebuilt, BRONZE_DATASETS[feed])
        summary = stored.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(RESCUED).alias("rescued"),
        ).select(F.lit(feed).alias("feed"), "source_file", "rows", "rescued")
        out = summary if out is None else out.unionByName(summary)
    return out


def filled_columns(table: DataFrame) -> DataFrame:
    """Rows with a value, per file and column of a bronze table: (source_file, column_name, filled)."""
    counts = table.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"n_{c}") for c in table.columns if c != "source_file"])
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows" if c == "source_file" else f"`n_{c}`").alias("filled"))
        for c in table.columns
    ]
    return counts.select("source_file", F.inline(F.array(*pairs)))


def load_evolving_folders(spark: SparkSession, folder: str, landing: str, store: Store) -> DataFrame:
    """Load each feed's new files from ``landing/<feed>``, letting its bronze table gain the fields they bring.

    The schema grows first and is recorded in ``store``, where every later load finds it; then files whose name the
    table lacks are loaded once.  Gives the rows with a value per feed, file and column.
    """
    start(spark)
    out = None
    for feed in FEED_TABLES:
        lines = numbered_lines(dated_files(spark.read, f"{landing}/{feed}"))
        named = lines.withColumn("feed", F.lit(feed))
        inferred = schemas.infer_json_schema(named) if FEED_KINDS[feed] == "json" else schemas.infer_csv_schema(named)
        bronze = bronze_feed(spark, folder, store, feed)
        bronze = bronze.evolve(schemas.add_columns(store, bronze.name, bronze.schema, inferred))
        bronze.load(lines, BRONZE_RULES[bronze.name])
        filled = filled_columns(bronze.read()).select(F.lit(feed).alias("feed"), "*")
        out = filled if out is None else out.unionByName(filled)
    return out


def load_customer_list(spark: SparkSession, folder: str, path: str, store: Store) -> DataFrame:
    """Customers from one CSV file, with the types of bronze users, stored as ``customer_list``.

    Values that fit no column stay in the stored ``_rescued_data``; the returned rows hold the customer's fields.
    """
    fields = json_fields(read_table(spark, folder, FEED_TABLES["users"]).schema)
    return store.replace(read_csv_file(spark, path, fields), "customer_list").select(*fields.names)
