"""Bronze -> strict silver as a stream of appended rows.

The bronze folder is read as a file stream: only files not yet recorded in
the checkpoint are processed, each exactly once, and the Parquet sink commits
its output files in its own log together with the checkpoint, so a restart
after a stop neither loses nor repeats rows.  Readers of the silver folder
see committed files only.  The transform is a stateless projection and
filter, so batch boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retention.operators.cleaning import clean_orders, clean_users

CLEANERS = {"users": clean_users, "orders": clean_orders}


def silver_stream(spark: SparkSession, bronze_path: str, schema: StructType, feed: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The strict silver rows of ``feed`` as a streaming DataFrame over the bronze folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return CLEANERS[feed](reader.parquet(bronze_path), strict=True)


def append_stream(df: DataFrame, target: str, checkpoint: str, once: bool = True,
                  interval: str = "10 seconds") -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once; the folder is created if needed.

    ``once`` processes what is available and stops (``availableNow``);
    otherwise the stream keeps running on a processing-time trigger.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start(target)


def drain(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` stream has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
