"""Continuous ingest of landed CSV event files into bronze events.

The landing folder (subfolders ``source_file=<name>/landed_at=<time>``) is read
as a file stream, whole files in the order in which they were written.  Each
micro-batch becomes landed lines and is handed to the bronze loader, which appends every file name exactly once: a micro-batch replayed
after a failure finds its files either committed (and skips them) or not
(and loads them again into the same load partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retention.sources.ingest import BronzeFeed
from retention.sources.landing import dated_files, numbered_lines


def start_event_ingest(spark: SparkSession, root: str, bronze: BronzeFeed, checkpoint: str,
                       interval: str = "5 seconds", max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Keep loading event files that land below ``root`` into ``bronze``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).persist()
        try:
            bronze.load(lines)
        finally:
            lines.unpersist()

    return (
        dated_files(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger), root)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
