"""Session set-up and the shared work folder.

All jobs expect the session time zone to be UTC: raw dates carry no zone and
are defined as UTC wall-clock times.  Jobs that persist tables, checkpoints or
snapshots do so below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster).  Only when that setting is absent
and Spark runs in local mode do we create a private scratch folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; all are runtime (session) settings.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution coalesce the partitions of persisted plans too;
    # otherwise a persisted shuffle result keeps every (tiny) shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(master: str = "local[*]", app: str = "retention", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and snapshots.

    Taken from ``spark.checkpoint.dir``.  If it is unset in local mode a new
    scratch folder is made and registered as the checkpoint directory; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() appends a per-application subfolder; use its parent.
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="retention-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
