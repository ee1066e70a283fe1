"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for.  Adaptive execution
# re-plans joins at run time, coalesces small shuffle partitions and splits
# skewed ones; the hot business key relies on the skew-join rule.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication and running aggregates keep per-key state;
    # RocksDB keeps it off the JVM heap and spills to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starforge",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``: shared
    storage that outlives one application, so a model saved for given
    inputs is found again by a later session.  When the setting is absent
    the session's own checkpoint folder is used, and only when neither
    exists, as in a local session, a fresh local folder is created and
    installed as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_dir`."""
    return "/".join([work_dir(spark), *[p.strip("/") for p in parts]])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below :func:`work_dir`, one per call."""
    return work_path(spark, *parts, uuid.uuid4().hex)
