"""Session helpers: a configured SparkSession and a shared work folder for checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidewater", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes.

    UTC session time zone (all timestamps are UTC), AQE with skew-join handling and partition
    coalescing on, and no web UI.  ``master`` is only set when given, so on a cluster the
    launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (e.g. ids kept for deduplication) lives in RocksDB on executor disk, not
        # in the JVM heap, and only the changes are written to the checkpoint on each batch.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``).

    Streaming checkpoints, staged tables and saved models go here.  The setting is read from
    the session; it must point to storage every executor can reach.  With ``unique`` a fresh
    sub-folder is used so concurrent runs never share state.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    path = os.path.join(base, *parts) if parts else base
    if unique:
        path = os.path.join(path, uuid.uuid4().hex[:12])
    return path
