"""Session settings every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Ride timestamps are local wall-clock times stored without a zone; they keep
    their wall-clock value only when read, truncated and compared in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress state write there.  When the
    setting is absent and Spark runs in local mode (tests, notebooks) a fresh
    temporary folder is used; on a cluster the setting is required because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="ridegrid-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme for code that must touch the local file system."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return os.fspath(uri)


# Settings these jobs are designed around on a large cluster: adaptive
# execution re-plans joins and partition counts from runtime sizes, splits
# skewed join partitions and rebalances skewed writes; input splits and
# post-shuffle partitions aim at a few hundred MB per task.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": UTC,
}


def apply_large_cluster_defaults(spark: SparkSession) -> dict[str, str]:
    """Set each of :data:`LARGE_CLUSTER_SETTINGS` that the session does not
    already set explicitly; returns the settings applied.  Values chosen by
    the cluster's own configuration are left alone."""
    applied = {}
    conf = spark.sparkContext.getConf()
    for key, value in LARGE_CLUSTER_SETTINGS.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
