"""Session settings the engine relies on, and where it keeps intermediate tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job of the engine expects. Periods are UTC calendar periods, and
# Parquet timestamps are written with usable min/max statistics.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task lists many files or folders; by default each one is a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's session settings (idempotent, session-scoped)."""
    for key, value in ENGINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and scratch state.

    It is the one the cluster names in ``spark.checkpoint.dir``. Where that is not
    set, it lies in the warehouse folder, which the cluster shares as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return re.sub(r"^file:/(?!/)", "file:///", root.rstrip("/"))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
