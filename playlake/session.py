"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings results depend on: UTC calendar dates, ANSI arithmetic (overflow
# raises instead of wrapping) and ANSI store assignment (a value that does not
# fit its column fails the write).
SEMANTIC_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.storeAssignmentPolicy": "ANSI",
}
# Execution settings the plans are designed for; applied only where the
# session has not chosen a value, so a deployment's own tuning wins.
PERFORMANCE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session and return it."""
    for key, value in SEMANTIC_CONFIG.items():
        spark.conf.set(key, value)
    for key, value in PERFORMANCE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate tables, shared by all machines.

    That is the folder the session names in ``spark.checkpoint.dir``. A session
    without it uses a folder inside its warehouse, which is shared as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root; Spark creates it on the first write."""
    return f"{checkpoint_root(spark)}/playlake/{label}-{uuid.uuid4().hex[:12]}"
