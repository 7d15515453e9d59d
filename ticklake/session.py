"""Session settings and shared work folders.

Jobs never read the clock or the environment at import time.  ``configure``
applies the settings every job relies on: a UTC session zone (bars and
daily groups are UTC), adaptive query execution with skew handling, and
Arrow for the few pandas steps.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir`` -- a shared file system all executors
reach -- so lost executors never take intermediate state with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Of members with one name in a JSON object, the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Partition values (symbols, dates) are read with the table schema,
    # never guessed from directory names.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's session settings and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: intermediate tables must live on
    storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/ticklake/{job}/{uuid.uuid4().hex}"
