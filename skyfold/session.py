"""Session settings and the shared work folder.

Operators compute calendar days and hours in UTC, so the session time zone is
pinned to UTC.  Jobs that write tables, checkpoints or stream state do so under
the folder the cluster names in ``spark.checkpoint.dir``; a folder is created
only for local sessions that have none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator relies on.

    UTC day boundaries; adaptive execution to coalesce small shuffles and split
    skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Partition labels are dates as text; read them back as text, never guessed.
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stream state.

    Read from ``spark.checkpoint.dir``.  When unset on a local session, a
    private folder is created and registered; a cluster session without the
    setting is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="skyfold-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
