"""Session-level helpers: the shared work folder for checkpoints and snapshots."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it is
    used as given (or, failing that, the SparkContext's checkpoint folder).
    Only a local session (a test, a laptop) that leaves both unset gets a fresh
    local folder, recorded in the session so later calls agree; a cluster
    session without one is an error, never a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        existing = _rdd_checkpoint_dir(spark)
        if existing:
            root = existing
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="logflow-")
        else:
            raise ValueError(
                f"set {CHECKPOINT_CONF} to storage shared by all executors; "
                "a machine-local folder cannot hold checkpoints on a cluster"
            )
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:  # some deployments refuse runtime changes to core settings
            pass
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    except Exception:  # Spark Connect sessions expose no SparkContext
        pass
    return root


def _rdd_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:  # Spark Connect sessions expose no SparkContext
        return False


def partitions_for(df, bytes_per_partition: int = 128 * 1024 * 1024) -> int:
    """A partition count that keeps about ``bytes_per_partition`` per partition.

    Uses the optimizer's size estimate of ``df`` (file sizes scaled by the
    projected columns), and never fewer partitions than the cluster's default
    parallelism, so every core has work on small inputs.
    """
    floor = default_parallelism(df.sparkSession)
    size = estimated_bytes(df)
    if size is None:
        return floor
    return max(floor, -(-size // bytes_per_partition))


def default_parallelism(spark: SparkSession) -> int:
    """Cores available to the session (falls back to the shuffle-partition setting)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:  # Spark Connect sessions expose no SparkContext
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def session_zone(spark: SparkSession) -> str:
    """The session time zone, used to render timestamps in an explicit zone."""
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
