"""Session helpers: checkpoint folder and a ready-made session for command-line runs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder, and return it.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is. Only when nothing is set does the library fall back to a folder under
    the session's warehouse directory, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = checkpoint_root(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint_root(spark: SparkSession) -> str:
    """Stable shared folder for checkpoints that must outlive a session (stream progress).

    ``spark.checkpoint.dir`` when the cluster names one, else a folder under
    the warehouse directory. Unlike ``SparkContext.getCheckpointDir()`` it has
    no per-session suffix, so a restarted stream finds its progress.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def build_session(app_name: str = "panelforge", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off, for command-line runs."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
