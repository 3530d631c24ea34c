"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "postlens") -> SparkSession:
    """Return a session configured the way the library expects.

    Adaptive execution re-plans joins at runtime, coalesces small shuffle
    partitions and splits skewed join partitions; the session time zone is
    pinned to UTC because months and days are UTC calendar units.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    The cluster names this folder; jobs write intermediate tables, streaming
    checkpoints and scratch outputs below it.  Only a local-mode session with
    no such setting gets a fresh private folder (the test setting); on a
    cluster the setting is required, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="postlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/postlens/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, cutting its lineage
    (a lost executor then re-reads the files instead of recomputing)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
