"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SHARED_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "macroseries",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of
    its own; a cluster session must be configured with a shared path.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get(_SHARED_KEY, None) or sc.getConf().get(_SHARED_KEY, None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_SHARED_KEY} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="macroseries-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
