"""Session helpers: a tuned local session and the job's shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "playtrail") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    AQE stays on so that shuffle partitions coalesce at runtime and skewed
    join partitions (a hot /16 network, a bot account) are split.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("PLAYTRAIL_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    It is the folder the session was started with (``spark.checkpoint.dir``)
    and is set on the context once.  Only a local-mode session with no such
    setting gets a fresh folder of its own, so that tests and single-machine
    runs work; a cluster session must name the folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            folder = tempfile.mkdtemp(prefix="playtrail-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/playtrail-runs/{name}-{uuid.uuid4().hex[:12]}"
