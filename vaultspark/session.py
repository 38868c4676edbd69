"""Spark session settings and the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that the warehouse relies on, applied by ``local_session``.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vaultspark") -> SparkSession:
    """A local session for tests and timing runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written state: the session's ``spark.checkpoint.dir``.

    On a cluster this names storage that every executor and the driver can
    reach.  Only a local session may leave it unset; it then gets a new local
    folder.  On a cluster that folder could not be shared, so the job fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Connect) session has no SparkContext
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vaultspark-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root for one job's written tables."""
    return f"{shared_root(spark)}/vaultspark/{name}-{uuid.uuid4().hex[:12]}"
