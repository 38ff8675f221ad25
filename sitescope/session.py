"""Session helpers: building a session for the jobs and locating shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the settings every job relies on (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs keep models, lineage cuts and their default outputs below it, so that every
    executor sees them. On a cluster it is an error to run such a job without one; a
    local-mode session, whose executors share the driver's file system, gets a new
    folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="sitescope-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder below the checkpoint root, for one run's output."""
    return f"{checkpoint_root(spark)}/sitescope/{kind}/run-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the truncated frame.

    The data survives the loss of the executors that computed it, and later plans read
    it instead of recomputing its lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
