"""Session helpers: the UTC clock every job assumes and the shared job folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; all post, record and cost times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Jobs keep their outputs, stream checkpoints and start positions under it,
    so every executor and a restarted driver see the same files. A local
    session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="trendlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/trendlens/{job}/{uuid.uuid4().hex}"
