"""Session helpers: time zone and a shared scratch folder for written tables."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All hours, days and epoch conversions in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session: ``spark.checkpoint.dir``, else the context's checkpoint folder. Only
    when neither is set in a local session is a fresh local folder made and registered as the
    context's checkpoint folder, so that every later call agrees. On a cluster each machine would
    write to its own disk there, so a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakecdc-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lakecdc/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n`` (the session's value after).

    A streaming query copies the session's settings when it starts and records the number of
    state partitions in its checkpoint, so starting it inside this block fixes that number for
    the life of the checkpoint without changing the caller's session.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
