"""Session settings and the shared working folder of stateful jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "partpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Timestamps in the tables carry no zone, so the session zone is pinned to
    UTC. AQE coalesces small shuffles and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


TABLE_TIME_ZONE = "UTC"


def use_table_time_zone(spark: SparkSession) -> None:
    """Pin the session zone to the one the tables' zone-less timestamps are
    read in, so capture days do not depend on where a job runs."""
    if spark.conf.get("spark.sql.session.timeZone", None) != TABLE_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TABLE_TIME_ZONE)


#: Pages go to a Python worker in batches of about so many bytes.
PAGE_BATCH_BYTES = 4 << 20


def use_page_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds of captured pages at once, however large and many they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PAGE_BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stateful jobs (stores, commit logs, stream checkpoints) keep their files
    under it. Only when no checkpoint folder is configured, as in a local
    session, a fresh local folder is made and registered with the context
    (the setting itself cannot change while the application runs).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="partpulse-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run.

    Nothing is created here: Spark's writers create the folders on the
    checkpoint root's file system when they write."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
