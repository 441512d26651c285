"""Session helpers: where jobs keep their own files, and a session for command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, where jobs keep their own output.

    ``spark.checkpoint.dir`` is read from the session, then the folder set with
    ``SparkContext.setCheckpointDir``; when neither is set the warehouse folder is used, which
    on a cluster is shared storage as well.  A local warehouse folder is refused unless the
    master is local too, because executors would each write to a disk of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and (root.startswith("file:") or "://" not in root):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder unless the session already did."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse a folder."""
    return f"{work_root(spark)}/cadenza/{job}/run-{uuid.uuid4().hex}"


def build_session(app: str = "cadenza", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution on, as the jobs expect; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()
