"""Session settings and the shared folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution with skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Adaptive execution merges small shuffle partitions up to the advisory size, but an initial number that is too low leaves
# large ones. Small pieces compress worse, so the initial number is no higher than some 6 GB of shuffled data need.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(master: str | None = None, app_name: str = "basketworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``DEFAULT_CONF`` on an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def use_small_partitions(spark: SparkSession) -> None:
    """Lets the number of partitions grow with the input, so that a task's share of order lines keeps its size.

    A setting that the session names itself stays. Sizes are those of compressed data: order lines take more than thirty
    times as much when a task sorts and groups them.
    """
    for key, value in SMALL_PARTITIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session without it
    gets a fresh temporary folder, registered as its checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketworks-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"
