"""Session helpers: a tuned SparkSession, UTC time and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


TASKS_PER_CORE = 8


def build_session(app: str = "pitwall", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE coalesces small shuffles and splits skewed join partitions at run time,
    the session clock is UTC so drop dates map to fixed instants, and the web UI
    stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    set_up(spark)
    return spark


def set_up(spark: SparkSession) -> None:
    """Settings every job relies on.

    The session time zone is UTC, as drop dates and start times are UTC instants. Adaptive execution may plan small
    tasks, or one task would write hundreds of folders of a few rows each, one after the other. Folders are listed by
    several tasks per core, not by thousands.
    """
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (every executor has to reach it). Only a local
    session without one gets a private folder, so tests and laptops just work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pitwall-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/pitwall/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(purpose: str) -> str:
    """A unique catalog name, so runs in one session never collide."""
    return f"{purpose}_{uuid.uuid4().hex[:10]}"
