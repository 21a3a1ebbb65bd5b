"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time; UTC keeps date parts stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: How joins and adaptive execution deal out rows.  Sorted or made distinct, compressed rows of numbers take some
#: 25 times as much memory, so with Spark's 64 MB for each task, or with few partitions, large tables need gigabytes.  The same goes for
#: broadcast tables, which the driver holds for all jobs that run side by side.  A task that reads a table
#: likewise keeps the rows that it will shuffle in memory, some 10 times the size of its part of the file.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.autoBroadcastJoinThreshold": "2m",
}


def limit_task_size(spark: SparkSession) -> None:
    """Keep a task's share of shuffled rows small, however large the tables are.

    Queries run when their result is read, so the settings stay.
    """
    for key, value in TASK_SIZE_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own; a cluster must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marketlens jobs")
    folder = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def output_dir(spark: SparkSession, job: str, path: str | None = None) -> str:
    """Where a job stores its tables: ``path`` if given, else a new run folder."""
    if path:
        return path.rstrip("/")
    return f"{shared_dir(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def run_concurrently(fn, items, parallelism: int = 8) -> list:
    """Apply ``fn`` to each item in its own driver thread, so their Spark jobs run side by side.

    Results keep the order of ``items``; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))
