"""Where jobs keep durable state: run log, checkpoints, stored tables.

Everything durable lives under one shared folder. It is taken from the
``spark.foldwise.workDir`` setting, else from the application's checkpoint
directory (``spark.checkpoint.dir``). Only a local-mode application with
neither setting gets a fresh private folder; on a cluster a shared folder must
be configured, because executors on other machines cannot see a local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.foldwise.workDir"
RUN_LOG_CONF = "spark.foldwise.runLog"


def checkpoint_dir(spark: SparkSession) -> str:
    """The application's checkpoint folder, set to a private folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster application needs a shared folder for "
            "checkpoints, run logs and stream state"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldwise-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for the run log, stream checkpoints and stored tables."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/foldwise"


def run_log_path(spark: SparkSession) -> str:
    """The run log that evaluations append to (parquet folder)."""
    configured = spark.conf.get(RUN_LOG_CONF, None)
    if configured:
        return configured.rstrip("/")
    return work_dir(spark) + "/run_log"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, where Spark itself would look for the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def cached(df: DataFrame) -> DataFrame:
    """Persists df in as many partitions as its size calls for, not in the number its last shuffle had."""
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)
