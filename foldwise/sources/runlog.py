"""The run log: one row per evaluation, appended by many applications.

A record pairs an evaluation's score with its wall time and the application's
effective resource settings. Every evaluation gives a record of its own. A job
that may be stopped and restarted passes a run token, any text that is the same
in the restarted application: the record's run_id is derived from the token and
what was evaluated, and names the file that holds the record, so the restarted
job neither loses its record nor writes it twice, even beside an old one that still runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import path_exists

RUN_LOG_SCHEMA = (
    "run_id bigint, app_id string, dataset string, model string, protocol string, metric string, "
    "value double, seconds double, master string, partitions int, default_parallelism int, "
    "executor_instances int, executor_cores int, setting_id int, grid_id int, started_at timestamp"
)
RUN_LOG_COLUMNS = [c.strip().split(" ")[0] for c in RUN_LOG_SCHEMA.split(",")]
IDENTITY = ("dataset", "model", "protocol", "metric", "setting_id", "grid_id")


def _int_conf(spark: SparkSession, key: str) -> int | None:
    value = spark.sparkContext.getConf().get(key, None)
    try:
        return int(value) if value is not None else None
    except ValueError:
        return None


def effective_settings(spark: SparkSession) -> dict:
    """Settings in effect for this application; null when the application did not set them."""
    sc = spark.sparkContext
    return {
        "app_id": sc.applicationId,
        "master": sc.master,
        "default_parallelism": _int_conf(spark, "spark.default.parallelism"),
        "executor_instances": _int_conf(spark, "spark.executor.instances"),
        "executor_cores": _int_conf(spark, "spark.executor.cores"),
    }


@dataclass
class Stopwatch:
    """Wall time of an evaluation, from its start to the action that produced its scores."""

    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    _t0: float = field(default_factory=time.perf_counter)
    seconds: float | None = None

    def stop(self) -> float:
        self.seconds = max(time.perf_counter() - self._t0, 1e-9)
        return self.seconds


@contextmanager
def stopwatch():
    sw = Stopwatch()
    try:
        yield sw
    finally:
        if sw.seconds is None:
            sw.stop()


def run_id_for(run_token: str | None = None, **fields) -> int:
    """A positive 58-bit id: derived from the token and what is evaluated (see ``IDENTITY``), or random without a token."""
    text = uuid.uuid4().hex if run_token is None else "|".join([run_token, *(f"{k}={fields.get(k)}" for k in IDENTITY)])
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16) >> 2


def make_record(
    spark: SparkSession,
    *,
    dataset: str,
    model: str,
    protocol: str,
    metric: str,
    value: float | None,
    watch: Stopwatch,
    setting_id: int = 0,
    grid_id: int | None = None,
    partitions: int | None = None,
    run_token: str | None = None,
) -> dict:
    rec = effective_settings(spark)
    rec.update(
        dataset=dataset,
        model=model,
        protocol=protocol,
        metric=metric,
        value=None if value is None else float(value),
        seconds=float(watch.seconds if watch.seconds is not None else watch.stop()),
        partitions=partitions,
        setting_id=setting_id,
        grid_id=grid_id,
        started_at=watch.started_at,
    )
    rec["run_id"] = run_id_for(run_token, **rec)
    return rec


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def find_record(spark: SparkSession, log_path: str, run_id: int) -> DataFrame | None:
    """The log's row with this id, or None (the lookup is pushed down to the scan)."""
    if not path_exists(spark, log_path):
        return None
    found = read_log(spark, log_path).where(F.col("run_id") == F.lit(run_id)).limit(1)
    return found if found.count() > 0 else None


def append_record(spark: SparkSession, log_path: str, record: dict) -> DataFrame:
    """Appends ``record``; returns the log's row with its run_id.

    The row is written aside and then moved to a file named after its run_id. The file system keeps one file of a name, so
    two applications that append the same record at once, or one after the other, leave it once, without looking first.
    """
    row = spark.createDataFrame([tuple(record[c] for c in RUN_LOG_COLUMNS)], RUN_LOG_SCHEMA)
    aside = f"{log_path}/_append-{uuid.uuid4().hex}"  # names with a leading underscore are not read as data
    row.coalesce(1).write.parquet(aside)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(aside).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    (written,) = [f.getPath() for f in files.listStatus(path(aside)) if f.getPath().getName().startswith("part-")]
    files.rename(written, path(f"{log_path}/run-{record['run_id']}.parquet"))
    files.delete(path(aside), True)
    return read_log(spark, log_path).where(F.col("run_id") == F.lit(record["run_id"]))


def log_evaluation(spark: SparkSession, log_path: str | None, **fields) -> dict:
    """Builds and appends one record; returns the record (``log_path=None`` only builds it)."""
    rec = make_record(spark, **fields)
    if log_path is not None:
        append_record(spark, log_path, rec)
    return rec
