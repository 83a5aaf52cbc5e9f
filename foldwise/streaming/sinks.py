"""Running streams to completion and reading their per-epoch outputs.

``run_available`` processes everything that has arrived (``availableNow``)
and stops; with the same checkpoint folder a later call continues after the
last committed micro-batch. Jobs write each micro-batch's result to
``<root>/epoch=<id>``: a replayed batch overwrites its own folder with the
same rows, so replays never double a result. Folders are listed through
Hadoop's file system API, so any storage scheme works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_available(
    df: DataFrame, mode: str, checkpoint: str, process: Callable[[DataFrame, int], None]
) -> None:
    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs under ``root`` whose output was committed (has ``_SUCCESS``), ascending."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_epoch(spark: SparkSession, root: str) -> DataFrame:
    epochs = committed_epochs(spark, root)
    if not epochs:
        raise ValueError(f"no committed micro-batch output under {root}")
    return spark.read.parquet(f"{root}/epoch={epochs[-1]}")
