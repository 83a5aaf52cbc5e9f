"""The run-log leaderboard, kept current while run records are appended.

Run records arrive as parquet files. A restart may append a record again
(same run_id, same start time); the stream counts each run_id once, however
late it arrives. The aggregation state is one row of sums per dataset, metric and
model; each micro-batch writes the whole ranked leaderboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.plans.runs import canonical_model, leaderboard_of
from foldwise.sources.runlog import RUN_LOG_SCHEMA
from foldwise.streaming.sinks import latest_epoch, run_available


def leaderboard(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUN_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    runs = (
        reader.parquet(source)
        .dropDuplicates(["run_id"])
        .where(F.col("value").isNotNull())
        .withColumn("model", canonical_model(F.col("model")))
    )
    sums = runs.groupBy("dataset", "metric", "model").agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("value").alias("sum_value"), F.max("value").alias("best_value")
    )

    def write(batch: DataFrame, epoch: int) -> None:
        board = batch.select(
            "dataset", "metric", "model", "n_runs", (F.col("sum_value") / F.col("n_runs")).alias("mean_value"),
            "best_value",
        )
        ranked = leaderboard_of_sums(board)
        ranked.write.mode("overwrite").parquet(f"{state_dir}/out/epoch={epoch}")

    run_available(sums, "complete", f"{state_dir}/checkpoint", write)
    return latest_epoch(spark, f"{state_dir}/out")


def leaderboard_of_sums(board: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    rank = F.rank().over(Window.partitionBy("dataset", "metric").orderBy(F.desc("mean_value")))
    return board.withColumn("rank", rank.cast("int"))


__all__ = ["leaderboard", "leaderboard_of", "canonical_model"]
