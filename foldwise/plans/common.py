"""Helpers shared by the named jobs: settings tables, run records, small results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import run_log_path
from foldwise.sources.runlog import Stopwatch, log_evaluation
from foldwise.sources.tables import read_table

PARAM_GRID_SCHEMA = (
    "grid_id int, model string, smoothing double, num_trees int, max_depth int, "
    "hidden_layers array<int>, max_iter int, block_size int"
)
SWEEP_SETTINGS_SCHEMA = (
    "setting_id int, axis string, executor_instances int, executor_cores int, "
    "default_parallelism int, partitions int"
)

RUN_SEEDS = (42, 43, 44, 45, 46)  # one seed per run of the repeated protocols


def grid_rows(spark: SparkSession, base: str, model: str | None = None) -> list:
    """Rows of the small, fixed candidate-settings table, by grid_id."""
    df = read_table(spark, base, "param_grid", PARAM_GRID_SCHEMA)
    if model is not None:
        df = df.where(F.col("model") == model)
    return sorted(df.collect(), key=lambda r: r["grid_id"])


def grid_row(spark: SparkSession, base: str, grid_id: int):
    rows = [r for r in grid_rows(spark, base) if r["grid_id"] == grid_id]
    if not rows:
        raise ValueError(f"grid entry {grid_id} not found")
    return rows[0]


def sweep_rows(spark: SparkSession, base: str, axis: str) -> list:
    df = read_table(spark, base, "sweep_settings", SWEEP_SETTINGS_SCHEMA).where(F.col("axis") == axis)
    return sorted(df.collect(), key=lambda r: r["setting_id"])


def record(spark: SparkSession, watch: Stopwatch, **fields) -> dict:
    """Appends one evaluation record to the application's run log."""
    return log_evaluation(spark, run_log_path(spark), watch=watch, **fields)


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame of a protocol's few score rows (already computed by Spark)."""
    return spark.createDataFrame(list(rows), schema)
