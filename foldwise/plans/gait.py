"""Jobs over the gait readings (joint angle over the gait cycle, regression)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, row_key
from foldwise.operators import tuning
from foldwise.operators.learners import ModelSpec
from foldwise.operators.metrics import r2
from foldwise.operators.splits import repeated_split as assign_repeated_split
from foldwise.operators.validate import write_clean_and_quarantine
from foldwise.plans import datasets as D
from foldwise.plans import evaluation as E
from foldwise.plans.common import grid_row, small_frame
from foldwise.session import cached, fresh_dir

DS = D.GAIT
KEY = DS.key
READINGS_PER_TASK = 500_000  # when copies of a reading collapse: bounds the memory of a task at any table size
READINGS_PER_TRIAL = 606  # 2 legs x 3 joints x time 0..100
TRIAL = ["subject", "condition", "replication"]


def ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Writes the clean readings (one row per reading) and the quarantine; returns the clean table."""
    clean, _ = write_clean_and_quarantine(D.raw(spark, base, DS), DS.rules, fresh_dir(spark, "gait_ingest"))
    return spark.read.parquet(clean)


def repeated_split(spark: SparkSession, base: str) -> DataFrame:
    """Five independent 80/20 sides (seeds 0..4) of every distinct reading."""
    ids = D.raw(spark, base, DS).select(KEY).dropDuplicates([KEY])
    return assign_repeated_split(ids, KEY, 80, range(5)).select(KEY, "run", "split")


def trial_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Rows, readings, missing and repeated readings, and null angles of every trial.

    Two aggregations: copies of a reading collapse first (keyed by trial and
    reading), then each trial is summarised from partial sums. The readings
    are spread by id before the first one: nearly all ids differ, so combining
    them per input split would only hold a whole split in memory.
    """
    readings = D.raw(spark, base, DS)
    per_reading = (
        readings.repartition(max(1, -(-readings.count() // READINGS_PER_TASK)), KEY)
        .groupBy(*TRIAL, KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in ("leg", "joint", "time")],
            F.max(F.col("angle").isNull().cast("int")).alias("null_angle"),
        )
    )
    return per_reading.groupBy(*TRIAL).agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        (F.lit(READINGS_PER_TRIAL) - F.countDistinct(F.struct("leg", "joint", "time"))).cast("bigint").alias("n_missing"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.sum("null_angle").cast("bigint").alias("n_null_angle"),
    )


def forest_fit_predict(spark: SparkSession, base: str) -> DataFrame:
    """Random forest regressor (grid 7) fitted on the 80% side; held-out readings with predictions."""
    pred = E.fit_predict(spark, base, DS, 7)
    return pred.select(KEY, F.col("label").alias("angle"), "prediction")


def forest_r2_by_joint(spark: SparkSession, base: str) -> DataFrame:
    """R² of the forest's held-out predictions for each joint."""
    scored = E.fit_predict(spark, base, DS, 7, keep=("joint",)).withColumn("joint", F.col("joint").cast("int"))
    return r2(scored, ("joint",)).select("joint", "n_test", "r2")


def forest_repeated_holdout_cv(spark: SparkSession, base: str) -> DataFrame:
    """Random forest regressor (grid 7): five 80/20 splits, ten-fold CV on each training side, test R².

    Also quarantines the rejected readings; appends one run record with the mean R².
    """
    D.write_quarantine(spark, base, DS)
    rows, _ = E.repeated_holdout_cv(spark, base, DS, 7, "r2")
    return E.scores_frame(spark, rows, "r2")


def forest_grid_cv(spark: SparkSession, base: str) -> DataFrame:
    """Chooses the forest regressor settings by ten-fold CV over the grid; scores the choice on the 20%."""
    rows = E.grid_cv(spark, base, DS, "random_forest_regressor", "r2")
    return small_frame(spark, rows, "grid_id int, cv_r2 double, chosen boolean, test_r2 double")


def forest_new_people(spark: SparkSession, base: str) -> DataFrame:
    """R² of the forest (grid 7) on readings, people and trials it never saw, each by ten-fold CV over that unit.

    Only the first may share people and trials with the training readings, so the differences show what the model has
    learned of single people. Empty folds are passed over: there may be fewer people than folds.
    """
    spec, rows = ModelSpec.from_grid(grid_row(spark, base, 7)), []
    units = {"reading": KEY, "subject": "person", "trial": "trial"}
    readings = D.valid(spark, base, DS).withColumns({"person": F.col("subject"), "trial": row_key(TRIAL)})
    with D.prepare(readings, DS, extra=("person", "trial")) as p:
        folds = {f"_fold_{unit}": fold_of(42, F.col(key), 10) for unit, key in units.items()}
        data = cached(E.learning_rows(p, keep=("person", "trial")).withColumns(folds))
        for unit, key in units.items():
            n_units = data.select(key).distinct().count()
            maker = {"prediction": lambda seed: E.estimator(p, spec, seed)}
            pred = tuning.held_out_predictions(data, key, maker, skip_empty=True, fold_column=f"_fold_{unit}", forests_together=True)
            n_tested, value = tuning.score(pred, "r2")
            rows.append((unit, n_units, n_tested, value))
        data.unpersist()
    return small_frame(spark, rows, "unit string, n_units bigint, n_tested bigint, r2 double")
