"""Holdout splits, repeated splits and k-fold assignment by key hash.

All assignments are column expressions of the key, so they cost no shuffle,
no sort and no extra pass, and they are identical at every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.hashing import FOLD, SPLIT, fold_of, key_hash, trains


def holdout_split(df: DataFrame, key: str, train_pct: int = 80, seed: int = 42, name: str = "split") -> DataFrame:
    """Adds ``split`` = 'train' or 'test'."""
    side = F.when(trains(seed, F.col(key), train_pct), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(name, side)


def holdout_hash(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Adds the split hash ``h`` itself (useful for audits of the assignment)."""
    return df.withColumn("h", key_hash(SPLIT, seed, F.col(key)))


def with_runs(df: DataFrame, seeds: Sequence[int], run: str = "run", seed: str = "seed") -> DataFrame:
    """One copy of each row per run, with the run number and its seed.

    The copies are generated inside the scan's pipeline (no shuffle); callers
    aggregate them map-side right away.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias(run), F.lit(s).alias(seed)) for i, s in enumerate(seeds)])
    return df.withColumn("_run", F.explode(pairs)).select("*", f"_run.{run}", f"_run.{seed}").drop("_run")


def repeated_split(df: DataFrame, key: str, train_pct: int = 80, seeds: Sequence[int] = range(5)) -> DataFrame:
    """Adds ``run`` and ``split``: one independent split per seed."""
    runs = with_runs(df, list(seeds))
    side = F.when(trains(F.col("seed"), F.col(key), train_pct), F.lit("train")).otherwise(F.lit("test"))
    return runs.withColumn("split", side)


def kfold_assign(df: DataFrame, key: str, k: int = 10, seed=42, name: str = "fold") -> DataFrame:
    """Adds ``fold`` in 0..k-1; ``seed`` may be a column (one per run)."""
    return df.withColumn(name, fold_of(seed, F.col(key), k))


def fold_train_test(df: DataFrame, fold: int, fold_col: str = "fold") -> tuple[DataFrame, DataFrame]:
    """Training rows (all other folds) and test rows (the fold) of one fold."""
    return df.where(F.col(fold_col) != F.lit(fold)), df.where(F.col(fold_col) == F.lit(fold))


def fold_sides(df: DataFrame, k: int, fold_col: str = "fold") -> DataFrame:
    """One row per (fold i, row): side 'test' when the row is in fold i, else 'train'."""
    return df.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).select(
        "*",
        F.when(F.col(fold_col) == F.col("_i"), F.lit("test")).otherwise(F.lit("train")).alias("side"),
    )


__all__ = [
    "FOLD",
    "SPLIT",
    "fold_sides",
    "fold_train_test",
    "holdout_hash",
    "holdout_split",
    "kfold_assign",
    "repeated_split",
    "with_runs",
]
