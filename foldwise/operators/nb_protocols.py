"""Naive Bayes evaluation protocols in two passes over the data.

Every protocol needs many models (one per run and fold, or per smoothing
candidate and fold), but naive Bayes statistics are sums. So each protocol
makes exactly two passes over the prepared rows, whatever the number of
models:

1. one grouped aggregation of class counts and feature sums per
   (run | candidate, fold, class), combined map-side, tiny after the shuffle;
2. one scoring projection where each row meets the model of its group through
   a size-checked broadcast join, followed by a grouped count of
   (group, label, prediction) pairs.

The per-fold statistics (groups x classes x features numbers, fixed by the
schema and protocol, not by the row count) are brought to the driver once;
the weights of every model follow from them there, as in MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, trains
from foldwise.operators import naive_bayes as nb
from foldwise.operators.metrics import classification_from_confusion, confusion_counts
from foldwise.operators.splits import with_runs

REFIT = -1  # the fold number of "all training rows" (the refit model)


@dataclass
class KFoldResult:
    """Per-fold confusion counts of a repeated k-fold naive Bayes evaluation."""

    confusion: DataFrame  # (run, fold, label, prediction, n)
    fold_sizes: dict[tuple[int, int], int]

    def fold_scores(self) -> DataFrame:
        """``(run, fold, n_test, correct, accuracy, weighted_precision)``."""
        return classification_from_confusion(self.confusion, ("run", "fold"))


def _check_folds(stats: list[nb.ClassStats], outer: Sequence[tuple], k: int) -> dict[tuple, int]:
    sizes: dict[tuple, int] = {}
    for st in stats:
        sizes[st.group] = sizes.get(st.group, 0) + st.n
    empty = [(*o, f) for o in outer for f in range(k) if sizes.get((*o, f), 0) == 0]
    if empty:
        raise ValueError(f"empty folds: {empty[:10]}")
    return sizes


def repeated_kfold(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    n_classes: int,
    seeds: Sequence[int],
    k: int = 10,
    smoothing: float = 1.0,
) -> KFoldResult:
    """For each seed (a run) and each fold, a model fitted on the other folds predicts the fold.

    Rows are copied once per run inside the scan pipeline; the fold of a row
    in run r is h('fold', seeds[r], key) mod k.
    """
    seeds = list(seeds)
    assigned = with_runs(rows, seeds).withColumn("fold", fold_of(F.col("seed"), F.col(key), k))
    fold_stats = nb.collect_stats(nb.class_stats(assigned, "label", features, by=("run", "fold")), ("run", "fold"))
    sizes = _check_folds(fold_stats, [(r,) for r in range(len(seeds))], k)
    models = nb.fit_models(nb.leave_one_out(fold_stats, k), smoothing)
    pred = nb.predict(assigned, models, features, n_classes, by=("run", "fold"))
    return KFoldResult(confusion_counts(pred, ("run", "fold")), sizes)


@dataclass
class HoldoutResult:
    n_train: int
    n_test: int
    accuracy: float | None
    weighted_precision: float | None
    models: list


def holdout_model(
    rows: DataFrame, key: str, features: Sequence[str], train_pct: int, seed: int = 42, smoothing: float = 1.0
) -> tuple[list, int]:
    """The model fitted on the training side of a split, and the number of training rows."""
    stats = nb.collect_stats(nb.class_stats(rows.where(trains(seed, F.col(key), train_pct)), "label", features))
    return nb.fit_models(stats, smoothing), sum(s.n for s in stats)


def holdout(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    n_classes: int,
    train_pct: int = 90,
    seed: int = 42,
    smoothing: float = 1.0,
) -> HoldoutResult:
    """One model on the training side, accuracy and weighted precision on the test side."""
    models, n_train = holdout_model(rows, key, features, train_pct, seed, smoothing)
    test = rows.where(~trains(seed, F.col(key), train_pct))
    pred = nb.predict(test, models, features, n_classes)
    s = classification_from_confusion(confusion_counts(pred)).first()
    if s is None:
        return HoldoutResult(n_train, 0, None, None, models)
    return HoldoutResult(n_train, int(s["n_test"] or 0), s["accuracy"], s["weighted_precision"], models)


def fit_all(rows: DataFrame, features: Sequence[str], smoothing: float = 1.0) -> list:
    """The model fitted on all rows."""
    return nb.fit_models(nb.collect_stats(nb.class_stats(rows, "label", features)), smoothing)


@dataclass
class GridResult:
    """``(grid_id, smoothing, cv_accuracy, chosen, test_accuracy)`` rows, as Python tuples."""

    rows: list[tuple]


def smoothing_cv(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    n_classes: int,
    candidates: Sequence[tuple[int, float]],
    train_pct: int = 80,
    split_seed: int = 42,
    fold_seed: int = 42,
    k: int = 10,
) -> GridResult:
    """Chooses the smoothing by k-fold CV on the training side and scores the choice on the test side.

    One statistics pass gives every (candidate, fold) model and the refit
    models (fold ``REFIT``: all training rows). One scoring pass scores each
    training row with its fold's models and each test row with the refit
    models of all candidates; only the chosen candidate's test score is
    reported, and the choice uses nothing but the CV scores.
    """
    is_train = trains(split_seed, F.col(key), train_pct)
    fold = F.when(is_train, fold_of(fold_seed, F.col(key), k)).otherwise(F.lit(REFIT))
    assigned = rows.withColumn("fold", fold)
    fold_stats = nb.collect_stats(
        nb.class_stats(assigned.where(F.col("fold") != REFIT), "label", features, by=("fold",)), ("fold",)
    )
    _check_folds(fold_stats, [()], k)
    train_stats = nb.leave_one_out(fold_stats, k) + nb.pooled(fold_stats, (REFIT,))
    smoothing = dict(candidates)
    per_candidate = [
        nb.ClassStats((gid, *st.group), st.label, st.n, st.sums) for gid, _ in candidates for st in train_stats
    ]
    models = nb.fit_models(per_candidate, lambda g: smoothing[g[0]])
    cand = F.array(*[F.lit(int(g)) for g, _ in candidates])
    scored_rows = assigned.withColumn("grid_id", F.explode(cand))
    pred = nb.predict(scored_rows, models, features, n_classes, by=("grid_id", "fold"))
    acc = {
        (int(r["grid_id"]), int(r["fold"])): r["accuracy"]
        for r in classification_from_confusion(confusion_counts(pred, ("grid_id", "fold")), ("grid_id", "fold")).collect()
    }
    cv: dict[int, float | None] = {}
    for gid, _ in candidates:
        scores = [acc.get((gid, f)) for f in range(k)]
        cv[gid] = None if any(s is None for s in scores) else sum(scores) / k
    chosen = choose_best(cv)
    out = []
    for gid, lam in candidates:
        test = acc.get((gid, REFIT)) if gid == chosen else None
        out.append((gid, float(lam), cv[gid], gid == chosen, test))
    return GridResult(out)


def choose_best(scores: dict[int, float | None]) -> int:
    """The candidate with the highest score; ties and order go to the lower id; nulls never win."""
    ranked = sorted((gid for gid, s in scores.items() if s is not None), key=lambda g: (-scores[g], g))
    if not ranked:
        raise ValueError("no candidate has a defined cross-validation score")
    return ranked[0]
