"""Cross-validation and holdout protocols for estimators of any model family.

Split and fold membership come from the key hash, so they are the same at any
partitioning. Within a protocol all fold fits are independent Spark jobs;
they are submitted from a small thread pool so the cluster runs several at
once (Spark schedules concurrent jobs of one application side by side).
Forests and perceptrons come first: all of a protocol learn in the same passes over the rows. Each
fold model is scored right after its fit with one aggregation; only scores
come back to the driver. The input is persisted once for all fits, together
with each row's fold, so that no fit hashes the keys again, and released when
the protocol returns.
"""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, trains
from foldwise.operators import forest, perceptron
from foldwise.operators.metrics import accuracy, classification_scores, r2
from foldwise.session import cached

FIT_PARALLELISM_CONF = "spark.foldwise.fitParallelism"


def fit_parallelism(rows: DataFrame) -> int:
    """Concurrent fits: the configured number, else as many as fit into storage memory, at most
    twice the default parallelism and 32.

    Iterative MLlib fits on small inputs are bound by per-job latency, so
    running more fits than cores keeps the executors busy. Each fit keeps its
    own copy of its training rows in storage memory, so on large inputs fewer
    run at once. ``rows`` is the persisted, filled input.
    """
    spark = rows.sparkSession
    configured = spark.conf.get(FIT_PARALLELISM_CONF, None)
    if configured:
        return int(configured)
    size = rows.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    executors = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().iterator()
    free = 0
    while executors.hasNext():
        free += executors.next()._2()
    return max(1, min(32, 2 * spark.sparkContext.defaultParallelism, free // max(size, 1)))


def score(pred: DataFrame, metric: str) -> tuple[int, float | None]:
    """(n_test, value) of a prediction table for accuracy, weighted_precision or r2."""
    if metric == "r2":
        row = r2(pred).first()
        return (0, None) if row is None else (int(row["n_test"]), row["r2"])
    row = (accuracy(pred) if metric == "accuracy" else classification_scores(pred)).first()
    return (0, None) if row is None else (int(row["n_test"] or 0), row[metric])


@dataclass
class RunSpec:
    """One run of a protocol: how to split, fold and seed it."""

    run: int
    split_seed: int
    fold_seed: int
    model_seed: int
    train_pct: int = 80


@dataclass
class RunResult:
    run: int
    cv: dict[int, float | None]  # candidate -> mean fold score
    chosen: int
    n_test: int
    value: float | None
    fold_scores: dict[tuple[int, int], float | None] = field(default_factory=dict)
    test_predictions: DataFrame | None = None


def require_full_folds(rows: DataFrame, folds: dict[str, Column], k: int) -> None:
    """Fails if a fold is empty. ``folds`` names each fold column; its null rows belong to no fold. One pass for all."""
    counts = rows.select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), c.alias("fold")) for n, c in folds.items()])).alias("f"))
    found = {tuple(r) for r in counts.where("f.fold IS NOT NULL").select("f.*").distinct().collect()}
    empty = [(name, i) for name in folds for i in range(k) if (name, i) not in found]
    if empty:
        raise ValueError(f"empty folds: {empty[:10]}")


def learn_together(
    rows: DataFrame, fits: Mapping[Hashable, tuple[Estimator, str, int | None]], forests: bool = True
) -> dict[Hashable, Callable]:
    """Fits the perceptrons and ``forests`` among the estimators in shared passes; for each of them, a function that gives its model.

    Each estimator comes with a fold column and the fold that it doesn't learn from. Rows of no fold take no part.
    """
    chosen = {at: (e, F.col(fold).isNotNull() if out is None else F.col(fold) != out) for at, (e, fold, out) in fits.items()}
    grown = forest.learn_together(rows, fits) if forests else {}
    return {at: (lambda model=model: model) for at, model in grown.items()} | perceptron.learn_together(rows, chosen)


def held_out_predictions(
    rows: DataFrame, key: str, makers: Mapping[str, Callable[[int], Estimator]], fold_seed: int = 42, model_seed: int = 42,
    k: int = 10, parallelism: int | None = None, skip_empty: bool = False, fold_column: str | None = None,
    forests_together: bool = False,
) -> DataFrame:
    """Every row once: key, label, ``fold`` and, per model, the prediction of the fit on the other folds.

    ``makers`` gives each model's estimator for a seed. All fits are independent jobs. The result is computed when it is used,
    so ``rows`` should be persisted until then. An empty fold fails the job, or is passed over with ``skip_empty``;
    then a table whose rows all lie in one fold, with nothing to fit on, gives no row. ``fold_column`` names a persisted column
    that holds ``fold_of(fold_seed, key, k)``; without it every fit hashes all keys again. Forests are the estimators' own fits,
    unless ``forests_together`` lets them learn in shared passes, which large tables need.
    """
    fold = fold_of(fold_seed, F.col(key), k) if fold_column is None else F.col(fold_column)
    if skip_empty:
        folds = sorted(r[0] for r in rows.select(fold).distinct().collect())
        folds = folds if len(folds) > 1 else []
    else:
        require_full_folds(rows, {str(fold_seed): fold}, k)
        folds = list(range(k))
    rows = rows.withColumn("fold", fold)
    wanted = {(m, i): (make(model_seed), "fold", i) for i in folds for m, make in makers.items()}
    ready = learn_together(rows, wanted, forests_together)
    with cf.ThreadPoolExecutor(max_workers=parallelism or fit_parallelism(rows)) as pool:
        fits = {at: pool.submit(ready[at]) if at in ready else pool.submit(e.fit, rows.where(F.col(c) != i)) for at, (e, c, i) in wanted.items()}
        models = {at: fit.result() for at, fit in fits.items()}
    out = rows.limit(0).select(key, "label", "fold", *[F.lit(0.0).alias(m) for m in makers])
    for i in folds:
        part, kept = rows.where(F.col("fold") == i), []
        for m in makers:
            part = models[m, i].transform(part).select(*rows.columns, *kept, F.col("prediction").cast("double").alias(m))
            kept.append(m)
        out = out.union(part.select(key, "label", "fold", *makers))
    return out


EstimatorFactory = Callable[[int, int], Estimator]  # (candidate id, seed) -> estimator


def run_protocol(
    data: DataFrame,
    key: str,
    candidates: Sequence[int],
    make: EstimatorFactory,
    metric: str,
    runs: Sequence[RunSpec],
    k: int | None = 10,
    parallelism: int | None = None,
    keep_predictions: bool = False,
) -> list[RunResult]:
    """For each run: k-fold CV of every candidate on the training side, refit of the best, test score.

    ``k=None`` skips CV (one candidate, refit only). The best candidate has the
    highest mean fold score, ties to the earlier candidate. Empty folds fail the job.
    """
    folds = {s.run: f"_fold_{s.run}" for s in runs}  # null on the test side
    rows = cached(data.withColumns({
        folds[s.run]: F.when(trains(s.split_seed, F.col(key), s.train_pct), F.lit(0) if k is None else fold_of(s.fold_seed, F.col(key), k))
        for s in runs
    }))
    try:
        if k is None:
            rows.count()
        else:
            require_full_folds(rows, {f"run {run}": F.col(c) for run, c in folds.items()}, k)
        workers = parallelism or fit_parallelism(rows)

        def side(spec: RunSpec) -> tuple:
            fold = F.col(folds[spec.run])
            return rows.where(fold.isNotNull()), rows.where(fold.isNull())

        wanted = {
            (s.run, cand, i): (make(cand, s.model_seed), folds[s.run], i)
            for s in runs for cand in candidates for i in range(k or 0)
        }
        if len(candidates) == 1:
            wanted |= {(s.run, candidates[0], None): (make(candidates[0], s.model_seed), folds[s.run], None) for s in runs}
        ready = learn_together(rows, wanted)

        def fitted(spec: RunSpec, cand: int, i: int | None, train: DataFrame):
            at = (spec.run, cand, i)
            return ready[at]() if at in ready else make(cand, spec.model_seed).fit(train)

        def fold_job(spec: RunSpec, cand: int, i: int):
            train, _ = side(spec)
            fold = F.col(folds[spec.run])
            model = fitted(spec, cand, i, train.where(fold != i))
            return score(model.transform(train.where(fold == i)), metric)[1]

        def refit_job(spec: RunSpec, cand: int):
            train, test = side(spec)
            pred = fitted(spec, cand, None, train).transform(test)
            n, value = score(pred, metric)
            return n, value, (pred.drop(*folds.values()) if keep_predictions else None)

        with cf.ThreadPoolExecutor(max_workers=workers) as pool:
            fold_futures = {}
            early_refits = {}
            if len(candidates) == 1:
                # With one candidate the refit does not depend on the CV scores.
                early_refits = {spec.run: pool.submit(refit_job, spec, candidates[0]) for spec in runs}
            if k is not None:
                for spec in runs:
                    for cand in candidates:
                        for i in range(k):
                            fold_futures[(spec.run, cand, i)] = pool.submit(fold_job, spec, cand, i)
            fold_scores = {key_: f.result() for key_, f in fold_futures.items()}
            chosen: dict[int, int] = {}
            cv_by_run: dict[int, dict[int, float | None]] = {}
            for spec in runs:
                cv = {}
                for cand in candidates:
                    if k is None:
                        cv[cand] = None
                        continue
                    scores = [fold_scores[(spec.run, cand, i)] for i in range(k)]
                    cv[cand] = None if any(s is None for s in scores) else sum(scores) / k
                cv_by_run[spec.run] = cv
                defined = [c for c in candidates if cv[c] is not None]
                chosen[spec.run] = (
                    sorted(defined, key=lambda c: (-cv[c], list(candidates).index(c)))[0] if defined else candidates[0]
                )
            if not early_refits:
                ready |= learn_together(rows, {
                    (s.run, chosen[s.run], None): (make(chosen[s.run], s.model_seed), folds[s.run], None) for s in runs
                })
            refits = early_refits or {spec.run: pool.submit(refit_job, spec, chosen[spec.run]) for spec in runs}
            results = []
            for spec in runs:
                n, value, pred = refits[spec.run].result()
                per_fold = {(c, i): fold_scores[(spec.run, c, i)] for c in candidates for i in range(k or 0)}
                results.append(RunResult(spec.run, cv_by_run[spec.run], chosen[spec.run], n, value, per_fold, pred))
        return results
    finally:
        if not keep_predictions:
            rows.unpersist()


def fit_predict(
    data: DataFrame, key: str, estimator: Estimator, train_pct: int = 80, seed: int = 42
) -> DataFrame:
    """Fits on the training side of the key-hash split and returns the test rows with predictions."""
    t = trains(seed, F.col(key), train_pct)
    model = estimator.fit(data.where(t))
    return model.transform(data.where(~t))
