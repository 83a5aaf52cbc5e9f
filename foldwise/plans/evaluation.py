"""Evaluation jobs shared by the data sets: learned models under each protocol.

The ``*_scores`` functions take prepared rows of any table (see :func:`foldwise.plans.datasets.prepare_table`)
and only return scores. The jobs below them do the same for a named data set: each prepares the valid rows of a data set once (persisted), runs a
protocol from :mod:`foldwise.operators.tuning` or
:mod:`foldwise.operators.nb_protocols`, appends its run record and returns
the protocol's few score rows as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, trains
from foldwise.operators import nb_protocols, tuning
from foldwise.operators.learners import CLASSIFIERS, ModelSpec, NaiveBayes, make_estimator, with_class_count, with_vector
from foldwise.operators.metrics import classification_scores, paired_counts, r2
from foldwise.operators.prepare import Task
from foldwise.plans import datasets as D
from foldwise.plans.common import RUN_SEEDS, grid_row, grid_rows, record, small_frame, sweep_rows
from foldwise.session import cached
from foldwise.sources.runlog import Stopwatch, stopwatch

ROWS_PER_FIT_TASK = 500_000  # fits hold unpacked rows, so their tasks are cut by rows and not by file size
MLP_OUTPUTS = 4  # the default perceptron's output width, wider only for tables of more classes


def learning_rows(p: D.Prepared, partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Key, label, the MLlib feature vector and the features in ``keep``, redistributed if a partition count is given."""
    label = with_class_count("label", p.n_classes) if p.n_classes else F.col("label")
    data = with_vector(p.rows, p.features).select(p.key, label, "features", *keep)
    return data if partitions is None else data.repartition(partitions)


def estimator(p: D.Prepared, spec: ModelSpec, seed: int = 42) -> Estimator | NaiveBayes:
    if spec.model == "naive_bayes":
        return NaiveBayes(tuple(p.features), p.n_classes, float(spec.params.get("smoothing", 1.0)))
    return make_estimator(spec, len(p.features), seed=seed, n_out=max(MLP_OUTPUTS, p.n_classes))


def rows_for(p: D.Prepared, specs: Iterable[ModelSpec], partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`learning_rows` with what the given models read: naive Bayes takes the feature columns, the others the vector."""
    return learning_rows(p, partitions, [*(p.features if any(s.model == "naive_bayes" for s in specs) else ()), *keep])


def probability_of(model: str, index: int) -> Column:
    """The probability of one class in the output of a fitted classifier; naive Bayes must have two classes."""
    if model == "naive_bayes":
        return F.when(F.col("prediction") == index, F.col("probability")).otherwise(1 - F.col("probability"))
    return vector_to_array("probability")[index]


def timed_accuracy(train: DataFrame, test: DataFrame, estimator: Estimator | NaiveBayes) -> tuple:
    """``(accuracy, seconds)`` of one fit and its scoring."""
    with stopwatch() as watch:
        _, value = tuning.score(estimator.fit(train).transform(test), "accuracy")
        watch.stop()
    return value, watch.seconds


def _protocol_scores(
    p: D.Prepared, spec: ModelSpec, metric: str, runs: Sequence[tuning.RunSpec], partitions: int | None
) -> list[tuple]:
    make = lambda _, seed: estimator(p, spec, seed)
    results = tuning.run_protocol(rows_for(p, [spec], partitions), p.key, [0], make, metric, runs)
    return [(r.run, r.n_test, r.value) for r in sorted(results, key=lambda r: r.run)]


def repeated_holdout_scores(p: D.Prepared, spec: ModelSpec, metric: str, partitions: int | None = None) -> list[tuple]:
    """Five 80/20 splits (seeds 0..4); ten-fold CV on each training side (fold seed = split seed);
    refit; score on the test side. Returns ``[(run, n_test, value)]``."""
    return _protocol_scores(p, spec, metric, [tuning.RunSpec(r, r, r, 42) for r in range(5)], partitions)


def fixed_holdout_scores(p: D.Prepared, spec: ModelSpec, metric: str, partitions: int | None = None) -> list[tuple]:
    """One fixed 80/20 split (seed 42); run r uses fold and model seed 42+r; ten-fold CV, refit,
    score on the test side. Returns ``[(run, n_test, value)]``."""
    runs = [tuning.RunSpec(r, 42, seed, seed) for r, seed in enumerate(RUN_SEEDS)]
    return _protocol_scores(p, spec, metric, runs, partitions)


def grid_scores(p: D.Prepared, specs: dict[int, ModelSpec], metric: str) -> list[tuple]:
    """Ten-fold CV (fold seed 42) of every candidate on the 80% side (seed 42); the best is refitted
    and scored on the test side. Returns ``[(candidate id, cv, chosen, test)]``."""
    ids = sorted(specs)
    make = lambda cand, seed: estimator(p, specs[cand], seed)
    (res,) = tuning.run_protocol(rows_for(p, specs.values()), p.key, ids, make, metric, [tuning.RunSpec(0, 42, 42, 42)])
    return [(g, res.cv[g], g == res.chosen, res.value if g == res.chosen else None) for g in ids]


def select_model(spark: SparkSession, table: DataFrame, task: Task, grid: Sequence) -> DataFrame:
    """Chooses the best classifier and settings for any table with one row per key: all families in one cross-validation.

    ``grid`` holds the candidates' settings, as rows of the param_grid table; regressors are passed over. Ten-fold CV on the 80%
    side gives ``cv_accuracy``; the highest (ties to the lower grid_id) is chosen, refitted and scored on the other 20%.
    Naive Bayes needs features that are not negative.
    """
    specs = {r["grid_id"]: ModelSpec.from_grid(r) for r in grid if r["model"] in CLASSIFIERS}
    with D.prepare_table(table, task) as p:
        scores = grid_scores(p, specs, "accuracy")
    rows = [(g, specs[g].model, cv, chosen, test) for g, cv, chosen, test in scores]
    return small_frame(spark, rows, "grid_id int, model string, cv_accuracy double, chosen boolean, test_accuracy double")


def repeated_kfold_scores(p: D.Prepared, spec: ModelSpec, metric: str, seeds: Sequence[int] = RUN_SEEDS, k: int = 10) -> list[tuple]:
    """For each seed and fold, the score of a model of any family fitted on the other folds: ``[(run, fold, n_test, value)]``."""
    folds = {seed: f"_fold_{seed}" for seed in seeds}
    rows, out = cached(rows_for(p, [spec]).withColumns({c: fold_of(seed, F.col(p.key), k) for seed, c in folds.items()})), []
    try:
        for run, seed in enumerate(seeds):
            pred = tuning.held_out_predictions(rows, p.key, {"prediction": lambda s: estimator(p, spec, s)}, seed, k=k, fold_column=folds[seed])
            scored = r2(pred, ("fold",)) if metric == "r2" else classification_scores(pred, ("fold",))
            out += [(run, r["fold"], r["n_test"], r[metric]) for r in scored.collect()]
    finally:
        rows.unpersist()
    return sorted(out)


def paired_comparison(p: D.Prepared, specs: Sequence[ModelSpec], k: int = 10) -> list:
    """:func:`foldwise.operators.metrics.paired_counts` of the models' held-out predictions in k folds (seed 42)."""
    rows = cached(rows_for(p, specs).withColumn("_fold", fold_of(42, F.col(p.key), k)))
    try:
        makers = {s.model: (lambda seed, s=s: estimator(p, s, seed)) for s in specs}
        return paired_counts(tuning.held_out_predictions(rows, p.key, makers, k=k, fold_column="_fold"), list(makers)).collect()
    finally:
        rows.unpersist()


def repeated_holdout_cv(
    spark: SparkSession, base: str, ds: D.Dataset, grid_id: int, metric: str, partitions: int | None = None,
    setting_id: int = 0, log: bool = True,
) -> tuple[list[tuple], float]:
    """:func:`repeated_holdout_scores` of a data set, and the seconds taken; logs the mean."""
    spec = ModelSpec.from_grid(grid_row(spark, base, grid_id))
    with stopwatch() as watch, D.prepare(D.valid(spark, base, ds, packed=True), ds) as p:
        rows = repeated_holdout_scores(p, spec, metric, partitions)
        watch.stop()
    if log:
        _log_mean(spark, watch, ds, spec.model, "repeated_holdout_cv", metric, rows, grid_id, setting_id, partitions)
    return rows, watch.seconds


def fixed_holdout_cv(
    spark: SparkSession, base: str, ds: D.Dataset, grid_id: int, partitions: int | None = None,
    setting_id: int = 0, log: bool = True,
) -> tuple[list[tuple], float]:
    """Accuracy by :func:`fixed_holdout_scores` of a data set, and the seconds taken; logs the mean."""
    spec = ModelSpec.from_grid(grid_row(spark, base, grid_id))
    with stopwatch() as watch, D.prepare(D.valid(spark, base, ds, packed=True), ds) as p:
        rows = fixed_holdout_scores(p, spec, "accuracy", partitions)
        watch.stop()
    if log:
        _log_mean(spark, watch, ds, spec.model, "fixed_holdout_cv", "accuracy", rows, grid_id, setting_id, partitions)
    return rows, watch.seconds


def _log_mean(spark, watch, ds, model, protocol, metric, rows, grid_id, setting_id, partitions):
    values = [r[2] for r in rows]
    mean = None if any(v is None for v in values) else sum(values) / len(values)
    record(spark, watch, dataset=ds.table, model=model, protocol=protocol, metric=metric, value=mean,
           grid_id=grid_id, setting_id=setting_id, partitions=partitions)
    return mean


def grid_cv(spark: SparkSession, base: str, ds: D.Dataset, model: str, metric: str) -> list[tuple]:
    """:func:`grid_scores` of every grid entry of ``model`` on a data set."""
    specs = {r["grid_id"]: ModelSpec.from_grid(r) for r in grid_rows(spark, base, model)}
    with D.prepare(D.valid(spark, base, ds, packed=True), ds) as p:
        return grid_scores(p, specs, metric)


def fit_predict(
    spark: SparkSession, base: str, ds: D.Dataset, grid_id: int, train_pct: int = 80, keep: Sequence[str] = ()
) -> DataFrame:
    """Test rows of the 80/20 split (seed 42) with the prediction of a model fitted on the rest, and the features in ``keep``."""
    spec = ModelSpec.from_grid(grid_row(spark, base, grid_id))
    p = D.stored(spark, base, ds)
    n = p.rows.count()
    # Stored rows are packed tightly: one input split may hold millions of them.
    tasks = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_FIT_TASK)) if n > ROWS_PER_FIT_TASK else None
    data = learning_rows(p, tasks, keep)
    pred = tuning.fit_predict(data, p.key, estimator(p, spec), train_pct)
    return pred.select(p.key, "label", F.col("prediction").cast("double").alias("prediction"), *keep)


def holdout_classification(spark: SparkSession, base: str, ds: D.Dataset, grid_id: int, train_pct: int) -> tuple:
    """``(n_train, n_test, accuracy, weighted_precision)`` of one learned model on a holdout split."""
    spec = ModelSpec.from_grid(grid_row(spark, base, grid_id))
    with D.prepare(D.valid(spark, base, ds, packed=True), ds) as p:
        data = cached(learning_rows(p))
        t = trains(42, F.col(p.key), train_pct)
        model = estimator(p, spec).fit(data.where(t))
        s = classification_scores(model.transform(data.where(~t))).first()
        n_train = data.where(t).count()
        data.unpersist()
    return n_train, s["n_test"], s["accuracy"], s["weighted_precision"]


def compare_models(spark: SparkSession, base: str, ds: D.Dataset) -> DataFrame:
    """:func:`comparison` of naive Bayes, random forest and perceptron on a data set.

    One row per model and metric with value, seconds of that model's fit and
    scoring, and rank = 1 + the number of models with a strictly higher value.
    Appends one run record (accuracy) per model.
    """
    specs = [ModelSpec.from_grid(grid_row(spark, base, g)) for g in (4, 9)]
    with D.prepare(D.valid(spark, base, ds, packed=True), ds) as p:
        out = comparison(p, specs)
    for model, gid, acc, _, watch in out:
        record(spark, watch, dataset=ds.table, model=model, protocol="holdout", metric="accuracy", value=acc,
               grid_id=gid)
    return ranking(spark, out)


def comparison(p: D.Prepared, specs: Sequence[ModelSpec]) -> list[tuple]:
    """Naive Bayes and the models of ``specs`` on the same 80/20 split (seed 42):
    ``[(model, grid id, accuracy, weighted precision, stopwatch)]``. Features must not be negative."""
    p.rows.count()
    with stopwatch() as watch:
        res = nb_protocols.holdout(p.rows, p.key, p.features, p.n_classes, train_pct=80, seed=42, smoothing=1.0)
        watch.stop()
    out = [("naive_bayes", 1, res.accuracy, res.weighted_precision, watch)]
    data = cached(learning_rows(p))
    data.count()  # so that no model's time includes filling the cache
    t = trains(42, F.col(p.key), 80)
    for spec in specs:
        with stopwatch() as watch:
            fitted = estimator(p, spec).fit(data.where(t))
            s = classification_scores(fitted.transform(data.where(~t))).first()
            watch.stop()
        out.append((spec.model, spec.grid_id, s["accuracy"], s["weighted_precision"], watch))
    data.unpersist()
    return out


def ranking(spark: SparkSession, out: Sequence[tuple]) -> DataFrame:
    """The result of :func:`comparison` as a table, ranked per metric."""
    rows = []
    for model, _, acc, wp, watch in out:
        rows += [(model, "accuracy", acc, watch.seconds), (model, "weighted_precision", wp, watch.seconds)]
    ranked = []
    for model, metric, value, seconds in rows:
        higher = sum(1 for m2, k2, v2, _ in rows if k2 == metric and v2 is not None and value is not None and v2 > value)
        ranked.append((model, metric, value, seconds, 1 + higher))
    return small_frame(spark, ranked, "model string, metric string, value double, seconds double, rank int")


def partition_sweep(spark: SparkSession, base: str, protocol) -> DataFrame:
    """Runs ``protocol(partitions, setting_id) -> (rows, seconds)`` at each swept partition count."""
    out = []
    for s in sweep_rows(spark, base, "partitions"):
        rows, seconds = protocol(s["partitions"], s["setting_id"])
        values = [r[2] for r in rows]
        mean = None if any(v is None for v in values) else sum(values) / len(values)
        out.append((s["setting_id"], s["partitions"], mean, seconds))
    return small_frame(spark, out, "setting_id int, partitions int, mean_accuracy double, seconds double")


def scores_frame(spark: SparkSession, rows: Sequence[tuple], metric: str) -> DataFrame:
    return small_frame(spark, rows, f"run int, n_test bigint, {metric} double")


__all__ = ["Stopwatch"]
