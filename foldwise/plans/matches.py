"""Jobs over game matches (hero picks and outcome; the largest and widest table).

The raw table's columns are named by position: match, time, outcome, cluster,
mode and type, then one column per hero. Naive Bayes features are cluster,
mode and type plus, per hero, two indicators: picked by the first team and
picked by the second team (229 features).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import utc_month
from foldwise.functions.hashing import fold_of, key_hash, trains
from foldwise.operators import nb_protocols
from foldwise.operators import naive_bayes as nb
from foldwise.operators.learners import ModelSpec
from foldwise.operators.metrics import accuracy, classification_scores
from foldwise.operators.prepare import repartition_input
from foldwise.operators.splits import with_runs
from foldwise.operators.stats_store import StatsStore, nonzero_stats
from foldwise.operators.validate import reason_counts
from foldwise.plans import datasets as D
from foldwise.plans import evaluation as E
from foldwise.plans.common import RUN_SEEDS, grid_row, grid_rows, record, small_frame
from foldwise.session import cached, fresh_dir
from foldwise.sources.runlog import stopwatch

DS = D.MATCHES
KEY = DS.key
TRAIN_PCT = 90
REDISTRIBUTE_TO = 200
CURVE_SHARES = (1, 3, 10, 30, 100)  # percent of the training matches
Z_99 = 2.58  # two-sided 99% normal quantile for the sampling margin


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct matches per rejection reason (or valid) and server cluster (null cluster on its own)."""
    counts = reason_counts(D.raw(spark, base, DS), DS.rules, by=("cluster_id",))
    return counts.select("reason", "cluster_id", "n_rows", "n_ids")


def label_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Class index of the outcomes ('1', '-1'), most frequent first."""
    return D.dictionary(D.valid(spark, base, DS), DS)


def repartition(spark: SparkSession, base: str) -> DataFrame:
    """Redistributes the raw rows into 200 partitions; reports partitions, rows and distinct ids."""
    spread = repartition_input(D.raw(spark, base, DS), REDISTRIBUTE_TO).persist()  # shuffled once for both counts
    try:
        n_rows, n_ids = spread.agg(F.count(F.lit(1)), F.countDistinct(KEY)).first()
        row = (spread.rdd.getNumPartitions(), n_rows, n_ids)
    finally:
        spread.unpersist()
    return small_frame(spark, [row], "partitions int, n_rows bigint, n_distinct_ids bigint")


def _prepared(spark, base, extra=()):
    return D.prepare(D.valid(spark, base, DS, packed=True), DS, extra=extra)


def nb_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes with one 90/10 holdout: accuracy and weighted precision.

    Reads the raw table with its columns named by position, quarantines the
    rejected rows and appends one run record (accuracy).
    """
    D.write_quarantine(spark, base, DS)
    with stopwatch() as watch, _prepared(spark, base) as p:
        res = nb_protocols.holdout(p.rows, KEY, p.features, p.n_classes, train_pct=TRAIN_PCT, seed=42)
        watch.stop()
    record(spark, watch, dataset="matches", model="naive_bayes", protocol="holdout", metric="accuracy",
           value=res.accuracy, grid_id=1)
    return small_frame(
        spark, [(res.n_train, res.n_test, res.accuracy, res.weighted_precision)],
        "n_train bigint, n_test bigint, accuracy double, weighted_precision double",
    )


def nb_model(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes fitted on the 90% side, as one row per class and feature."""
    with _prepared(spark, base) as p:
        models, _ = nb_protocols.holdout_model(p.rows, KEY, p.features, TRAIN_PCT)
        rows = nb.model_rows(spark, models, p.features)
    return small_frame(
        spark, rows,
        "label double, feature string, pi double, theta double",
    )


def predictions(p: D.Prepared) -> DataFrame:
    """Held-out matches scored by the model of the 90% side (label, prediction, probability)."""
    models, _ = nb_protocols.holdout_model(p.rows, KEY, p.features, TRAIN_PCT)
    test = p.rows.where(~trains(42, F.col(KEY), TRAIN_PCT))
    return nb.predict(test, models, p.features, p.n_classes, with_probability=True)


def nb_predict(spark: SparkSession, base: str) -> DataFrame:
    """Each held-out match with its true class index, predicted index and posterior."""
    return predictions(D.stored(spark, base, DS)).select(KEY, "label", "prediction", "probability")


def nb_accuracy_by_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the held-out predictions per server cluster (each cluster on its own).

    The grouping aggregates map-side, so the hot cluster costs one partial row
    per task. The result has one row per cluster code, a fixed small set.
    """
    with D.prepare(D.valid(spark, base, DS, packed=True), DS, extra=("cluster_id",)) as p:
        scored = predictions(p)
        rows = accuracy(scored, ("cluster_id_raw",)).select(
            F.col("cluster_id_raw").alias("cluster_id"), "n_test", "accuracy"
        ).collect()
    return small_frame(spark, [tuple(r) for r in rows], "cluster_id int, n_test bigint, accuracy double")


def nb_weighted_precision_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision of the held-out predictions per game mode (a few codes)."""
    with D.prepare(D.valid(spark, base, DS, packed=True), DS, extra=("game_mode",)) as p:
        rows = classification_scores(predictions(p), ("game_mode_raw",)).select(
            F.col("game_mode_raw").alias("game_mode"), "n_test", "accuracy", "weighted_precision"
        ).collect()
    return small_frame(
        spark, [tuple(r) for r in rows], "game_mode int, n_test bigint, accuracy double, weighted_precision double"
    )


def nb_repeated_kfold(spark: SparkSession, base: str) -> DataFrame:
    """Five runs (seeds 42..46) of ten-fold naive Bayes CV over all valid matches; logs the mean."""
    with stopwatch() as watch, _prepared(spark, base) as p:
        res = nb_protocols.repeated_kfold(p.rows, KEY, p.features, p.n_classes, RUN_SEEDS, k=10)
        rows = sorted(tuple(r) for r in res.fold_scores().select("run", "fold", "n_test", "accuracy").collect())
        watch.stop()
    per_run: dict[int, list] = {}
    for r in rows:
        per_run.setdefault(r[0], []).append(r[3])
    mean = None
    if all(v is not None for vs in per_run.values() for v in vs):
        mean = sum(sum(vs) / len(vs) for vs in per_run.values()) / len(per_run)
    record(spark, watch, dataset="matches", model="naive_bayes", protocol="repeated_kfold", metric="accuracy",
           value=mean, grid_id=1)
    return small_frame(spark, rows, "run int, fold int, n_test bigint, accuracy double")


def nb_smoothing_cv(spark: SparkSession, base: str) -> DataFrame:
    """Chooses the naive Bayes smoothing by ten-fold CV on the 90% side; scores the choice on the 10%."""
    candidates = [(r["grid_id"], r["smoothing"]) for r in grid_rows(spark, base, "naive_bayes")]
    with _prepared(spark, base) as p:
        res = nb_protocols.smoothing_cv(p.rows, KEY, p.features, p.n_classes, candidates, train_pct=TRAIN_PCT)
    return small_frame(
        spark, res.rows, "grid_id int, smoothing double, cv_accuracy double, chosen boolean, test_accuracy double"
    )


def sample_fraction(n_test: int, min_rows: int = 10_000, min_share: float = 0.01) -> float:
    """Inclusion probability so a Bernoulli sample reaches max(1% of rows, 10,000 rows) with
    overwhelming probability (target plus six standard deviations)."""
    if n_test <= 0:
        return 1.0
    target = max(math.ceil(min_share * n_test), min(min_rows, n_test))
    return min(1.0, (target + 6.0 * math.sqrt(target) + 1.0) / n_test)


def nb_accuracy_approx(spark: SparkSession, base: str) -> DataFrame:
    """Holdout accuracy estimated from a uniform sample of the test side, with a 99% margin.

    The sample keeps a test match when its own hash falls below the inclusion
    probability: a Bernoulli sample that is reproducible and independent of
    layout, drawn inside the scan with no sort or shuffle.
    """
    with _prepared(spark, base) as p:
        test = p.rows.where(~trains(42, F.col(KEY), TRAIN_PCT))
        n_test = test.count()
        frac = sample_fraction(n_test)
        draw = key_hash("sample", 42, F.col(KEY)).cast("double") / float(2**32)
        sample = test.where(draw < F.lit(frac))
        models, _ = nb_protocols.holdout_model(p.rows, KEY, p.features, TRAIN_PCT)
        s = accuracy(nb.predict(sample, models, p.features, p.n_classes)).first()
    n, acc = int(s["n_test"]), s["accuracy"]
    margin = Z_99 * math.sqrt(acc * (1 - acc) / n) if n else None
    return small_frame(spark, [(n, acc, margin)], "n_sampled bigint, approx_accuracy double, margin double")


def forest_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (grid 4) with one 90/10 holdout: accuracy and weighted precision."""
    row = E.holdout_classification(spark, base, D.MATCH_PICKS, 4, TRAIN_PCT)
    return small_frame(spark, [row], "n_train bigint, n_test bigint, accuracy double, weighted_precision double")


def mlp_fixed_holdout_cv(spark: SparkSession, base: str) -> DataFrame:
    """Perceptron (grid 9, 116 inputs): one fixed 80/20 split, five cross-validated fits, test accuracy."""
    rows, _ = E.fixed_holdout_cv(spark, base, D.MATCH_PICKS, 9)
    return E.scores_frame(spark, rows, "accuracy")


def statistic_features() -> list[tuple[str, str]]:
    """(name, SQL expression) of every naive Bayes feature, in model order."""
    return list(zip(DS.task.features, DS.task.feature_sql()))


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def month_batches(valid: DataFrame) -> list[str]:
    """Calendar months (UTC) of play that hold valid matches, in order ('2026-01', ...)."""
    months = valid.select(utc_month(F.col("played_at"), _session_tz(valid)).alias("m")).distinct().collect()
    return sorted(r["m"] for r in months)


def nb_stats_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merges each month's valid matches into a stored statistics table, January to June.

    Returns the stored table after the last month: per outcome and feature the
    number of distinct valid matches and the feature sum.
    """
    store = StatsStore(spark, fresh_dir(spark, "matches_nb_stats"), KEY)
    valid = cached(D.valid(spark, base, DS, packed=True))
    try:
        month = utc_month(F.col("played_at"), _session_tz(valid))
        for m in month_batches(valid):
            store.merge(valid.where(month == m), "win", D.packed_nonzero(), DS.task.features)
    finally:
        valid.unpersist()
    return store.current().select(F.col("cls").alias("win"), "feature", "n_matches", "feature_sum")


def nb_statistics_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome and feature: distinct valid matches and feature sum, over the whole table at once."""
    return nb_statistics(D.valid(spark, base, DS, packed=True))


def nb_statistics(valid: DataFrame) -> DataFrame:
    """Per outcome and feature: distinct valid matches and feature sum (one batch pass)."""
    stats = nonzero_stats(D.pack_picks(valid), "win", D.packed_nonzero(), DS.task.features)
    return stats.select(F.col("cls").alias("win"), "feature", "n_matches", "feature_sum")


def nb_fold_statistics(spark: SparkSession, base: str) -> DataFrame:
    """The sums behind every fold model of the repeated CV: matches and feature sums outside the fold, per run, fold and outcome."""
    with _prepared(spark, base) as p:
        assigned = with_runs(p.rows, RUN_SEEDS).withColumn("fold", fold_of(F.col("seed"), F.col(KEY), 10))
        stats = nb.leave_one_out(nb.collect_stats(nb.class_stats(assigned, "label", p.features, ("run", "fold")), ("run", "fold")), 10)
        outcome = {int(label): int(value) for value, label in p.classes}
    rows = [(*s.group, outcome[s.label], s.n, [int(x) for x in s.sums]) for s in stats]
    wide = small_frame(spark, rows, "run int, fold int, win int, n_matches bigint, sums array<bigint>")
    names = F.array(*[F.lit(f) for f in DS.task.features])
    return wide.select("run", "fold", "win", "n_matches", F.explode(F.arrays_zip(names.alias("feature"), F.col("sums").alias("total"))).alias("f")).select(
        "run", "fold", "win", "f.feature", "n_matches", F.col("f.total").alias("feature_sum")
    )


def models_learning_curve(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and time of naive Bayes and random forest for growing shares of the training matches, on the same test part."""
    rows = []
    for ds, grid_id in ((DS, 1), (D.MATCH_PICKS, 4)):
        spec = ModelSpec.from_grid(grid_row(spark, base, grid_id))
        with D.prepare(D.valid(spark, base, ds, packed=True), ds) as p:
            data = p.rows if spec.model == "naive_bayes" else cached(E.learning_rows(p))
            test, rank = ~trains(42, F.col(KEY), TRAIN_PCT), key_hash("curve", 42, F.col(KEY)) % 100
            n_test = data.where(test).count()
            for share in CURVE_SHARES:
                train = data.where(~test & (rank < share))
                n_train = train.count()
                scored = E.timed_accuracy(train, data.where(test), E.estimator(p, spec)) if n_train and n_test else (None, None)
                rows.append((spec.model, share, n_train, n_test, *scored))
            data.unpersist()
    return small_frame(spark, rows, "model string, share_pct int, n_train bigint, n_test bigint, accuracy double, seconds double")
