"""Jobs over the flower measurements (three varieties, balanced multiclass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import nb_protocols
from foldwise.operators.metrics import mean_score
from foldwise.operators.naive_bayes import model_rows
from foldwise.operators.prepare import feature_array
from foldwise.operators.splits import fold_sides, holdout_hash, kfold_assign, with_runs
from foldwise.operators.validate import reason_counts, write_clean_and_quarantine
from foldwise.plans import datasets as D
from foldwise.plans import evaluation as E
from foldwise.plans.common import RUN_SEEDS, grid_rows, record, small_frame, sweep_rows
from foldwise.session import fresh_dir
from foldwise.sources.runlog import Stopwatch, stopwatch

DS = D.FLOWERS
KEY = DS.key


def ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Writes the clean flowers (one row per flower) and the quarantine; returns the clean table."""
    clean, _ = write_clean_and_quarantine(D.raw(spark, base, DS), DS.rules, fresh_dir(spark, "flowers_ingest"))
    return spark.read.parquet(clean)


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct flowers per rejection reason, and of the valid rows."""
    return reason_counts(D.raw(spark, base, DS), DS.rules)


def label_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Class index of each variety, most frequent first."""
    return D.dictionary(D.valid(spark, base, DS), DS)


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each valid flower with its canonical variety and class index."""
    return D.stored(spark, base, DS, extra=("variety",)).rows.select(KEY, "variety", "label")


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The four measurements of each valid flower as one ordered array."""
    return feature_array(D.valid(spark, base, DS), DS.task).select(KEY, "features")


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 80/20 side of every flower id, with its hash."""
    ids = D.raw(spark, base, DS).select(KEY).dropDuplicates([KEY])
    hashed = holdout_hash(ids, KEY, seed=42)
    return hashed.select(KEY, "h", F.when(F.col("h") % 100 < 80, "train").otherwise("test").alias("split"))


def fold_train_test(spark: SparkSession, base: str) -> DataFrame:
    """For each of ten folds, every valid flower marked 'test' (in the fold) or 'train'."""
    folds = kfold_assign(D.valid(spark, base, DS).select(KEY), KEY, k=10, seed=42)
    return fold_sides(folds, 10).select(F.col("_i").alias("fold"), KEY, "side")


def fold_class_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Varieties on each side of every run and fold; flags training sides missing a class."""
    valid = D.valid(spark, base, DS).select(KEY, "variety")
    runs = kfold_assign(with_runs(valid, RUN_SEEDS), KEY, k=10, seed=F.col("seed"))
    per_fold = runs.groupBy("run", "fold", "variety").agg(F.count(F.lit(1)).alias("n_test"))
    totals = valid.groupBy("variety").agg(F.count(F.lit(1)).alias("n_total"))
    grid = (
        totals.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(len(RUN_SEEDS) - 1))))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(9))))
    )
    out = grid.join(per_fold, ["run", "fold", "variety"], "left").select(
        "run", "fold", "variety",
        (F.col("n_total") - F.coalesce(F.col("n_test"), F.lit(0))).cast("bigint").alias("n_train"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
    )
    return out.withColumn("missing_in_train", F.col("n_train") == 0)


def _prepared(spark: SparkSession, base: str, **kw) -> D.Prepared:
    return D.prepare(D.valid(spark, base, DS), DS, **kw)


def nb_repeated_kfold(spark: SparkSession, base: str, partitions: int | None = None, setting_id: int = 0) -> DataFrame:
    """Five runs of ten-fold naive Bayes CV: accuracy per run and fold.

    Also quarantines the rejected raw rows and appends one run record whose
    value is the mean over runs of the unweighted mean over folds.
    """
    D.write_quarantine(spark, base, DS)
    rows = _nb_kfold_rows(spark, base, partitions, setting_id)
    return small_frame(spark, rows, "run int, fold int, seed int, n_test bigint, accuracy double")


def _nb_kfold_rows(spark, base, partitions=None, setting_id=0, log=True):
    with stopwatch() as watch, _prepared(spark, base) as p:
        data = p.rows if partitions is None else p.rows.repartition(partitions)
        result = nb_protocols.repeated_kfold(data, KEY, p.features, p.n_classes, RUN_SEEDS, k=10)
        scores = sorted(result.fold_scores().collect(), key=lambda r: (r["run"], r["fold"]))
        watch.stop()
    rows = [(r["run"], r["fold"], RUN_SEEDS[r["run"]], r["n_test"], r["accuracy"]) for r in scores]
    mean = _mean_of_means(rows)
    if log:
        record(
            spark, watch, dataset="flowers", model="naive_bayes", protocol="repeated_kfold", metric="accuracy",
            value=mean, grid_id=1, setting_id=setting_id, partitions=partitions,
        )
    return rows if log else (rows, watch.seconds)


def _mean_of_means(rows) -> float | None:
    by_run: dict[int, list] = {}
    for r in rows:
        by_run.setdefault(r[0], []).append(r[4])
    if any(v is None for vs in by_run.values() for v in vs):
        return None
    means = [sum(vs) / len(vs) for vs in by_run.values()]
    return sum(means) / len(means) if means else None


def nb_kfold_mean_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Mean over runs of the unweighted mean over folds, the pooled accuracy and the score count."""
    with _prepared(spark, base) as p:
        result = nb_protocols.repeated_kfold(p.rows, KEY, p.features, p.n_classes, RUN_SEEDS, k=10)
        scores = result.fold_scores().persist()
        mean = mean_score(scores, "accuracy", ("run",)).withColumnRenamed("accuracy", "mean_accuracy")
        pooled = scores.agg(
            (F.sum("correct") / F.sum("n_test")).alias("pooled_accuracy"), F.count(F.lit(1)).alias("n_scores")
        )
        row = mean.first(), pooled.first()
        scores.unpersist()
    return small_frame(
        spark, [(row[0]["mean_accuracy"], row[1]["pooled_accuracy"], row[1]["n_scores"])],
        "mean_accuracy double, pooled_accuracy double, n_scores bigint",
    )


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """True against predicted class counts for every run and fold of the naive Bayes CV."""
    with _prepared(spark, base) as p:
        result = nb_protocols.repeated_kfold(p.rows, KEY, p.features, p.n_classes, RUN_SEEDS, k=10)
        rows = result.confusion.collect()
    return small_frame(
        spark, [(r["run"], r["fold"], r["label"], r["prediction"], r["n"]) for r in rows],
        "run int, fold int, label double, prediction double, n bigint",
    )


def nb_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes with one 90/10 holdout: accuracy and weighted precision; logs both."""
    with stopwatch() as watch, _prepared(spark, base) as p:
        res = nb_protocols.holdout(p.rows, KEY, p.features, p.n_classes, train_pct=90, seed=42)
        watch.stop()
    record(spark, watch, dataset="flowers", model="naive_bayes", protocol="holdout", metric="accuracy",
           value=res.accuracy, grid_id=1)
    return small_frame(
        spark, [(res.n_train, res.n_test, res.accuracy, res.weighted_precision)],
        "n_train bigint, n_test bigint, accuracy double, weighted_precision double",
    )


def nb_model(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes fitted to all valid flowers, as one row per class and feature."""
    with _prepared(spark, base) as p:
        models = nb_protocols.fit_all(p.rows, p.features)
        rows = model_rows(spark, models, p.features)
        names = {lab: v for v, lab in p.classes}
    return small_frame(
        spark, [(names[r[0]], *r) for r in rows],
        "value string, label double, feature string, pi double, theta double",
    )


def nb_smoothing_cv(spark: SparkSession, base: str) -> DataFrame:
    """Chooses the naive Bayes smoothing by ten-fold CV over the grid; scores the choice on the 20%."""
    candidates = [(r["grid_id"], r["smoothing"]) for r in grid_rows(spark, base, "naive_bayes")]
    with _prepared(spark, base) as p:
        res = nb_protocols.smoothing_cv(p.rows, KEY, p.features, p.n_classes, candidates, train_pct=80)
    return small_frame(
        spark, res.rows, "grid_id int, smoothing double, cv_accuracy double, chosen boolean, test_accuracy double"
    )


def nb_partition_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The naive Bayes CV at each swept partition count: mean accuracy and wall time per count.

    Membership of folds does not depend on layout, so the mean accuracy is
    the same at every count; only the wall time changes. One run record per
    count carries its setting and effective partition count.
    """
    out = []
    for s in sweep_rows(spark, base, "partitions"):
        watch = Stopwatch()
        rows, seconds = _nb_kfold_rows(spark, base, s["partitions"], s["setting_id"], log=False)
        mean = _mean_of_means(rows)
        out.append((s["setting_id"], s["partitions"], mean, seconds))
        watch.seconds = seconds
        record(spark, watch, dataset="flowers", model="naive_bayes", protocol="repeated_kfold", metric="accuracy",
               value=mean, grid_id=1, setting_id=s["setting_id"], partitions=s["partitions"])
    return small_frame(spark, out, "setting_id int, partitions int, mean_accuracy double, seconds double")


def forest_repeated_holdout_cv(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (grid 4): five 80/20 splits, ten-fold CV on each training side, test accuracy."""
    rows, _ = E.repeated_holdout_cv(spark, base, DS, 4, "accuracy")
    return E.scores_frame(spark, rows, "accuracy")


def mlp_fixed_holdout_cv(spark: SparkSession, base: str) -> DataFrame:
    """Perceptron (grid 9): one fixed 80/20 split, five cross-validated fits, test accuracy of each."""
    rows, _ = E.fixed_holdout_cv(spark, base, DS, 9)
    return E.scores_frame(spark, rows, "accuracy")


def mlp_fit_predict(spark: SparkSession, base: str) -> DataFrame:
    """Perceptron (grid 9, seed 42) fitted on the 80% side; the held-out flowers with predictions."""
    return E.fit_predict(spark, base, DS, 9)


def mlp_grid_cv(spark: SparkSession, base: str) -> DataFrame:
    """Chooses the perceptron settings by ten-fold CV over the grid; scores the choice on the 20%."""
    rows = E.grid_cv(spark, base, DS, "mlp", "accuracy")
    return small_frame(spark, rows, "grid_id int, cv_accuracy double, chosen boolean, test_accuracy double")


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes, random forest and perceptron on the same split, ranked per metric."""
    return E.compare_models(spark, base, DS)


def forest_partition_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The forest evaluation at each swept partition count: mean accuracy and wall time per count."""
    return E.partition_sweep(
        spark, base, lambda n, sid: E.repeated_holdout_cv(spark, base, DS, 4, "accuracy", partitions=n, setting_id=sid)
    )


def mlp_partition_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The perceptron evaluation at each swept partition count: mean accuracy and wall time per count."""
    return E.partition_sweep(spark, base, lambda n, sid: E.fixed_holdout_cv(spark, base, DS, 9, partitions=n, setting_id=sid))


def append_nb_kfold_record(spark: SparkSession, base: str, log_path: str, run_token: str | None = None) -> DataFrame:
    """Runs the naive Bayes CV once and appends its record to the run log at ``log_path``.

    A restarted job with the same run token finds its record already in the log
    and returns it without evaluating again or appending a second copy.
    """
    from foldwise.sources.runlog import append_record, find_record, make_record, run_id_for

    fields = dict(dataset="flowers", model="naive_bayes", protocol="repeated_kfold", metric="accuracy",
                  setting_id=0, grid_id=1)
    existing = run_token and find_record(spark, log_path, run_id_for(run_token, **fields))
    if existing:
        return existing
    watch = Stopwatch()
    rows, seconds = _nb_kfold_rows(spark, base, log=False)
    watch.seconds = seconds
    rec = make_record(spark, value=_mean_of_means(rows), watch=watch, run_token=run_token, **fields)
    return append_record(spark, log_path, rec)
