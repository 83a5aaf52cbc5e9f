"""Jobs over the biopsy scores (benign or malignant, imbalanced binary)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.hashing import row_key, trains
from foldwise.operators import nb_protocols
from foldwise.operators.learners import ModelSpec
from foldwise.operators.model_store import forest_splits, importances, load_model, save_model
from foldwise.operators.perceptron import learn
from foldwise.operators.prepare import select_roles as select_task_roles
from foldwise.operators.splits import kfold_assign as assign_folds
from foldwise.operators.validate import reason_counts, with_reason, write_clean_and_quarantine
from foldwise.plans import datasets as D
from foldwise.plans import evaluation as E
from foldwise.plans.common import RUN_SEEDS, grid_row, record, small_frame
from foldwise.session import cached, fresh_dir
from foldwise.sources.runlog import stopwatch
from foldwise.sources.task_costs import charged, costs, task_events

DS = D.BIOPSIES
KEY = DS.key
SCORES = list(D.BIOPSY_SCORES)


def ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Writes the clean biopsies (one row per biopsy) and the quarantine; returns the clean table."""
    clean, _ = write_clean_and_quarantine(D.raw(spark, base, DS), DS.rules, fresh_dir(spark, "biopsies_ingest"))
    return spark.read.parquet(clean)


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct biopsies per rejection reason, and of the valid rows."""
    return reason_counts(D.raw(spark, base, DS), DS.rules)


def select_roles(spark: SparkSession, base: str) -> DataFrame:
    """Key, the nine scores in task order and the class as ``label_value``; all raw rows."""
    return select_task_roles(D.raw(spark, base, DS), DS.task, label_alias="label_value")


def label_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Class index of the class values, most frequent first."""
    return D.dictionary(D.valid(spark, base, DS), DS)


def kfold_assign(spark: SparkSession, base: str) -> DataFrame:
    """Fold 0..9 of every distinct biopsy id (seed 42)."""
    ids = D.raw(spark, base, DS).select(KEY).dropDuplicates([KEY])
    return assign_folds(ids, KEY, k=10, seed=42)


def _vector():
    return F.array(*[F.col(c).cast("double") for c in SCORES])


def split_leakage(spark: SparkSession, base: str) -> DataFrame:
    """How many test biopsies repeat a score vector seen in training (80/20 split, seed 42).

    One aggregation per distinct vector. Coarse scores make some vectors very
    common, so every aggregate is a sum, min or max that Spark combines
    map-side before the shuffle: a hot vector costs one partial row per task.
    """
    is_train = trains(42, F.col(KEY), 80).cast("int")
    per_vector = (
        D.valid(spark, base, DS)
        .select(_vector().alias("v"), is_train.alias("t"), F.col("class"))
        .groupBy("v")
        .agg(
            F.sum("t").alias("n_tr"),
            F.sum(1 - F.col("t")).alias("n_te"),
            F.min("class").alias("c_min"),
            F.max("class").alias("c_max"),
        )
    )
    return per_vector.agg(
        F.sum("n_tr").cast("bigint").alias("n_train"),
        F.sum("n_te").cast("bigint").alias("n_test"),
        F.count(F.when((F.col("n_tr") > 0) & (F.col("n_te") > 0), 1)).cast("bigint").alias("shared_vectors"),
        F.coalesce(F.sum(F.when(F.col("n_tr") > 0, F.col("n_te"))), F.lit(0)).cast("bigint").alias("test_seen"),
        F.count(F.when(F.col("c_min") != F.col("c_max"), 1)).cast("bigint").alias("conflicting_vectors"),
    )


def distinct_vectors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact biopsy counts and approximate distinct score vectors, per class and overall (class null).

    HyperLogLog++ sketches merge map-side, so no vector is shuffled; the
    relative standard deviation is set to 1%, well inside a 5% error budget.
    """
    valid = D.valid(spark, base, DS).select("class", _vector().alias("v"))
    return valid.rollup("class").agg(
        F.count(F.lit(1)).alias("n_biopsies"),
        F.approx_count_distinct("v", rsd=0.01).cast("bigint").alias("approx_vectors"),
    )


def nb_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes with one 90/10 holdout: accuracy and weighted precision; logs both."""
    with stopwatch() as watch, D.prepare(D.valid(spark, base, DS), DS) as p:
        res = nb_protocols.holdout(p.rows, KEY, p.features, p.n_classes, train_pct=90, seed=42)
        watch.stop()
    record(spark, watch, dataset="biopsies", model="naive_bayes", protocol="holdout", metric="accuracy",
           value=res.accuracy, grid_id=1)
    return small_frame(
        spark, [(res.n_train, res.n_test, res.accuracy, res.weighted_precision)],
        "n_train bigint, n_test bigint, accuracy double, weighted_precision double",
    )


def nb_repeated_kfold(spark: SparkSession, base: str) -> DataFrame:
    """Five runs (seeds 42..46) of ten-fold naive Bayes CV: test rows and accuracy per run and fold."""
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        res = nb_protocols.repeated_kfold(p.rows, KEY, p.features, p.n_classes, RUN_SEEDS, k=10)
        rows = res.fold_scores().select("run", "fold", "n_test", "accuracy").collect()
    return small_frame(spark, [tuple(r) for r in rows], "run int, fold int, n_test bigint, accuracy double")


def forest_fit_predict(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (grid 4) fitted on the 80% side; the held-out biopsies with predictions."""
    return E.fit_predict(spark, base, DS, 4)


def forest_grid_cv(spark: SparkSession, base: str) -> DataFrame:
    """Chooses the forest settings by ten-fold CV over the grid; scores the choice on the 20%."""
    rows = E.grid_cv(spark, base, DS, "random_forest_classifier", "accuracy")
    return small_frame(spark, rows, "grid_id int, cv_accuracy double, chosen boolean, test_accuracy double")


def forest_repeated_holdout_cv(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (grid 4): five 80/20 splits, ten-fold CV on each training side, test accuracy."""
    rows, _ = E.repeated_holdout_cv(spark, base, DS, 4, "accuracy")
    return E.scores_frame(spark, rows, "accuracy")


def mlp_fixed_holdout_cv(spark: SparkSession, base: str) -> DataFrame:
    """Perceptron (grid 9): one fixed 80/20 split, five cross-validated fits, test accuracy of each.

    Also quarantines the rejected raw rows; appends one run record with the mean accuracy.
    """
    D.write_quarantine(spark, base, DS)
    rows, _ = E.fixed_holdout_cv(spark, base, DS, 9)
    return E.scores_frame(spark, rows, "accuracy")


def mlp_loss_trace(spark: SparkSession, base: str) -> DataFrame:
    """Training loss at each L-BFGS iteration of the perceptron (grid 9, seed 42) on the 80% side."""
    spec = ModelSpec.from_grid(grid_row(spark, base, 9))
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        (learned,) = learn(E.learning_rows(p), [(E.estimator(p, spec), trains(42, F.col(KEY), 80))])
    return small_frame(spark, list(enumerate(map(float, learned.losses))), "iteration int, loss double")


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes, random forest and perceptron on the same split, ranked per metric."""
    return E.compare_models(spark, base, DS)


PAIRED_SCHEMA = (
    "model_a string, model_b string, n_both bigint, n_a_only bigint, n_b_only bigint, n_neither bigint, z double"
)
COMPARED_GRID = (1, 4, 9)  # naive Bayes, random forest and perceptron with their default settings
CUTOFFS = (1, 5, 10, 20, 30, 40, 50)  # percent


def _compared(spark: SparkSession, base: str) -> list[ModelSpec]:
    return [ModelSpec.from_grid(grid_row(spark, base, g)) for g in COMPARED_GRID]


def models_paired_cv(spark: SparkSession, base: str) -> DataFrame:
    """Whether the models' accuracies differ by more than chance: their held-out predictions compared biopsy by biopsy."""
    specs = _compared(spark, base)
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        rows = E.paired_comparison(p, specs)
    return small_frame(spark, [tuple(r) for r in rows], PAIRED_SCHEMA)


def classify_unlabelled(spark: SparkSession, base: str) -> DataFrame:
    """Class of the biopsies that have none, by the best model: compared on one split, refitted on all valid biopsies, stored
    and read back."""
    specs = {s.model: s for s in _compared(spark, base)}
    path = fresh_dir(spark, "biopsies_model")
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        scores = {model: accuracy for model, _, accuracy, _, _ in E.comparison(p, [s for m, s in specs.items() if m != "naive_bayes"])}
        best = max(scores, key=lambda m: (scores[m] is not None, scores[m]))
        save_model(spark, path, best, E.estimator(p, specs[best]).fit(E.rows_for(p, [specs[best]])), p.features, p.classes)
    stored = load_model(spark, path)
    unlabelled = with_reason(D.raw(spark, base, DS), DS.rules).where(F.col("reason") == "missing_class").dropDuplicates([KEY])
    return stored.predict(unlabelled, [KEY]).select(KEY, F.lit(stored.family).alias("model"), F.col("prediction").cast("int").alias("prediction"))


def forest_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """How much each score contributes to the forest (grid 4) fitted on the 80% side: its share of all impurity decrease."""
    spec = ModelSpec.from_grid(grid_row(spark, base, 4))
    path = fresh_dir(spark, "biopsies_forest")
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        fitted = E.estimator(p, spec).fit(E.learning_rows(p).where(trains(42, F.col(KEY), 80)))
        save_model(spark, path, spec.model, fitted, p.features, p.classes)
    return importances(forest_splits(spark, path), SCORES)


def leakage_effect(spark: SparkSession, base: str) -> DataFrame:
    """Each model's accuracy on a split by biopsy and on one by score vector, where no test biopsy repeats a trained one.

    The split by scores takes the nine scores as the key, so equal vectors share a side.
    """
    specs = _compared(spark, base)
    rows = []
    with D.prepare(D.valid(spark, base, DS).withColumn("scores", row_key(SCORES)), DS, extra=("scores",)) as p:
        data = cached(E.rows_for(p, specs, keep=["scores"]))
        for split_by, key in ((KEY, KEY), ("scores", "scores")):
            side = trains(42, F.col(key), 80)
            n_train, n_test = F.count_if(side).alias("n_train"), F.count_if(~side).alias("n_test")
            per_vector = data.groupBy("scores").agg(n_train, n_test)
            seen = F.coalesce(F.sum(F.when(F.col("n_train") > 0, F.col("n_test"))), F.lit(0))
            counts = per_vector.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.coalesce(F.sum("n_test"), F.lit(0)), seen).first()
            for spec in specs:
                accuracy, _ = E.timed_accuracy(data.where(side), data.where(~side), E.estimator(p, spec))
                rows.append((spec.model, split_by, *counts, accuracy))
        data.unpersist()
    return small_frame(spark, rows, "model string, split_by string, n_train bigint, n_test bigint, n_seen bigint, accuracy double")


def malignancy_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Missed tumours and false alarms of each model on the 20% side, for several cutoffs of the probability of class 1."""
    rows = []
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        index = {value: int(label) for value, label in p.classes}.get("1")
        specs = _compared(spark, base)
        data, side = cached(E.rows_for(p, specs)), trains(42, F.col(KEY), 80)
        malignant, alarm = F.col("label") == F.lit(-1 if index is None else index), F.col("p") >= F.col("cutoff") / 100
        for spec in specs:
            chance = F.lit(0.0) if index is None else E.probability_of(spec.model, index)
            scored = E.estimator(p, spec).fit(data.where(side)).transform(data.where(~side)).select("label", chance.alias("p"))
            counted = scored.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in CUTOFFS]))).groupBy("cutoff").agg(
                F.count_if(malignant), F.count_if(~malignant), F.count_if(malignant & ~alarm), F.count_if(~malignant & alarm)
            )
            rows += [(spec.model, *r) for r in counted.collect()]
        data.unpersist()
    return small_frame(
        spark, rows, "model string, cutoff_pct int, n_malignant bigint, n_benign bigint, missed bigint, false_alarms bigint"
    )


def models_resource_use(spark: SparkSession, base: str) -> DataFrame:
    """What each model's fit and scoring on one split cost the cluster, next to its accuracy and wall time.

    The rows are read, checked, split and cached before the first fit, so that no model is charged for them.
    """
    specs, scores = _compared(spark, base), []
    with D.prepare(D.valid(spark, base, DS), DS) as p:
        data = cached(E.rows_for(p, specs).withColumn("trains", trains(42, F.col(KEY), 80)))
        data.count()
        with task_events(spark) as events:
            for spec in specs:
                with charged(spark, spec.model):
                    scores.append((spec.model, *E.timed_accuracy(data.where("trains"), data.where("NOT trains"), E.estimator(p, spec))))
        data.unpersist()
    scored = small_frame(spark, scores, "model string, accuracy double, seconds double")
    return scored.join(costs(spark, events).withColumnRenamed("name", "model"), "model")
