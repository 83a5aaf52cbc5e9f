"""Scores of prediction tables as grouped aggregations.

Every metric takes a ``by`` list, so one aggregation scores every model, run
and fold at once. Accuracy and weighted precision both derive from one small
table of confusion counts, so a prediction table is read once for both.
Undefined scores (no rows, constant target) are null rather than NaN or -inf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pred: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(by..., label, prediction, n)`` for every pair that occurs."""
    return pred.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def accuracy(pred: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(by..., n_test, correct, accuracy)``: share of rows whose prediction equals the label."""
    hit = F.when(F.col(label) == F.col(prediction), F.lit(1)).otherwise(F.lit(0))
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(hit).cast("bigint").alias("correct"),
        F.avg(hit.cast("double")).alias("accuracy"),
    )


def accuracy_from_confusion(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_test, correct, accuracy)`` from confusion counts."""
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    return counts.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("n_test"),
        F.sum(hit).cast("bigint").alias("correct"),
        F.try_divide(F.sum(hit).cast("double"), F.sum("n").cast("double")).alias("accuracy"),
    )


def per_class_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cls, support, tp, predicted)`` from confusion counts (a tiny table)."""
    as_true = F.struct(
        F.col("label").alias("cls"),
        F.col("n").alias("support"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
        F.lit(0).cast("bigint").alias("predicted"),
    )
    as_pred = F.struct(
        F.col("prediction").alias("cls"),
        F.lit(0).cast("bigint").alias("support"),
        F.lit(0).cast("bigint").alias("tp"),
        F.col("n").alias("predicted"),
    )
    return (
        counts.select(*by, F.explode(F.array(as_true, as_pred)).alias("_c"))
        .groupBy(*by, F.col("_c.cls").alias("cls"))
        .agg(
            F.sum("_c.support").alias("support"),
            F.sum("_c.tp").alias("tp"),
            F.sum("_c.predicted").alias("predicted"),
        )
    )


def classification_from_confusion(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_test, correct, accuracy, weighted_precision)`` from confusion counts.

    weighted_precision = Σ_c (support_c / N) · (TP_c / predicted_c); a class
    never predicted has precision 0 and a class only predicted has weight 0.
    """
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    n = F.sum("support")
    return per_class_counts(counts, by).groupBy(*by).agg(
        n.cast("bigint").alias("n_test"),
        F.sum("tp").cast("bigint").alias("correct"),
        F.try_divide(F.sum("tp").cast("double"), n.cast("double")).alias("accuracy"),
        F.try_divide(F.sum(F.col("support") * precision), n.cast("double")).alias("weighted_precision"),
    )


def classification_scores(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_test, correct, accuracy, weighted_precision)`` from one pass over predictions."""
    return classification_from_confusion(confusion_counts(pred, by), by)


def r2(pred: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(by..., n_test, r2)`` with r2 = 1 - Σ(y - ŷ)² / Σ(y - ȳ)², ȳ over the group's rows.

    Uses Spark's numerically stable population variance; null when the target
    is constant or the group is empty.
    """
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.lit(1.0) - F.try_divide(F.avg(err), F.nullif(F.var_pop(F.col(label)), F.lit(0.0)))).alias("r2"),
    )


def paired_counts(pred: DataFrame, models: Sequence[str], label: str = "label") -> DataFrame:
    """For each pair of models, how many rows both, only one or neither predicts correctly, and McNemar's z.

    ``pred`` holds one prediction column per model. ``(model_a, model_b, n_both, n_a_only, n_b_only, n_neither, z)``,
    model_a before model_b in name; z = (n_a_only - n_b_only) / sqrt(n_a_only + n_b_only), null if both are 0. Counts are
    combined map-side.
    """
    names = sorted(models)
    hit = {m: F.col(m) == F.col(label) for m in names}
    pairs = [
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), hit[a].alias("a"), hit[b].alias("b"))
        for i, a in enumerate(names) for b in names[i + 1 :]
    ]
    both = pred.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    only_a, only_b = F.count_if(F.col("a") & ~F.col("b")), F.count_if(~F.col("a") & F.col("b"))
    return both.groupBy("model_a", "model_b").agg(
        F.count_if(F.col("a") & F.col("b")).alias("n_both"),
        only_a.alias("n_a_only"),
        only_b.alias("n_b_only"),
        F.count_if(~F.col("a") & ~F.col("b")).alias("n_neither"),
        F.try_divide((only_a - only_b).cast("double"), F.sqrt((only_a + only_b).cast("double"))).alias("z"),
    )


def mean_score(scores: DataFrame, value: str, inner: Sequence[str], outer: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean over ``inner`` groups (e.g. folds within runs), then over ``outer`` groups.

    A null score makes its mean null instead of being skipped.
    """
    def strict_avg(c: str):
        return F.when(F.count(F.lit(1)) == F.count(F.col(c)), F.avg(F.col(c)))

    per_outer = scores.groupBy(*inner).agg(strict_avg(value).alias("_m"))
    return per_outer.groupBy(*outer).agg(strict_avg("_m").alias(value))
