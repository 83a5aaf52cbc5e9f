"""Fitted models kept in a shared folder, with all that is needed to classify new rows in another session.

A stored model is a folder with the model itself and one row that describes it: family, features in model order and
class values in index order. The description is written last, so a model that was only half written is never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import naive_bayes as nb
from foldwise.operators.learners import FittedNaiveBayes, with_vector

FAMILIES = {
    "random_forest_classifier": RandomForestClassificationModel,
    "random_forest_regressor": RandomForestRegressionModel,
    "mlp": MultilayerPerceptronClassificationModel,
}


@dataclass(frozen=True)
class StoredModel:
    """A model read back from its folder."""

    family: str
    features: list[str]
    classes: list[str]
    fitted: object

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and ``prediction``: the class value as text, or the number of a regressor.

        A null or NaN feature fails the job.
        """
        numbers = [F.col(f).cast("double").alias(f) for f in self.features]
        data = with_vector(rows.select(F.struct(*keep).alias("_kept"), *numbers), self.features)
        value = F.col("prediction")
        if self.classes:
            value = F.element_at(F.array(*[F.lit(c) for c in self.classes]), value.cast("int") + 1)
        return self.fitted.transform(data).select("_kept.*", value.alias("prediction"))


def save_model(spark: SparkSession, path: str, family: str, fitted, features: Sequence[str], classes: Sequence[tuple[str, float]] = ()) -> None:
    """Stores a fitted model in the new folder ``path``; ``classes`` is its label dictionary."""
    if family == "naive_bayes":
        nb.model_frame(spark, list(fitted.models)).write.parquet(f"{path}/model")
    else:
        fitted.save(f"{path}/model")
    values = [value for value, _ in sorted(classes, key=lambda c: c[1])]
    about = spark.createDataFrame([(family, list(features), values)], "family string, features array<string>, classes array<string>")
    about.coalesce(1).write.parquet(f"{path}/about")


def load_model(spark: SparkSession, path: str) -> StoredModel:
    about = spark.read.parquet(f"{path}/about").first()
    features, classes = list(about["features"]), list(about["classes"])
    if about["family"] == "naive_bayes":
        rows = spark.read.parquet(f"{path}/model").collect()
        models = [nb.ClassModel((), int(r["label"]), r["pi"], np.array(r["theta"])) for r in rows]
        fitted = FittedNaiveBayes(models, features, len(classes))
    else:
        fitted = FAMILIES[about["family"]].load(f"{path}/model")
    return StoredModel(about["family"], features, classes, fitted)


def forest_splits(spark: SparkSession, path: str) -> DataFrame:
    """Every split of a stored forest: ``(tree, node, feature, threshold, n_rows, gain)``.

    ``n_rows`` counts the training rows (of the tree's own sample) that reach the split, and ``gain`` is that number times the
    drop from its impurity to the row-weighted mean impurity of its two children.
    """
    names = F.array(*[F.lit(f) for f in load_model(spark, path).features])
    reach = F.col("n.rawCount")
    return (
        spark.read.parquet(f"{path}/model/data").select("treeID", F.col("nodeData").alias("n")).where("n.leftChild >= 0")
        .select(
            F.col("treeID").alias("tree"), F.col("n.id").alias("node"), F.element_at(names, F.col("n.split.featureIndex") + 1).alias("feature"),
            F.get("n.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), reach.alias("n_rows"), (reach * F.col("n.gain")).alias("gain"),
        )
    )


def importances(splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, importance)``: the mean over trees of a feature's share of the tree's gain, scaled to add up to 1.

    A feature that no tree uses has 0. Trees without splits don't count; if no tree has any, all are 0.
    """
    per_tree = splits.groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
    total = splits.groupBy("tree").agg(F.sum("gain").alias("total"))
    shares = per_tree.join(total, "tree").groupBy("feature").agg(F.sum(F.try_divide("gain", "total")).alias("share"))
    found = {r["feature"]: r["share"] or 0.0 for r in shares.collect()}  # one row per feature
    whole = sum(found.values())
    rows = [(f, found.get(f, 0.0) / whole if whole else 0.0) for f in features]
    return splits.sparkSession.createDataFrame(rows, "feature string, importance double")
