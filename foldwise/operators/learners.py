"""Estimators of every model family, configured from grid entries.

Random forests (classifier and regressor) are trained by Spark MLlib, which distributes
the work itself; in cross-validation, :mod:`foldwise.operators.forest` grows many in shared passes. Perceptrons are MLlib models too, but learn by :mod:`foldwise.operators.perceptron`,
many in one pass. A seed is always passed: MLlib's default seed differs between Python processes. Naive Bayes comes
from Spark sums (:mod:`foldwise.operators.naive_bayes`); :class:`NaiveBayes` gives it
the same fit and transform, so that protocols need not tell the families apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators import naive_bayes as nb
from foldwise.operators.perceptron import Perceptron

CLASSIFIERS = ("random_forest_classifier", "mlp", "naive_bayes")
REGRESSORS = ("random_forest_regressor",)
DEFAULT_MLP_OUTPUTS = 4  # output width of the default perceptron, whatever the class count


@dataclass(frozen=True)
class ModelSpec:
    """A model family plus its settings (one grid entry)."""

    model: str
    grid_id: int | None = None
    params: Mapping = field(default_factory=dict)

    @staticmethod
    def from_grid(row) -> ModelSpec:
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        params = {k: v for k, v in d.items() if k not in ("grid_id", "model") and v is not None}
        return ModelSpec(d["model"], d["grid_id"], params)

    @property
    def kind(self) -> str:
        return "regression" if self.model in REGRESSORS else "classification"


@dataclass(frozen=True)
class FittedNaiveBayes:
    """A fitted naive Bayes model that scores rows holding the feature columns."""

    models: Sequence[nb.ClassModel]
    features: Sequence[str]
    n_classes: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` and ``probability``, the posterior of the predicted class."""
        return nb.predict(df, list(self.models), self.features, self.n_classes, with_probability=True)


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes over columns ``features`` and ``label``, with the fit and transform of an MLlib estimator."""

    features: Sequence[str]
    n_classes: int
    smoothing: float = 1.0

    def fit(self, df: DataFrame) -> FittedNaiveBayes:
        stats = nb.collect_stats(nb.class_stats(df, "label", self.features))
        return FittedNaiveBayes(nb.fit_models(stats, self.smoothing), self.features, self.n_classes)


def mlp_layers(n_features: int, hidden: Sequence[int], n_out: int) -> list[int]:
    return [int(n_features), *[int(h) for h in hidden], int(n_out)]


def make_estimator(
    spec: ModelSpec, n_features: int, seed: int = 42, n_out: int | None = None, label: str = "label",
    features: str = "features",
) -> Estimator:
    p = spec.params
    if spec.model == "random_forest_classifier":
        return RandomForestClassifier(
            featuresCol=features, labelCol=label, numTrees=int(p.get("num_trees", 20)),
            maxDepth=int(p.get("max_depth", 5)), seed=seed,
        )
    if spec.model == "random_forest_regressor":
        return RandomForestRegressor(
            featuresCol=features, labelCol=label, numTrees=int(p.get("num_trees", 20)),
            maxDepth=int(p.get("max_depth", 5)), seed=seed,
        )
    if spec.model == "mlp":
        width = n_out if n_out is not None else DEFAULT_MLP_OUTPUTS
        return Perceptron(
            featuresCol=features, labelCol=label,
            layers=mlp_layers(n_features, p.get("hidden_layers", (10, 8, 6)), width),
            maxIter=int(p.get("max_iter", 200)), blockSize=int(p.get("block_size", 128)), seed=seed,
        )
    raise ValueError(f"no MLlib estimator for model {spec.model!r}")


def with_class_count(label: str, n_classes: int):
    """The label column, telling MLlib its number of classes, which saves every fit a pass over the rows."""
    return F.col(label).alias(label, metadata={"ml_attr": {"name": label, "type": "nominal", "num_vals": n_classes}})


def with_vector(df: DataFrame, feature_cols: Sequence[str], name: str = "features") -> DataFrame:
    """Adds the MLlib feature vector; a null or NaN feature fails the job."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=name, handleInvalid="error").transform(df)
