"""Forests that learn in the same passes over the rows."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from foldwise.operators import tuning
from foldwise.operators.learners import with_vector


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label is told by the first feature, but turned round in fold 0; some have no fold."""
    made = [(i, i % 4 if i % 5 else None, float(i % 7 > 3), float(i % 7), float(i % 3)) for i in range(600)]
    df = spark.createDataFrame(made, "key bigint, fold int, told double, a double, b double")
    turned = F.when(F.col("fold") == 0, 1 - F.col("told")).otherwise(F.col("told"))
    return with_vector(df.withColumn("label", turned), ["a", "b"]).coalesce(1).cache()


@pytest.mark.parametrize("family", [RandomForestClassifier, RandomForestRegressor])
def test_forests_share_their_passes_and_leave_out_their_fold(spark, rows, family):
    jobs = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    before = jobs()
    forest = family(numTrees=9, maxDepth=3, seed=1)
    models = tuning.learn_together(rows, {i: (forest, "fold", 0) for i in range(12)} | {"turned": (forest, "fold", None)})
    assert 0 < jobs() - before < 30  # as fits of their own, 13 forests take over 60
    alone = models[3]().transform(rows)
    assert alone.where("abs(prediction - told) > 0.3").count() == 0
    mixed = models["turned"]().transform(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("told")))).first()[0]
    assert (mixed == 0) if family is RandomForestClassifier else (mixed > 0.1)
