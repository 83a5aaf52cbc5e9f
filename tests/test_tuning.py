import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, trains
from foldwise.operators import tuning
from foldwise.operators.learners import ModelSpec, make_estimator, mlp_layers, with_vector


def blobs(spark, n=300):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(n):
        c = k % 3
        rows.append((k, float(c), float(rng.normal(3 * c, 0.5)), float(rng.normal(-2 * c, 0.5))))
    df = spark.createDataFrame(rows, "key bigint, label double, x0 double, x1 double")
    return with_vector(df, ["x0", "x1"])


def test_forest_protocol_scores_and_refit_match_direct_fit(spark):
    data = blobs(spark).select("key", "label", "features").coalesce(1)
    spec = ModelSpec("random_forest_classifier", 4, {"num_trees": 10, "max_depth": 3})
    make = lambda cand, seed: make_estimator(spec, 2, seed=seed)
    (res,) = tuning.run_protocol(data, "key", [4], make, "accuracy", [tuning.RunSpec(0, 42, 42, 42)], k=3)
    assert res.chosen == 4 and len(res.fold_scores) == 3
    assert res.value > 0.9 and res.n_test == data.where(~trains(42, F.col("key"), 80)).count()
    direct = RandomForestClassifier(numTrees=10, maxDepth=3, seed=42).fit(data.where(trains(42, F.col("key"), 80)))
    pred = direct.transform(data.where(~trains(42, F.col("key"), 80)))
    assert tuning.score(pred, "accuracy")[1] == pytest.approx(res.value)


def test_grid_choice_prefers_first_on_ties(spark):
    data = blobs(spark).select("key", "label", "features").coalesce(1)
    specs = {1: ModelSpec("random_forest_classifier", 1, {"num_trees": 5, "max_depth": 3}),
             2: ModelSpec("random_forest_classifier", 2, {"num_trees": 5, "max_depth": 3})}
    make = lambda cand, seed: make_estimator(specs[cand], 2, seed=seed)
    (res,) = tuning.run_protocol(data, "key", [1, 2], make, "accuracy", [tuning.RunSpec(0, 42, 42, 42)], k=3)
    assert res.cv[1] == pytest.approx(res.cv[2]) and res.chosen == 1


def test_mlp_layers_from_grid():
    spec = ModelSpec.from_grid({"grid_id": 9, "model": "mlp", "hidden_layers": [10, 8, 6], "max_iter": 200,
                                "block_size": 128, "smoothing": None})
    est = make_estimator(spec, 9, seed=1, n_out=4)
    assert est.getLayers() == [9, 10, 8, 6, 4] == mlp_layers(9, [10, 8, 6], 4)
    assert est.getMaxIter() == 200 and est.getBlockSize() == 128 and est.getSeed() == 1


def test_fits_read_stored_folds(spark):
    """No fit hashes the keys again: above the persisted rows a plan holds no md5."""
    plans = []

    class Watched:
        def fit(self, df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
            return make_estimator(ModelSpec("random_forest_classifier", 4, {"num_trees": 2, "max_depth": 2}), 2, seed=1).fit(df)

    data = blobs(spark).select("key", "label", "features").coalesce(1)
    tuning.run_protocol(data, "key", [4], lambda cand, seed: Watched(), "accuracy", [tuning.RunSpec(0, 42, 42, 42)], k=3)
    rows = data.withColumn("f", fold_of(42, F.col("key"), 3)).persist()
    stored = tuning.held_out_predictions(rows, "key", {"p": lambda seed: Watched()}, k=3, fold_column="f")
    assert len(plans) == 7 and not any("md5" in p for p in plans)
    hashed = tuning.held_out_predictions(rows, "key", {"p": lambda seed: Watched()}, k=3)
    assert sorted(stored.collect()) == sorted(hashed.collect())
    rows.unpersist()
