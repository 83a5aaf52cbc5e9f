"""Perceptrons that learn in the same passes over the rows."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from foldwise.operators import tuning
from foldwise.operators.learners import ModelSpec, make_estimator, with_vector
from foldwise.operators.perceptron import _block_sums, _matrices, learn, minimise

SPEC = ModelSpec("mlp", 9, {"hidden_layers": [4], "max_iter": 30})


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of three classes that the first feature tells apart."""
    made = [(i, float(i % 3), 2.0 * (i % 3) + i % 7 / 10, float(i % 5)) for i in range(300)]
    return with_vector(spark.createDataFrame(made, "key bigint, label double, a double, b double"), ["a", "b"]).coalesce(1)


def last_job(spark):
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)


def test_a_protocol_takes_one_job_per_step_and_not_per_model(spark, rows):
    before = last_job(spark)
    make = lambda cand, seed: make_estimator(SPEC, 2, seed=seed, n_out=3)
    results = tuning.run_protocol(rows, "key", [9], make, "accuracy", [tuning.RunSpec(r, 42, r, r) for r in range(2)], k=10)
    assert min(r.value for r in results) >= 0.9 and all(len(r.fold_scores) == 10 for r in results)
    assert 0 < last_job(spark) - before < 22 * SPEC.params["max_iter"]


def test_held_out_predictions_take_one_job_per_step(spark, rows):
    before = last_job(spark)
    pred = tuning.held_out_predictions(rows, "key", {"p": lambda seed: make_estimator(SPEC, 2, seed=seed, n_out=3)})
    assert pred.where("p = label").count() >= 270
    assert 0 < last_job(spark) - before < 10 * SPEC.params["max_iter"]


def test_starts_from_the_weights_of_mllib(rows):
    perceptron = make_estimator(SPEC, 2, seed=1, n_out=3)
    mllib = MultilayerPerceptronClassifier(layers=perceptron.getLayers(), seed=1, maxIter=1, blockSize=300).fit(rows)
    (learned,) = learn(rows, [(perceptron, F.lit(True))])
    assert learned.losses[0] == pytest.approx(mllib.summary().objectiveHistory[0], rel=1e-4)


def test_conditions_choose_the_rows_and_models_score_as_they_learned(rows):
    perceptron = make_estimator(ModelSpec("mlp", 9, {"hidden_layers": [4], "max_iter": 5}), 2, seed=1, n_out=3)
    half, alone = learn(rows, [(perceptron, F.col("key") < 150), (perceptron, F.col("key") >= 150)])[0], learn(rows.where("key < 150"), [(perceptron, F.lit(True))])[0]
    assert half.losses == pytest.approx(alone.losses, rel=1e-3)
    scored = perceptron.with_weights(rows, half.weights).transform(rows.where("key < 150")).select("probability", "label").collect()
    assert -np.mean([np.log(r.probability[int(r.label)]) for r in scored]) == pytest.approx(half.losses[-1], rel=1e-3)


@pytest.mark.parametrize("net", [(3, 4), (3, 5, 4), (3, 5, 4, 3)])
def test_gradient_is_the_slope_of_the_loss(net):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(3, 40)), rng.integers(0, 3, 40)
    w = rng.normal(size=sum((n + 1) * m for n, m in zip(net, net[1:])))
    loss = lambda v: _block_sums(x, y, _matrices(net, v))[1]
    slopes = [(loss(w + d) - loss(w - d)) / 2e-5 for d in np.eye(len(w)) * 1e-5]
    assert _block_sums(x, y, _matrices(net, w))[2:] == pytest.approx(slopes, abs=1e-5)


def test_solver_finds_the_lowest_point():
    steepness, solver = np.array([1.0, 30.0, 500.0]), minimise(np.array([5.0, -3.0, 2.0]), 100, 1e-9)
    x = next(solver)
    with pytest.raises(StopIteration) as end:
        while True:
            x = solver.send((1 + steepness @ (x - 1) ** 2, 2 * steepness * (x - 1)))
    assert end.value.value.weights == pytest.approx([1, 1, 1], abs=1e-4)
