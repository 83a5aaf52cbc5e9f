import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from foldwise.operators.metrics import accuracy, classification_scores, mean_score, r2

PAIRS = [(0.0, 0.0)] * 3 + [(0.0, 1.0), (1.0, 1.0), (1.0, 3.0), (2.0, 1.0)]


def test_accuracy_and_weighted_precision(spark):
    pred = spark.createDataFrame(PAIRS, "label double, prediction double")
    s = classification_scores(pred).first()
    assert s["n_test"] == 7 and s["correct"] == 4
    assert s["accuracy"] == pytest.approx(4 / 7)
    assert s["weighted_precision"] == pytest.approx(2 / 3)
    ev = MulticlassClassificationEvaluator(metricName="weightedPrecision")
    assert s["weighted_precision"] == pytest.approx(ev.evaluate(pred))


def test_scores_by_group_match_mllib(spark):
    rows = [(g, float(l), float(p)) for g in range(3) for l, p in PAIRS[g:] + PAIRS[: g * 2]]
    pred = spark.createDataFrame(rows, "g int, label double, prediction double")
    got = {r["g"]: r for r in classification_scores(pred, ("g",)).collect()}
    for g in range(3):
        part = pred.where(f"g = {g}")
        for metric, name in (("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision")):
            want = MulticlassClassificationEvaluator(metricName=metric).evaluate(part)
            assert got[g][name] == pytest.approx(want)


def test_r2(spark):
    pred = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (4.0, 3.0)], "label double, prediction double")
    assert r2(pred).first()["r2"] == pytest.approx(0.6)
    assert r2(pred).first()["r2"] == pytest.approx(RegressionEvaluator(metricName="r2").evaluate(pred))


def test_undefined_scores_are_null(spark):
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert r2(const).first()["r2"] is None
    empty = spark.createDataFrame([], "label double, prediction double")
    assert accuracy(empty).first()["accuracy"] is None


def test_mean_score_is_unweighted_and_null_propagates(spark):
    scores = spark.createDataFrame(
        [(0, 0, 1.0), (0, 1, 0.5), (1, 0, 0.0), (1, 1, 1.0)], "run int, fold int, accuracy double"
    )
    assert mean_score(scores, "accuracy", ("run",)).first()["accuracy"] == pytest.approx(0.625)
    with_null = scores.unionByName(spark.createDataFrame([(1, 2, None)], "run int, fold int, accuracy double"))
    assert mean_score(with_null, "accuracy", ("run",)).first()["accuracy"] is None
