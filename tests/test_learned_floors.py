"""Learned models (forests, perceptron) depend on layout, so their scores are checked against floors."""

from foldwise.operators.metrics import accuracy, r2
from foldwise.plans import biopsies, flowers, gait


def test_gait_forest_explains_joint_angle(spark, sf001):
    pred = gait.forest_fit_predict(spark, sf001).withColumnRenamed("angle", "label")
    assert r2(pred).first()["r2"] >= 0.6
    by_joint = {r["joint"]: r["r2"] for r in gait.forest_r2_by_joint(spark, sf001).collect()}
    assert set(by_joint) == {1, 2, 3} and min(by_joint.values()) >= 0.3


def test_flower_perceptron_and_biopsy_forest(spark, sf001):
    assert accuracy(flowers.mlp_fit_predict(spark, sf001)).first()["accuracy"] >= 0.8
    assert accuracy(biopsies.forest_fit_predict(spark, sf001)).first()["accuracy"] >= 0.9
