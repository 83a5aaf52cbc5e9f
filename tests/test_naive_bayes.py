import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from foldwise.operators import naive_bayes as nb
from foldwise.operators import nb_protocols

SMALL = [(0.0, 2.0, 0.0), (0.0, 1.0, 1.0), (1.0, 0.0, 3.0)]


def fit(spark, rows, schema="label double, x0 double, x1 double", smoothing=1.0):
    df = spark.createDataFrame(rows, schema)
    return nb.fit_models(nb.collect_stats(nb.class_stats(df, "label", ["x0", "x1"])), smoothing)


def test_weights_closed_form(spark):
    models = {m.label: m for m in fit(spark, SMALL)}
    assert [math.exp(models[c].pi) for c in (0, 1)] == pytest.approx([0.6, 0.4])
    assert np.exp(models[0].theta) == pytest.approx([2 / 3, 1 / 3])
    assert np.exp(models[1].theta) == pytest.approx([0.2, 0.8])


def test_predictions_and_posteriors(spark):
    models = fit(spark, SMALL)
    test = spark.createDataFrame([(1, 1.0, 1.0), (2, 0.0, 2.0)], "id int, x0 double, x1 double")
    got = {r["id"]: r for r in nb.predict(test, models, ["x0", "x1"], 2, with_probability=True).collect()}
    assert got[1]["prediction"] == 0.0 and got[1]["probability"] == pytest.approx(0.6757, abs=1e-4)
    assert got[2]["prediction"] == 1.0 and got[2]["probability"] == pytest.approx(0.7934, abs=1e-4)


def test_matches_mllib(spark):
    rng = np.random.default_rng(3)
    rows = [(float(c), *[float(v) for v in rng.poisson(1 + 2 * c * (j % 2), 1)[0:1]], float(rng.integers(0, 5)))
            for c in (0, 1, 2) for j in range(60)]
    df = spark.createDataFrame(rows, "label double, x0 double, x1 double")
    mine = nb.predict(df, fit(spark, rows), ["x0", "x1"], 3, with_probability=True)
    vec = VectorAssembler(inputCols=["x0", "x1"], outputCol="features").transform(df)
    theirs = NaiveBayes(smoothing=1.0).fit(vec).transform(vec)
    a = [r["prediction"] for r in mine.collect()]
    b = [r["prediction"] for r in theirs.collect()]
    assert a == b


def test_missing_class_keeps_dictionary_index(spark):
    models = fit(spark, [(0.0, 9.0, 0.0), (2.0, 0.0, 9.0)])
    test = spark.createDataFrame([(0.0, 9.0, 0.0), (2.0, 0.0, 9.0)], "label double, x0 double, x1 double")
    got = [r["prediction"] for r in nb.predict(test, models, ["x0", "x1"], 3).collect()]
    assert got == [0.0, 2.0]


def test_negative_feature_or_label_fails(spark):
    with pytest.raises(Exception):
        fit(spark, [(0.0, -1.0, 1.0), (1.0, 1.0, 1.0)])
    with pytest.raises(Exception):
        fit(spark, [(-1.0, 1.0, 1.0), (1.0, 1.0, 1.0)])


def brute_force_kfold(rows, seeds, k):
    """Per run and fold, fit on the other folds directly (slow reference)."""
    import hashlib

    def fold(seed, key):
        return int(hashlib.md5(f"fold:{seed}:{key}".encode()).hexdigest()[:8], 16) % k

    out = {}
    for r, seed in enumerate(seeds):
        for i in range(k):
            train = [x for x in rows if fold(seed, x[0]) != i]
            test = [x for x in rows if fold(seed, x[0]) == i]
            classes = sorted({x[1] for x in train})
            n = len(train)
            best = []
            for x in test:
                scores = []
                for c in classes:
                    members = [t for t in train if t[1] == c]
                    sums = np.array([sum(t[2 + j] for t in members) for j in range(2)])
                    pi = math.log((len(members) + 1) / (n + len(classes)))
                    theta = np.log((sums + 1) / (sums.sum() + 2))
                    scores.append((pi + float(np.dot(theta, x[2:])), -c))
                best.append(max(scores)[1] * -1 == x[1])
            out[(r, i)] = (len(test), sum(best) / len(test))
    return out


def test_repeated_kfold_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(int(k), int(c), float(rng.poisson(2 + 3 * c)), float(rng.poisson(4 - c))) for k, c in
            zip(range(400), rng.integers(0, 3, 400))]
    df = spark.createDataFrame(rows, "key bigint, label int, x0 double, x1 double").withColumn("label", F.col("label").cast("double"))
    res = nb_protocols.repeated_kfold(df, "key", ["x0", "x1"], 3, [42, 43], k=5)
    got = {(r["run"], r["fold"]): (r["n_test"], r["accuracy"]) for r in res.fold_scores().collect()}
    want = brute_force_kfold(rows, [42, 43], 5)
    assert set(got) == set(want)
    for key, (n, acc) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(acc)


def test_empty_fold_is_an_error(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0, 1.0), (2, 1.0, 2.0, 0.0)], "key bigint, label double, x0 double, x1 double")
    with pytest.raises(ValueError):
        nb_protocols.repeated_kfold(df, "key", ["x0", "x1"], 2, [42], k=10)


def test_smoothing_cv_choice_and_refit(spark):
    rng = np.random.default_rng(11)
    rows = [(int(k), float(c), float(rng.poisson(1 + 4 * c)), float(rng.poisson(3))) for k, c in
            zip(range(600), rng.integers(0, 2, 600))]
    df = spark.createDataFrame(rows, "key bigint, label double, x0 double, x1 double")
    res = nb_protocols.smoothing_cv(df, "key", ["x0", "x1"], 2, [(1, 1.0), (2, 0.01), (3, 100.0)], train_pct=80)
    chosen = [r for r in res.rows if r[3]]
    assert len(chosen) == 1 and chosen[0][4] is not None
    best = max(r[2] for r in res.rows)
    assert chosen[0][2] == best and chosen[0][0] == min(r[0] for r in res.rows if r[2] == best)
    holdout = nb_protocols.holdout(df, "key", ["x0", "x1"], 2, train_pct=80, seed=42, smoothing=dict(
        (g, s) for g, s, *_ in res.rows)[chosen[0][0]])
    assert holdout.accuracy == pytest.approx(chosen[0][4])


def test_long_form_statistics_equal_wide(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(float(c), *[float(v) for v in rng.integers(0, 4, 6)]) for c in rng.integers(0, 3, 200)]
    cols = [f"x{j}" for j in range(6)]
    df = spark.createDataFrame(rows, "label double, " + ", ".join(f"{c} double" for c in cols))
    wide = {s.label: s for s in nb.collect_stats(nb.class_stats(df, "label", cols))}
    monkeypatch.setattr(nb, "WIDE_FEATURE_LIMIT", 2)
    long_df = nb.class_stats(df, "label", cols)
    assert "j" in long_df.columns
    long = {s.label: s for s in nb.collect_stats(long_df)}
    assert set(long) == set(wide)
    for c in wide:
        assert long[c].n == wide[c].n and list(long[c].sums) == list(wide[c].sums)
