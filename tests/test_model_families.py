"""All model families under the same protocols, stored models, and the jobs built on them."""

import random

import pytest
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, row_key, trains
from foldwise.operators import tuning
from foldwise.operators.learners import ModelSpec
from foldwise.operators.metrics import paired_counts
from foldwise.operators.model_store import forest_splits, importances, load_model, save_model
from foldwise.operators.prepare import Task
from foldwise.plans import biopsies, evaluation, flowers, matches
from foldwise.plans.common import grid_rows
from foldwise.plans.datasets import MATCH_PICKS, prepare_table

BAYES = ModelSpec("naive_bayes", 1, {"smoothing": 1.0})
FOREST = ModelSpec("random_forest_classifier", 4, {"num_trees": 4, "max_depth": 3})
PERCEPTRON = ModelSpec("mlp", 9, {"hidden_layers": [4], "max_iter": 20})
TASK = Task(key="id", features=("size", "noise", "flat"), label="kind")


@pytest.fixture(scope="module")
def own_table(spark):
    """Made-up rows of three classes that one feature tells apart."""
    rng = random.Random(1)
    rows = [(i, "abc"[i % 3], 4.0 * (i % 3) + rng.random(), rng.random() * 5, 1.0) for i in range(300)]
    return spark.createDataFrame(rows, "id long, kind string, size double, noise double, flat double").coalesce(1)


def test_every_family_keeps_its_held_out_predictions(own_table):
    with prepare_table(own_table, TASK) as p:
        specs = {s.model: s for s in (BAYES, FOREST, PERCEPTRON)}
        rows = evaluation.rows_for(p, specs.values()).cache()
        makers = {m: (lambda seed, s=s: evaluation.estimator(p, s, seed)) for m, s in specs.items()}
        pred = tuning.held_out_predictions(rows, "id", makers, k=3).cache()
        assert pred.count() == 300 and pred.select("id").distinct().count() == 300
        # one fold again, by hand
        train = rows.where(fold_of(42, F.col("id"), 3) != 1)
        again = evaluation.estimator(p, FOREST).fit(train).transform(rows.where(fold_of(42, F.col("id"), 3) == 1))
        assert again.select("id", "prediction").exceptAll(pred.where("fold = 1").select("id", FOREST.model)).count() == 0
        got = {(r.model_a, r.model_b): r for r in paired_counts(pred, list(specs)).collect()}
        local = pred.collect()
        for (a, b), r in got.items():
            right = [(x[a] == x.label, x[b] == x.label) for x in local]
            counts = [right.count(c) for c in ((True, True), (True, False), (False, True), (False, False))]
            assert [r.n_both, r.n_a_only, r.n_b_only, r.n_neither] == counts and sum(counts) == 300
            apart = counts[1] + counts[2]
            assert r.z == (pytest.approx((counts[1] - counts[2]) / apart**0.5) if apart else None)
        assert sorted(got) == [("mlp", "naive_bayes"), ("mlp", "random_forest_classifier"), ("naive_bayes", "random_forest_classifier")]
        scores = evaluation.repeated_kfold_scores(p, FOREST, "accuracy", seeds=(1, 2), k=3)
        assert [s[:2] for s in scores] == [(r, f) for r in (0, 1) for f in range(3)] and min(s[3] for s in scores) > 0.9


def test_empty_folds_are_refused(own_table):
    with prepare_table(own_table.limit(12), TASK) as p:
        with pytest.raises(ValueError, match="empty folds"):
            evaluation.grid_scores(p, {4: FOREST}, "accuracy")
        with pytest.raises(ValueError, match="empty folds"):
            evaluation.repeated_kfold_scores(p, BAYES, "accuracy", seeds=(1,))
        one = evaluation.rows_for(p, [BAYES]).withColumn("same", F.lit(1))
        maker = {"prediction": lambda seed: evaluation.estimator(p, BAYES, seed)}
        assert tuning.held_out_predictions(one, "same", maker, skip_empty=True).count() == 0


def test_one_protocol_gives_naive_bayes_the_scores_of_its_own(spark, sf0001):
    specs = {r["grid_id"]: ModelSpec.from_grid(r) for r in grid_rows(spark, sf0001, "naive_bayes")}
    from foldwise.plans import datasets as D

    with D.prepare(D.valid(spark, sf0001, D.FLOWERS), D.FLOWERS) as p:
        got = evaluation.grid_scores(p, specs, "accuracy")
    want = sorted(flowers.nb_smoothing_cv(spark, sf0001).collect())
    assert [g[0::2] for g in got] == [(r.grid_id, r.chosen) for r in want]
    assert [g[1] for g in got] == pytest.approx([r.cv_accuracy for r in want])
    assert [g[3] for g in got if g[2]] == pytest.approx([r.test_accuracy for r in want if r.chosen])


def test_a_model_is_chosen_among_all_families(spark, own_table):
    grid = [dict(grid_id=s.grid_id, model=s.model, **s.params) for s in (BAYES, FOREST, PERCEPTRON)]
    got = evaluation.select_model(spark, own_table, TASK, [*grid, dict(grid_id=7, model="random_forest_regressor")]).collect()
    best = max(r.cv_accuracy for r in got)
    assert [(r.grid_id, r.model) for r in got] == [(1, "naive_bayes"), (4, "random_forest_classifier"), (9, "mlp")]
    assert [r.grid_id for r in got if r.chosen] == [min(r.grid_id for r in got if r.cv_accuracy == best)]
    assert all((r.test_accuracy is not None) == r.chosen for r in got)


@pytest.mark.parametrize("spec", [BAYES, FOREST, PERCEPTRON], ids=lambda s: s.model)
def test_another_session_classifies_with_the_stored_model(spark, own_table, scratch, spec):
    with prepare_table(own_table, TASK) as p:
        fitted = evaluation.estimator(p, spec).fit(evaluation.rows_for(p, [spec]))
        save_model(spark, f"{scratch}/m", spec.model, fitted, p.features, p.classes)
        names = {label: value for value, label in p.classes}
        want = {r.id: names[r.prediction] for r in fitted.transform(evaluation.rows_for(p, [spec])).collect()}
    other = spark.newSession()
    rows = other.createDataFrame(own_table.drop("kind").collect())
    got = load_model(other, f"{scratch}/m").predict(rows, ["id"])
    assert got.columns == ["id", "prediction"] and {r.id: r.prediction for r in got.collect()} == want


def test_importances_are_shares_of_the_gain(spark, own_table, scratch):
    with prepare_table(own_table, TASK) as p:
        fitted = evaluation.estimator(p, FOREST).fit(evaluation.learning_rows(p))
        save_model(spark, f"{scratch}/f", FOREST.model, fitted, p.features, p.classes)
    got = {r.feature: r.importance for r in importances(forest_splits(spark, f"{scratch}/f"), TASK.features).collect()}
    assert got["flat"] == 0 and sum(got.values()) == pytest.approx(1)
    assert [got[f] for f in TASK.features] == pytest.approx(list(fitted.featureImportances.toArray()))
    none = forest_splits(spark, f"{scratch}/f").limit(0)
    assert {r.importance for r in importances(none, TASK.features).collect()} == {0.0}


def test_copies_of_a_row_share_a_side(spark):
    rows = [(i % 40, None if i % 7 == 0 else "x" * (i % 3), float(i % 2)) for i in range(900)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    sided = df.select("*", trains(42, row_key(df.columns), 80).alias("t"), fold_of(1, row_key(df.columns), 10).alias("f"))
    assert sided.distinct().count() == df.distinct().count()
    assert 0.6 < sided.distinct().agg(F.avg(F.col("t").cast("int"))).first()[0] < 0.95


def test_biopsy_models(spark, sf0001):
    paired = biopsies.models_paired_cv(spark, sf0001).collect()
    n = biopsies.ingest_validate(spark, sf0001).count()
    right = {}
    for r in paired:
        assert r.n_both + r.n_a_only + r.n_b_only + r.n_neither == n
        right.setdefault(r.model_a, set()).add(r.n_both + r.n_a_only)
        right.setdefault(r.model_b, set()).add(r.n_both + r.n_b_only)
    assert all(len(x) == 1 for x in right.values())
    bayes = [r for r in biopsies.nb_repeated_kfold(spark, sf0001).collect() if r.run == 0]
    assert right["naive_bayes"] == {round(sum(r.n_test * r.accuracy for r in bayes))}
    leaks = {(r.model, r.split_by): r for r in biopsies.leakage_effect(spark, sf0001).collect()}
    assert {r.n_seen for (_, by), r in leaks.items() if by == "scores"} == {0}
    assert {r.n_seen for (_, by), r in leaks.items() if by == "biopsy_id"} == {biopsies.split_leakage(spark, sf0001).first().test_seen}
    last = {}
    for r in sorted(biopsies.malignancy_cutoffs(spark, sf0001).collect()):
        missed, alarms = last.get(r.model, (0, r.n_benign))
        assert r.missed >= missed and r.false_alarms <= alarms
        last[r.model] = r.missed, r.false_alarms
    for r in biopsies.classify_unlabelled(spark, sf0001).collect():
        assert r.prediction in (0, 1)


def test_match_forests_take_the_raw_picks(spark, sf0001):
    assert len(MATCH_PICKS.task.features) == 116
    row = matches.forest_holdout(spark, sf0001).first()
    assert row.n_train + row.n_test == sum(r.n for r in matches.label_dictionary(spark, sf0001).collect()) and row.accuracy >= 0.5
