"""Cross-validated learned models: exact test counts, score floors, and the same protocols on a table of the caller's own."""

import hashlib

import pytest

from foldwise.operators.learners import ModelSpec
from foldwise.operators.prepare import Task
from foldwise.plans import evaluation, flowers, matches
from foldwise.plans.datasets import prepare_table

SMALL_FOREST = ModelSpec("random_forest_classifier", params={"num_trees": 3, "max_depth": 3})


def held_out(seed, key):
    return int(hashlib.md5(f"split:{seed}:{key}".encode()).hexdigest()[:8], 16) % 100 >= 80


@pytest.fixture(scope="module")
def own_table(spark):
    """Made-up rows of three classes that one feature tells apart."""
    rows = [(i, "abc"[i % 3], 2.0 * (i % 3) + i % 7 / 10, float(i % 5)) for i in range(200)]
    return spark.createDataFrame(rows, "id long, kind string, size double, noise double").coalesce(1)


def test_protocols_on_an_own_table(spark, own_table):
    with prepare_table(own_table, Task(key="id", features=("size", "noise"), label="kind")) as p:
        fixed = evaluation.fixed_holdout_scores(p, SMALL_FOREST, "accuracy")
        grid = evaluation.grid_scores(p, {3: SMALL_FOREST, 5: SMALL_FOREST}, "accuracy")
        compared = evaluation.ranking(spark, evaluation.comparison(p, [SMALL_FOREST])).collect()
    assert [r[:2] for r in fixed] == [(r, sum(held_out(42, i) for i in range(200))) for r in range(5)]
    assert min(r[2] for r in fixed) >= 0.9
    assert [(g, chosen) for g, _, chosen, _ in grid] == [(3, True), (5, False)] and grid[0][3] >= 0.9 and grid[1][3] is None
    assert {(r.model, r.metric) for r in compared} == {(m, k) for m in ("naive_bayes", SMALL_FOREST.model) for k in ("accuracy", "weighted_precision")}
    assert min(r["rank"] for r in compared) == 1


def test_flower_forest_repeated_holdout(spark, sf0001):
    ids = [r.flower_id for r in flowers.ingest_validate(spark, sf0001).collect()]
    got = sorted(flowers.forest_repeated_holdout_cv(spark, sf0001).collect())
    assert [(r.run, r.n_test) for r in got] == [(s, sum(held_out(s, i) for i in ids)) for s in range(5)]
    assert min(r.accuracy for r in got) >= 0.85


def test_redistributed_matches(spark, sf0001):
    (row,) = matches.repartition(spark, sf0001).collect()
    raw = spark.read.parquet(f"{sf0001}/matches.parquet")
    assert tuple(row) == (matches.REDISTRIBUTE_TO, raw.count(), raw.select(raw.columns[0]).distinct().count())
