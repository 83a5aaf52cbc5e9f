"""Matches are shuffled and cached with their picks packed, and nothing is lost by it."""

import pytest
from pyspark.sql import functions as F

from foldwise.operators import naive_bayes as nb
from foldwise.operators.validate import valid_rows
from foldwise.plans import datasets as D


@pytest.fixture(scope="module")
def matches(spark):
    """Made-up matches whose picks take every value, null included; each comes twice."""
    picks = [F.expr(f"CAST(get(array(-1, 0, 1, NULL, 0), CAST((id * {j} + {j}) % 5 AS INT)) AS TINYINT) AS {h}") for j, h in enumerate(D.HERO_COLUMNS, 1)]
    codes = [F.expr(f"CAST({e} AS INT) AS {c}") for c, e in (("win", "id % 2 * 2 - 1"), ("cluster_id", "id % 3"), ("game_mode", "id % 4"), ("game_type", "1"))]
    once = spark.range(40).select(F.col("id").alias("match_id"), F.timestamp_seconds("id").alias("played_at"), *codes, *picks)
    return once.union(once).cache()


def test_valid_matches_keep_every_pick(matches):
    got = valid_rows(matches, D.MATCHES.rules)
    assert got.columns == matches.columns and got.dtypes == matches.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, matches.distinct().collect()))


def test_only_packed_matches_are_shuffled(matches):
    plan = valid_rows(matches, D.MATCHES.rules)._jdf.queryExecution().sparkPlan()
    while "Aggregate" not in plan.nodeName():
        plan = plan.children().head()
    assert plan.children().head().output().size() <= 20  # a first value and a flag for each column


def test_packed_and_plain_matches_have_the_same_nonzero_features_and_scores(matches):
    plain = valid_rows(matches, D.MATCHES.rules)
    of = lambda df, c: {r[0]: sorted(map(tuple, r[1])) for r in df.select("match_id", c).collect()}
    assert of(D.pack_picks(plain), D.packed_nonzero()) == of(plain, F.expr(D.MATCHES.task.nonzero_sql))
    with D.prepare(plain.fillna(0), D.MATCHES) as p:  # plain columns cannot be scored with nulls
        models = nb.fit_models(nb.collect_stats(nb.class_stats(p.rows, "label", p.features)), 1.0)
        score = lambda rows: {r[0]: r[1:] for r in nb.predict(rows, models, p.features, 2, with_probability=True).select("match_id", "prediction", "probability").collect()}
        short, full = score(p.rows), score(p.rows.drop(nb.NONZERO))
    assert len(short) == 40 and all(short[i][0] == full[i][0] and short[i][1] == pytest.approx(full[i][1]) for i in full)
