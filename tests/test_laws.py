"""Laws of the jobs whose output has no single exact value (approximations, sweeps, coverage)."""

import math

import pytest
from pyspark.sql import functions as F

from foldwise.plans import biopsies, flowers, matches
from foldwise.plans import datasets as D


def test_distinct_vectors_within_five_percent(spark, sf001):
    got = {r["class"]: r for r in biopsies.distinct_vectors_approx(spark, sf001).collect()}
    valid = D.valid(spark, sf001, D.BIOPSIES)
    vec = F.array(*[F.col(c).cast("double") for c in D.BIOPSY_SCORES])
    exact = {r["class"]: (r["n"], r["d"]) for r in valid.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(vec).alias("d")).collect()}
    exact[None] = (valid.count(), valid.select(vec).distinct().count())
    assert set(got) == set(exact)
    for cls, (n, d) in exact.items():
        assert got[cls]["n_biopsies"] == n
        assert abs(got[cls]["approx_vectors"] - d) <= 0.05 * d
        assert got[cls]["approx_vectors"] <= 1.05 * n


def test_fold_coverage_and_sides(spark, sf001):
    cov = flowers.fold_class_coverage(spark, sf001)
    totals = {r["value"]: r["n"] for r in flowers.label_dictionary(spark, sf001).collect()}
    rows = cov.collect()
    assert len(rows) == 5 * 10 * len(totals)
    assert all(r["n_train"] + r["n_test"] == totals[r["variety"]] for r in rows)
    assert all(r["missing_in_train"] == (r["n_train"] == 0) for r in rows)
    sides = flowers.fold_train_test(spark, sf001)
    per_flower = sides.groupBy("flower_id").agg(
        F.sum((F.col("side") == "test").cast("int")).alias("t"), F.sum((F.col("side") == "train").cast("int")).alias("r"))
    assert per_flower.where("t != 1 OR r != 9").count() == 0


def test_sampled_accuracy_margin_covers_exact(spark, sf001):
    approx = matches.nb_accuracy_approx(spark, sf001).first()
    exact = matches.nb_holdout(spark, sf001).first()
    assert approx["n_sampled"] >= min(10_000, exact["n_test"])
    assert abs(approx["approx_accuracy"] - exact["accuracy"]) <= approx["margin"] + 1e-12
    p = approx["approx_accuracy"]
    assert approx["margin"] == pytest.approx(2.58 * math.sqrt(p * (1 - p) / approx["n_sampled"]))


def test_cluster_and_mode_reports_add_up(spark, sf001):
    exact = matches.nb_holdout(spark, sf001).first()
    by_cluster = matches.nb_accuracy_by_cluster(spark, sf001).collect()
    assert sum(r["n_test"] for r in by_cluster) == exact["n_test"]
    weighted = sum(r["n_test"] * r["accuracy"] for r in by_cluster) / exact["n_test"]
    assert weighted == pytest.approx(exact["accuracy"])
    by_mode = matches.nb_weighted_precision_by_mode(spark, sf001).collect()
    assert sum(r["n_test"] for r in by_mode) == exact["n_test"]


def test_repartition_keeps_rows(spark, sf001):
    r = matches.repartition(spark, sf001).first()
    raw = D.raw(spark, sf001, D.MATCHES)
    assert r["partitions"] == 200 and r["n_rows"] == raw.count()
    assert r["n_distinct_ids"] == raw.select("match_id").distinct().count()


def test_partition_sweep_score_does_not_move(spark, sf001):
    sweep = flowers.nb_partition_sweep(spark, sf001).collect()
    mean = flowers.nb_kfold_mean_accuracy(spark, sf001).first()["mean_accuracy"]
    assert [r["partitions"] for r in sweep] == [2, 5, 25, 50, 100]
    assert all(r["mean_accuracy"] == pytest.approx(mean, abs=1e-12) and r["seconds"] > 0 for r in sweep)
