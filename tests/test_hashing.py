import hashlib

import pytest
from pyspark.sql import functions as F

from foldwise.functions.hashing import fold_of, key_hash, trains
from foldwise.operators.splits import holdout_split, kfold_assign, repeated_split


def h(purpose, seed, key):
    return int(hashlib.md5(f"{purpose}:{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_split_hash_values(spark):
    df = spark.range(5).withColumn("h", key_hash("split", 42, F.col("id")))
    got = [r["h"] for r in df.orderBy("id").collect()]
    assert got == [3645766817, 3708983644, 151363207, 269144153, 3171470900]
    assert got == [h("split", 42, k) for k in range(5)]


def test_fold_and_side_match_python(spark):
    keys = [0, 1, 17, 2**40 + 3, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    rows = df.select("k", fold_of(42, F.col("k"), 10).alias("f"), trains(7, F.col("k"), 80).alias("t")).collect()
    for r in rows:
        assert r["f"] == h("fold", 42, r["k"]) % 10
        assert r["t"] == (h("split", 7, r["k"]) % 100 < 80)


def test_null_key_is_an_error(spark):
    df = spark.createDataFrame([(1,), (None,)], "k bigint")
    with pytest.raises(Exception):
        holdout_split(df, "k").collect()


def test_assignment_ignores_layout_and_copies(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["fold"] for r in kfold_assign(df, "k", 10, 42).collect()}
    copies = df.unionByName(df.where(F.col("k") % 7 == 0)).repartition(13)
    b = kfold_assign(copies, "k", 10, 42).collect()
    assert all(a[r["k"]] == r["fold"] for r in b)
    sizes = {}
    for f in a.values():
        sizes[f] = sizes.get(f, 0) + 1
    assert set(sizes) == set(range(10)) and min(sizes.values()) > 150


def test_repeated_split_runs_are_independent(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    out = repeated_split(df, "k", 80, range(5)).collect()
    assert len(out) == 15000
    by_run = {}
    for r in out:
        by_run.setdefault(r["run"], {})[r["k"]] = r["split"]
    shares = [sum(v == "train" for v in d.values()) / 3000 for d in by_run.values()]
    assert all(0.75 < s < 0.85 for s in shares)
    assert by_run[0] != by_run[1]
