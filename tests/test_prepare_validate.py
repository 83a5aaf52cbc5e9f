import pytest
from pyspark.sql import functions as F

from foldwise.operators.prepare import (
    Task,
    collect_dictionary,
    encode_with_classes,
    feature_array,
    label_dictionary,
    rename_positional,
    select_roles,
)
from foldwise.operators.validate import quarantine_rows, reason_counts, valid_rows
from foldwise.plans import biopsies, flowers, matches
from foldwise.plans import datasets as D


def test_dictionary_order_counts_then_text(spark):
    df = spark.createDataFrame([(2,), (10,), (7,), (7,)], "c int")
    got = collect_dictionary(label_dictionary(df, F.col("c")))
    assert got == [("7", 0.0), ("10", 1.0), ("2", 2.0)]


def test_unseen_class_fails(spark):
    df = spark.createDataFrame([("a",), ("z",)], "c string")
    with pytest.raises(Exception):
        encode_with_classes(df, F.col("c"), [("a", 0.0)]).collect()


def test_null_or_nan_feature_fails(spark):
    task = Task("k", ("x",), "y")
    for bad in (None, float("nan")):
        df = spark.createDataFrame([(1, 1.0, 0), (2, bad, 1)], "k int, x double, y int")
        with pytest.raises(Exception):
            feature_array(df, task).collect()


def test_rename_positional_and_roles(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    renamed = rename_positional(df, ["win", "cluster"], "hero")
    assert renamed.columns == ["win", "cluster", "hero1", "hero2", "hero3"]
    roles = select_roles(renamed, Task("cluster", ("hero2", "hero1"), "win"), label_alias="label_value")
    assert roles.columns == ["cluster", "hero2", "hero1", "label_value"]


def odd_flowers(spark):
    # Made-up flower rows covering every rejection reason, spellings and a repeated record.
    rows = [
        (1, 1.0, 2.0, 3.0, 4.0, "Setosa"),
        (1, 1.0, 2.0, 3.0, 4.0, "Setosa"),
        (2, 10.0, 20.0, 30.0, 40.0, " versicolor "),
        (3, 0.5, 0.5, 0.5, 0.5, "VIRGINICA"),
        (4, None, 3.0, 1.0, 0.1, "Setosa"),
        (5, float("nan"), 3.0, 1.0, 0.1, "Setosa"),
        (6, -1.0, 3.0, 1.0, 0.1, "Setosa"),
        (7, 5.0, 3.0, 1.0, 0.1, None),
        (8, 5.0, 3.0, 1.0, 0.1, "Versicolour"),
        (9, 0.0, 3.0, 1.0, 0.1, "virginica"),
    ]
    return spark.createDataFrame(rows, D.FLOWERS.schema)


def test_flower_validation(spark):
    df = odd_flowers(spark)
    clean = {r["flower_id"]: r["variety"] for r in valid_rows(df, D.FLOWERS.rules).collect()}
    assert clean == {1: "Setosa", 2: "Versicolor", 3: "Virginica", 9: "Virginica"}
    reasons = {r["flower_id"]: r["reason"] for r in quarantine_rows(df, D.FLOWERS.rules).collect()}
    assert reasons == {
        4: "null_measurement", 5: "nan_measurement", 6: "negative_measurement",
        7: "missing_variety", 8: "unknown_variety",
    }
    counts = {r["reason"]: (r["n_rows"], r["n_ids"]) for r in reason_counts(df, D.FLOWERS.rules).collect()}
    assert counts["valid"] == (5, 4)
    assert sum(n for n, _ in counts.values()) == df.count()


def test_biopsy_rules_keep_zero_nuclei(spark):
    # Made-up biopsy rows: a zero (unrecorded) nuclei score, a null score, a bad class.
    base = [1.0, 1.0, 1.0, 1.0, 1.0]
    rows = [
        (1, *base, 0, 1.0, 1.0, 1.0, 0),
        (2, *base, None, 1.0, 1.0, 1.0, 1),
        (3, *base, 3, 1.0, 1.0, 1.0, 2),
        (4, *base, 3, 1.0, 1.0, -2.0, 1),
        (5, *base, 3, 1.0, 1.0, 1.0, None),
    ]
    df = spark.createDataFrame(rows, D.BIOPSIES.schema)
    reasons = {r["biopsy_id"]: r["reason"] for r in quarantine_rows(df, D.BIOPSIES.rules).collect()}
    assert reasons == {2: "null_score", 3: "unknown_class", 4: "negative_score", 5: "missing_class"}
    assert [r["bare_nuclei"] for r in valid_rows(df, D.BIOPSIES.rules).collect()] == [0]


def test_every_id_is_clean_or_quarantined(spark, data_dir):
    for ds in (D.FLOWERS, D.BIOPSIES, D.GAIT, D.MATCHES):
        raw = D.raw(spark, f"{data_dir}/odd", ds)
        key = ds.rules.key
        clean = valid_rows(raw, ds.rules).select(key)
        assert clean.count() == clean.distinct().count()
        bad = quarantine_rows(raw, ds.rules).select(key).distinct()
        assert clean.join(bad, key).count() == 0
        assert clean.union(bad).distinct().count() == raw.select(key).distinct().count()


def test_match_columns_are_named_by_position(spark, sf0001, scratch):
    usual = D.raw(spark, sf0001, D.MATCHES)
    table = spark.read.parquet(f"{sf0001}/matches.parquet")
    table.toDF(*[f"c{i}" for i in range(len(table.columns))]).write.parquet(f"{scratch}/matches.parquet")
    renamed = D.raw(spark, scratch, D.MATCHES)
    assert renamed.schema == usual.schema and renamed.exceptAll(usual).count() == 0


def test_quarantine_reports_count_every_row(spark, data_dir):
    base = f"{data_dir}/odd"
    for plan in (flowers, biopsies, matches):
        counted = plan.quarantine_report(spark, base).agg(F.sum("n_rows")).first()[0]
        assert counted == D.raw(spark, base, plan.DS).count()
