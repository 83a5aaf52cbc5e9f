import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldwise.functions.columns import utc_month
from foldwise.operators.stats_store import StatsStore, long_stats
from foldwise.operators.validate import valid_rows
from foldwise.plans import datasets as D
from foldwise.plans import matches as matches_plan
from foldwise.streaming import matches as matches_stream


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def landing(spark, df, path, n):
    """Writes df in n files, one write after another, in key order."""
    keyed = df.withColumn("_b", F.ntile(n).over(Window.orderBy(df.columns[0])))
    for i in range(1, n + 1):
        keyed.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def odd_matches(spark, data_dir):
    return D.raw(spark, f"{data_dir}/odd", D.MATCHES).cache()


def test_monthly_merge_equals_one_pass_and_reruns_change_nothing(spark, odd_matches, scratch):
    valid = valid_rows(odd_matches, D.MATCHES.rules).cache()
    store = StatsStore(spark, f"{scratch}/store", "match_id")
    month = utc_month(F.col("played_at"), spark.conf.get("spark.sql.session.timeZone"))
    months = matches_plan.month_batches(valid)
    feats = (D.MATCHES.task.nonzero_sql, D.MATCHES.task.features)
    late = (month == months[0]) & (F.col("match_id") % 3 == 0)  # arrive after their month was merged
    for m in months:
        assert store.merge(valid.where((month == m) & ~late), "win", *feats)
    assert store.merge(valid.where(month == months[0]), "win", *feats)
    assert not store.merge(valid.where(month == months[0]), "win", *feats)
    assert sorted_rows(store.current()) == sorted_rows(long_stats(valid, "win", matches_plan.statistic_features()))


def test_a_merge_shuffles_only_the_new_rows(spark, scratch):
    ids = spark.range(1000).select(F.col("id").alias("match_id"), F.lit(1).alias("win"))
    ids.write.parquet(f"{scratch}/ids")
    rows = spark.read.parquet(f"{scratch}/ids")
    store = StatsStore(spark, f"{scratch}/bucketed", "match_id", buckets=16)
    one = "array(struct(0 AS j, 1D AS x))"
    assert store.merge(rows.where("match_id < 600"), "win", one, ["x"])
    later = StatsStore(spark, f"{scratch}/bucketed", "match_id", buckets=16)  # as another session would open it
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = later.unmerged(rows)
        assert plan.count() == 400
        assert plan._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 0
        assert plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stream_statistics_resume_without_double_counting(spark, odd_matches, scratch):
    src = f"{scratch}/landing"
    landing(spark, odd_matches, src, 4)
    state = f"{scratch}/state"
    first = matches_stream.nb_statistics(spark, src, state, max_files_per_trigger=1)
    again = matches_stream.nb_statistics(spark, src, state, max_files_per_trigger=1)
    batch = matches_plan.nb_statistics(valid_rows(odd_matches, D.MATCHES.rules))
    assert sorted_rows(first) == sorted_rows(batch)
    assert sorted_rows(again) == sorted_rows(batch)


def test_late_matches_count(spark, odd_matches, scratch):
    src, state = f"{scratch}/late", f"{scratch}/late_state"
    landing(spark, odd_matches.select((-F.unix_timestamp("played_at")).alias("newest_first"), "*"), src, 3)
    got = matches_stream.nb_statistics(spark, src, state, max_files_per_trigger=1)
    assert sorted_rows(got) == sorted_rows(matches_plan.nb_statistics(valid_rows(odd_matches, D.MATCHES.rules)))


def test_a_resumed_scoring_stream_keeps_its_model(spark, odd_matches, scratch):
    valid, state = valid_rows(odd_matches, D.MATCHES.rules), f"{scratch}/model_state"
    first = matches_stream.stored_model(spark, valid, state)
    assert first == matches_stream.fitted_model(spark, valid)
    assert matches_stream.stored_model(spark, valid.where("win = 1"), state) == first


def test_daily_accuracy_before_anything_arrives(spark, odd_matches, scratch):
    valid, src = valid_rows(odd_matches, D.MATCHES.rules), f"{scratch}/nothing"
    odd_matches.limit(0).write.parquet(src)
    got = matches_stream.daily_accuracy(spark, src, valid, f"{scratch}/nothing_state")
    assert got.columns == ["day", "n_test", "accuracy"] and got.count() == 0


def test_every_streamed_match_is_predicted_before_it_is_learned(spark, odd_matches, scratch):
    src = f"{scratch}/prequential"
    landing(spark, odd_matches, src, 2)
    got = matches_stream.prequential_accuracy(spark, src, f"{scratch}/prequential_state").collect()
    assert len(got) == 2 and all(r["n_scored"] == r["n_rows"] for r in got)
    assert sum(r["n_rows"] for r in got) == valid_rows(odd_matches, D.MATCHES.rules).count()
