import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F
from foldwise.session import cached, path_exists
from foldwise.sources.runlog import RUN_LOG_SCHEMA, Stopwatch, append_record, make_record, read_log


def log_rows(spark, rows):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        (rid, "app", ds, model, "holdout", "accuracy", value, 1.0, "local[4]", None, None, None, None, 0, 1, t)
        for rid, ds, model, value in rows
    ]
    return spark.createDataFrame(full, RUN_LOG_SCHEMA)


def evaluation(spark, **fields):
    watch = Stopwatch()
    watch.stop()
    return make_record(spark, dataset="flowers", model="naive_bayes", protocol="holdout", metric="accuracy", watch=watch, grid_id=1, **fields)


def test_every_evaluation_has_a_record_of_its_own(spark, scratch):
    path = f"{scratch}/log"
    for value in (0.5, 0.5, None):
        append_record(spark, path, evaluation(spark, value=value))
    log = read_log(spark, path)
    assert log.count() == 3 and log.select("run_id").distinct().count() == 3
    assert log.where("value is null").count() == 1


def test_a_restart_with_the_same_token_appends_nothing(spark, scratch):
    path = f"{scratch}/log"
    first = append_record(spark, path, evaluation(spark, value=0.5, run_token="nightly 12")).collect()
    restarted = dict(evaluation(spark, value=0.7, run_token="nightly 12"), app_id="another application")
    assert append_record(spark, path, restarted).collect() == first
    append_record(spark, path, evaluation(spark, value=0.7, run_token="nightly 13"))
    assert read_log(spark, path).count() == 2


def test_paths_without_a_scheme_are_looked_up_where_spark_writes(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/t")
    assert path_exists(spark, f"{scratch}/t") and path_exists(spark, f"file:{scratch}/t")
    assert not path_exists(spark, f"{scratch}/other")


def test_a_small_table_is_cached_in_few_partitions(spark):
    rows = cached(spark.range(1000).withColumn("k", F.col("id") % 7).dropDuplicates(["k"]))
    assert rows.count() == 7 and rows.rdd.getNumPartitions() == 1
    rows.unpersist()


def test_appends_of_one_record_at_once_leave_it_once(spark, scratch):
    log = f"{scratch}/log"
    log_rows(spark, [(1, "f", "mlp", 0.5)]).write.parquet(log)
    same = [evaluation(spark, value=0.9, run_token="nightly") for _ in range(4)]
    with ThreadPoolExecutor(4) as pool:
        got = list(pool.map(lambda record: append_record(spark, log, record).count(), same))
    assert got == [1] * 4 and len({r["run_id"] for r in same}) == 1
    assert read_log(spark, log).count() == 2 and spark.read.parquet(log).count() == 2
