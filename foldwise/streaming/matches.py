"""Incremental jobs over arriving match records (Structured Streaming).

Matches arrive as parquet files in a landing folder. Every job:

* validates rows with the batch rules and counts a repeated match once,
  however late it arrives: the state keeps the id of every match;
* keeps its progress in a checkpoint folder, so a stopped job resumes where
  it stopped without counting or scoring a match twice;
* writes each micro-batch's result to its own ``epoch=<id>`` folder (written
  again identically if the batch is replayed) or to Spark's exactly-once file
  sink.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import utc_floor
from foldwise.functions.hashing import trains
from foldwise.operators import naive_bayes as nb
from foldwise.operators.prepare import encode_with_classes
from foldwise.operators.validate import is_valid
from foldwise.operators.stats_store import STATS_SCHEMA, nonzero_stats
from foldwise.plans import datasets as D
from foldwise.session import path_exists
from foldwise.streaming.sinks import committed_epochs, run_available

TRAIN_PCT = 90
# Valid outcomes are exactly 1 and -1; the incremental model indexes them in text order.
OUTCOME_CLASSES = [("-1", 0.0), ("1", 1.0)]


def arriving_matches(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match records from the landing folder as a stream, each match_id once.

    The streaming plan only marks valid rows (``_valid``), packs the picks and
    de-duplicates (copies of a record are identical, so it doesn't matter which
    one stays). Everything wide runs per micro-batch as batch work, which keeps
    the plan Spark re-optimises for every micro-batch narrow.
    """
    reader = spark.readStream.schema(D.MATCHES.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    marked = reader.parquet(source).withColumn("_valid", is_valid(D.MATCHES.rules))
    return D.pack_picks(marked).dropDuplicates(["match_id"])


def _for_each_batch(stream: DataFrame, state_dir: str, handle) -> None:
    """Runs ``handle(valid_rows, epoch)`` on each micro-batch's valid rows (packed, and persisted while handled)."""

    def process(batch: DataFrame, epoch: int) -> None:
        cached = batch.where("_valid").drop("_valid").persist()
        try:
            handle(cached, epoch)
        finally:
            cached.unpersist()

    run_available(stream, "append", f"{state_dir}/checkpoint", process)


def _epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    epochs = committed_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/epoch={e}" for e in epochs])


def nb_statistics(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Class counts and feature sums over all distinct valid matches that arrived.

    Each micro-batch stores its own statistics (one aggregation keyed by
    outcome, combined map-side); they are additive, so the result is their
    sum per outcome and feature.
    """
    out = f"{state_dir}/stats"

    def handle(valid: DataFrame, epoch: int) -> None:
        nonzero_stats(valid, "win", D.packed_nonzero(), D.MATCHES.task.features).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    _for_each_batch(arriving_matches(spark, source, max_files_per_trigger), state_dir, handle)
    parts = _epochs(spark, out, STATS_SCHEMA)
    return parts.groupBy(F.col("cls").cast("int").alias("win"), "feature").agg(
        F.sum("n_matches").cast("bigint").alias("n_matches"), F.sum("feature_sum").cast("bigint").alias("feature_sum")
    )


def _encoded(batch: DataFrame, classes, *keep: str) -> DataFrame:
    """Class index and non-zero features of a micro-batch's matches, which is all that naive Bayes reads."""
    nonzero = D.packed_nonzero().alias(nb.NONZERO)
    return encode_with_classes(batch, D.MATCHES.label_value, classes).select(*keep, "label", nonzero)


def _score_batch(batch: DataFrame, model: nb.LocalModel, classes) -> DataFrame:
    """Scores one micro-batch (persisted by the caller) with the fixed model."""
    rows = _encoded(batch, classes, "match_id", "played_at")
    decided = nb._decide(rows, nb.class_scores(model, D.MATCHES.task.features, rows.columns), with_probability=True)
    return decided.select("match_id", "played_at", "label", "prediction", "probability")


def fitted_model(spark: SparkSession, base_rows: DataFrame) -> tuple[nb.LocalModel, list]:
    """The naive Bayes model of the training side, fitted once in batch, and the class dictionary."""
    from foldwise.operators import nb_protocols

    with D.prepare(base_rows, D.MATCHES) as p:
        models, _ = nb_protocols.holdout_model(p.rows, "match_id", p.features, TRAIN_PCT)
        return nb.LocalModel.from_models(models, p.n_classes), p.classes


def stored_model(spark: SparkSession, base_rows: DataFrame, state_dir: str) -> tuple[nb.LocalModel, list]:
    """The model of a scoring stream: fitted when the stream first starts, then read from its state folder."""
    path = f"{state_dir}/model"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        model, classes = fitted_model(spark, base_rows)
        rows = [(value, float(i), pi, theta) for (value, i), pi, theta in zip(classes, model.pis, model.thetas)]
        schema = "value string, label double, pi double, theta array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).orderBy("label").collect()
    thetas = tuple(None if r["theta"] is None else tuple(r["theta"]) for r in rows)
    return nb.LocalModel(tuple(r["pi"] for r in rows), thetas), [(r["value"], r["label"]) for r in rows]


def _run_scoring(spark, source, model, classes, state_dir, max_files_per_trigger, per_batch) -> None:
    """Streams arriving matches; ``per_batch(scored, epoch)`` stores each micro-batch's test-side scores."""

    def handle(valid: DataFrame, epoch: int) -> None:
        test = valid.where(~trains(42, F.col("match_id"), TRAIN_PCT))
        per_batch(_score_batch(test, model, classes), epoch)

    _for_each_batch(arriving_matches(spark, source, max_files_per_trigger), state_dir, handle)


def score(spark: SparkSession, source: str, valid_rows: DataFrame, state_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Scores each arriving valid test match once; returns all scores written so far.

    Each micro-batch's scores go to ``scores/epoch=<id>``; a replayed batch
    rewrites its own folder, and the checkpoint keeps a resumed stream from
    scoring a match again.
    """
    model, classes = stored_model(spark, valid_rows, state_dir)
    out = f"{state_dir}/scores"

    def store(scored: DataFrame, epoch: int) -> None:
        scored.drop("played_at").write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    _run_scoring(spark, source, model, classes, state_dir, max_files_per_trigger, store)
    epochs = committed_epochs(spark, out)
    if not epochs:
        return spark.createDataFrame([], "match_id bigint, label double, prediction double, probability double")
    return spark.read.parquet(*[f"{out}/epoch={e}" for e in epochs]).select(
        "match_id", "label", "prediction", "probability"
    )


def daily_accuracy(spark: SparkSession, source: str, valid_rows: DataFrame, state_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Accuracy of the streamed scores per UTC day of play, late matches in their own day.

    Each micro-batch stores its per-day test and correct counts; the result
    sums them per day, so a match that arrives late still counts in its day.
    """
    model, classes = stored_model(spark, valid_rows, state_dir)
    out = f"{state_dir}/daily"

    def store(scored: DataFrame, epoch: int) -> None:
        hit = (F.col("label") == F.col("prediction")).cast("long")
        tz = scored.sparkSession.conf.get("spark.sql.session.timeZone")
        per_day = scored.groupBy(utc_floor(F.col("played_at"), "day", tz).alias("day")).agg(
            F.count(F.lit(1)).alias("n_test"), F.sum(hit).alias("correct")
        )
        per_day.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    _run_scoring(spark, source, model, classes, state_dir, max_files_per_trigger, store)
    return _epochs(spark, out, "day timestamp, n_test bigint, correct bigint").groupBy("day").agg(
        F.sum("n_test").cast("bigint").alias("n_test"),
        (F.sum("correct") / F.sum("n_test")).alias("accuracy"),
    )


def prequential_accuracy(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Test-then-train over the stream: each micro-batch is scored by the model of all earlier batches.

    Statistics after each batch are stored per epoch; a replayed batch reads
    the statistics of the epoch before it, so replays give the same result.
    The model advances per batch, not per match. The first batch is scored by equal priors, which give every match
    the first class.
    """
    features = D.MATCHES.task.features
    stats_root, scores_root = f"{state_dir}/stats", f"{state_dir}/scores"
    classes = OUTCOME_CLASSES

    def handle(valid: DataFrame, epoch: int) -> None:
        spark_ = valid.sparkSession
        rows = _encoded(valid, classes)
        prev = _stats_before(spark_, stats_root, epoch)
        if prev:
            model = nb.LocalModel.from_models(nb.fit_models(prev, 1.0), len(classes))
        else:
            model = nb.LocalModel((0.0,) * len(classes), ((0.0,) * len(features),) * len(classes))
        pred = nb._decide(rows, nb.class_scores(model, features, rows.columns), False)
        hit = (F.col("label") == F.col("prediction")).cast("long")
        s = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("c")).first()
        n_scored, correct = int(s["n"]), int(s["c"] or 0)
        current = nb.collect_stats(nb.class_stats(rows, "label", list(features)))
        n_rows = sum(c.n for c in current)
        merged = nb.pooled(prev + [nb.ClassStats((), c.label, c.n, c.sums) for c in current], ())
        _write_stats(spark_, f"{stats_root}/epoch={epoch}", merged, len(features))
        spark_.createDataFrame(
            [(epoch, n_rows, n_scored, correct)], "epoch bigint, n_rows bigint, n_scored bigint, correct bigint"
        ).coalesce(1).write.mode("overwrite").parquet(f"{scores_root}/epoch={epoch}")

    _for_each_batch(arriving_matches(spark, source, max_files_per_trigger), state_dir, handle)
    per_epoch = _epochs(spark, scores_root, "epoch bigint, n_rows bigint, n_scored bigint, correct bigint")
    running = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    return per_epoch.select(
        "epoch", "n_rows", "n_scored",
        F.try_divide(F.col("correct").cast("double"), F.col("n_scored").cast("double")).alias("accuracy"),
        F.try_divide(F.sum("correct").over(running).cast("double"), F.sum("n_scored").over(running).cast("double"))
        .alias("cumulative_accuracy"),
    )


def _stats_before(spark: SparkSession, root: str, epoch: int) -> list[nb.ClassStats]:
    earlier = [e for e in committed_epochs(spark, root) if e < epoch]
    if not earlier:
        return []
    df = spark.read.parquet(f"{root}/epoch={earlier[-1]}")
    return [nb.ClassStats((), int(r["label"]), int(r["n"]), np.array(r["sums"], dtype=np.float64)) for r in df.collect()]


def _write_stats(spark: SparkSession, path: str, stats: list[nb.ClassStats], d: int) -> None:
    rows = [(int(s.label), int(s.n), [float(v) for v in s.sums]) for s in stats]
    spark.createDataFrame(rows, "label int, n bigint, sums array<double>").coalesce(1).write.mode("overwrite").parquet(path)
