"""A stored naive Bayes statistics table, merged batch by batch.

The table holds, per class value and feature, the number of records and the
feature sum, so naive Bayes weights follow from it without another pass over
the data. Each merge is a numbered commit of the keys not merged before:

* ``stats/after=<n>`` the whole (small) table after commit n;
* ``ids/attempt=<a>``  the keys of one attempt to merge, in hash buckets;
* ``commits/<n>``      which attempt became commit n, written last: later merges skip its keys.

A merge that stopped half-way is simply done again, and its first attempt never counts. Merging a
batch again adds the records that have arrived for it since, and nothing twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.sqltext import name
from foldwise.session import cached, path_exists

STATS_SCHEMA = "cls int, feature string, n_matches bigint, feature_sum bigint"


def long_stats(rows: DataFrame, cls: str, features: Sequence[tuple[str, str]]) -> DataFrame:
    """``(cls, feature, n_matches, feature_sum)`` of the rows: one aggregation, then unpivot.

    ``features`` pairs each feature name with its SQL expression. The
    aggregation is keyed by class only; Spark combines it map-side, so a hot
    class costs one partial row per task.
    """
    sums = [F.expr(f"CAST(sum({expr}) AS BIGINT) AS _f{j}") for j, (_, expr) in enumerate(features)]
    agg = rows.groupBy(F.col(cls).alias("cls")).agg(F.count(F.lit(1)).alias("n"), *sums)
    return unpivot_sums(agg, "cls", [n for n, _ in features]).select(
        F.col("cls").cast("int").alias("cls"), "feature", "n_matches", "feature_sum"
    )


def nonzero_stats(rows: DataFrame, cls: str, nonzero: str | Column, names: Sequence[str]) -> DataFrame:
    """:func:`long_stats` from a row's non-zero features, an array of (position, value)."""
    features = F.expr(nonzero) if isinstance(nonzero, str) else nonzero
    held = F.explode(F.concat(F.expr("array(struct(-1 AS j, 1D AS x))"), features))
    sums = rows.select(F.col(cls).cast("int").alias("cls"), held.alias("f")).groupBy("cls", "f.j").agg(F.sum("f.x").cast("bigint").alias("s"))
    per_class = sums.groupBy("cls").agg(F.map_from_entries(F.collect_list(F.struct("j", "s"))).alias("sums"))
    found = lambda j: F.coalesce(F.try_element_at("sums", j), F.lit(0).cast("bigint"))
    every = per_class.select("cls", "sums", F.posexplode(F.array(*[F.lit(n) for n in names])).alias("j", "feature"))
    return every.select("cls", "feature", found(F.lit(-1)).alias("n_matches"), found(F.col("j")).alias("feature_sum"))


def unpivot_sums(wide: DataFrame, cls: str, names: Sequence[str], n: str = "n") -> DataFrame:
    """``(cls, feature, n_matches, feature_sum)`` from one row per class with sums ``_f0.._f{d-1}``."""
    pairs = ", ".join(f"'{feature}', _f{j}" for j, feature in enumerate(names))
    return wide.select(
        cls, F.col(n).cast("bigint").alias("n_matches"), F.expr(f"stack({len(names)}, {pairs}) AS (feature, _s)")
    ).select(cls, "feature", "n_matches", F.col("_s").cast("bigint").alias("feature_sum"))


class StatsStore:
    """The stored table under ``root``, for records told apart by ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.ids = "merged_" + hashlib.md5(self.root.encode()).hexdigest()

    def _stats(self, commit: int) -> str:
        return f"{self.root}/stats/after={commit}"

    def commits(self) -> int:
        """Number of merges committed so far."""
        n = 0
        while path_exists(self.spark, f"{self.root}/commits/{n}/_SUCCESS"):
            n += 1
        return n

    def _open_ids(self, kind: str) -> None:
        """Makes the table of merged keys known to this session's catalog."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ids} ({name(self.key)} {kind}, attempt STRING) USING parquet PARTITIONED BY (attempt) "
            f"CLUSTERED BY ({name(self.key)}) INTO {self.buckets} BUCKETS LOCATION '{self.root}/ids'"
        )
        if path_exists(self.spark, f"{self.root}/ids"):
            self.spark.sql(f"MSCK REPAIR TABLE {self.ids}")

    def unmerged(self, rows: DataFrame) -> DataFrame:
        """The rows whose keys are not in the table yet. Only these rows are shuffled: the merged keys lie in buckets."""
        self._open_ids(rows.schema[self.key].dataType.simpleString())
        n = self.commits()
        merged = [r["attempt"] for r in self.spark.read.parquet(*[f"{self.root}/commits/{i}" for i in range(n)]).collect()] if n else []
        seen = self.spark.table(self.ids).where(F.col("attempt").isin(merged)).select(self.key)
        return rows.join(seen, self.key, "left_anti")

    def merge(self, rows: DataFrame, cls: str, nonzero: str | Column, names: Sequence[str]) -> bool:
        """Merges the rows (one per key) whose keys are not in the table yet; False if there are none.

        ``nonzero`` and ``names`` are the features as in :func:`nonzero_stats`.
        """
        n = self.commits()
        fresh = cached(self.unmerged(rows))
        try:
            if fresh.isEmpty():
                return False
            parts = nonzero_stats(fresh, cls, nonzero, names)
            if n:
                parts = self.current().union(parts)
            sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_matches", "feature_sum")]
            parts.groupBy("cls", "feature").agg(*sums).coalesce(1).write.mode("overwrite").parquet(self._stats(n))
            attempt = uuid.uuid4().hex
            self.spark.sql(f"INSERT INTO {self.ids} PARTITION (attempt = '{attempt}') SELECT * FROM {{keys}}", keys=fresh.select(self.key))
            self.spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/{n}")
            return True
        finally:
            fresh.unpersist()

    def current(self) -> DataFrame:
        """The table after the last commit; empty before the first."""
        n = self.commits()
        if not n:
            return self.spark.createDataFrame([], STATS_SCHEMA)
        return self.spark.read.schema(STATS_SCHEMA).parquet(self._stats(n - 1))
