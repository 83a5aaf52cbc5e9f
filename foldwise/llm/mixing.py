"""Mixing sources to target weights by Sainte-Laguë apportionment.

Text is dealt out in blocks of BLOCK words. A source with target t gets its blocks as seats are given
in an election: block after block to the highest quotient t / (2 s + 1), s being the blocks it has. The
result is a rounded share t / d for one common divisor d, found by bisection, so a billion blocks cost no
more than ten. Each source's quota is apportioned in the same way over its shards, which are
hash-assigned parts of bounded size, by the divisor of their source. In a shard, documents stand in a seeded random order and the quota
is taken from the front, in whole passes where it exceeds the shard.

Only one row per source reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled
from foldwise.sources.tables import read_table

BLOCK = 16
SHARD_WORDS = 500_000
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeat: float) -> list[float]:
    """Shares of `total` by weight, none above `repeat` times its size; what exceeds that goes to the others by weight."""
    out, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= repeat * sizes[i]]
        for i in full or open_:
            out[i] = repeat * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return out


def apportion(shares: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë seats for each share; ties go to the earlier share."""
    total = sum(shares)
    if total <= 0 or seats <= 0:
        return [0] * len(shares)
    low, high = 0.0, 2.0 * seats / total + 1.0 / min(x for x in shares if x > 0)
    for _ in range(200):  # the largest number of seats per unit of share that gives at most `seats`
        middle = (low + high) / 2
        if sum(int(x * middle + 0.5) for x in shares) <= seats:
            low = middle
        else:
            high = middle
    given = [int(x * low + 0.5) for x in shares]
    order = sorted(range(len(shares)), key=lambda i: (-shares[i] / (2 * given[i] + 1), i))
    for i in order[: seats - sum(given)]:
        given[i] += 1
    return given


def _sizes(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeat: float = 2.0,
    seed: int = 17,
    carry: bool = False,
) -> DataFrame:
    """One row per input row: id_col, size (words), source_size, target (of its source), taken (words the mix takes).

    Sources stand in code-point order, null last, and take the weights in turn. Together they get `share` times all
    words, but none more than `repeat` times its own. No document is taken more than ceil(`repeat`) times. Documents
    without words are taken 0 times. The same rows give the same result however they are partitioned; rows that agree
    in id and text are interchangeable. An empty table gives an empty result. `carry` adds the input row as `row`.
    """
    slim = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), _sizes(F.col(text_col)).alias("size")]
    rows = df.select(*slim, F.struct("*").alias("row")) if carry else settled(df.select(*slim))
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), repeat)
    quotas = apportion(aims, round(sum(aims) / BLOCK))
    plan = df.sparkSession.createDataFrame(
        [(r["source"], r["size"], aim, quota) for r, aim, quota in zip(found, aims, quotas)],
        "of string, source_size long, target double, quota long",
    )
    placed = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("order", F.xxhash64(F.lit(seed), "id", "size"))
        .withColumn("shard", F.pmod(F.xxhash64("order"), 1 + F.floor(F.col("source_size") / SHARD_WORDS)))
    )
    shard = Window.partitionBy("source", "shard").orderBy("order", "id")
    whole = shard.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = shard.rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("shard_size", F.sum("size").over(whole)).withColumn(
        "ahead", F.coalesce(F.sum("size").over(before), F.lit(0))
    )
    blocks = F.round(F.col("shard_size") * F.col("quota") / F.greatest("source_size", F.lit(1)))
    words = F.least(blocks * BLOCK, F.floor(F.col("shard_size") * repeat)).cast("long")
    passes = F.floor(words / F.greatest("shard_size", F.lit(1)))
    last = F.least(F.greatest(words - passes * F.col("shard_size") - F.col("ahead"), F.lit(0)), F.col("size"))
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (passes * F.col("size") + last).cast("long").alias("taken"),
        *(["row"] if carry else []),
    )


def mixed_rows(df: DataFrame, **options) -> DataFrame:
    """The mix as rows of df with all their columns: each document as often as its taken words fill it, rounded."""
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mix(df, carry=True, **options).select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")


def documents_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the standard mix of sources takes."""
    return mix(read_table(spark, base, "documents"))
