"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Vectors become whole numbers, so that sums, means and the removal of repeated vectors are exact. Each task reduces its centred
vectors to a small triangle by QR; triangles are rows again, so the same step merges them, round by round, until
one is left. Its bidiagonal form gives the directions (see bidiagonal.py). Only this triangle and the directions, whose size
depends on the vectors' length alone, ever reach the application's driver or are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.bidiagonal import top_directions
from foldwise.llm.lineage import settled
from foldwise.sources.tables import read_table

MERGED = 16  # triangles merged by one task
MOST = 2**63 - 1


def whole_vector(vector: Column, scale: float) -> Column:
    """floor(scale * x) of each component as a long."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))


def _matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """An array column as one matrix; shorter vectors are filled with zeros."""
    column = batch.column(name)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(batch), width)
    out = np.zeros((len(batch), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _per_task(rows: DataFrame, name: str, width: int, start: np.ndarray, take: Callable) -> DataFrame:
    """The rows of the matrix that each task gets by taking in its batches one by one, as `name`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = start
        for batch in batches:
            if len(batch):
                held = take(held, _matrix(batch, name, width))
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array(list(held))], names=[name])

    return rows.select(name).mapInArrow(run, f"{name} array<{'long' if start.dtype == np.int64 else 'double'}>")


def _added(rows: DataFrame, name: str) -> list:
    """The sum of all vectors, position by position."""
    parts = rows.select(F.posexplode(name).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return [r["value"] for r in sorted(parts.collect())]


def triangle(rows: DataFrame, name: str, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """An upper triangular R with R'R = X'X for the matrix X of all centred vectors."""
    none = np.empty((0, width))
    reduce = lambda held, more: np.linalg.qr(np.concatenate([held, more]), mode="r")
    tasks = rows.rdd.getNumPartitions()
    parts = _per_task(rows.withColumn(name, F.col(name).cast("array<double>")), name, width, none, lambda held, more: reduce(held, centred(more)))
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        parts = _per_task(settled(parts).repartition(tasks), name, width, none, reduce)
    left = parts.collect()
    return reduce(none, np.array([r[name] for r in left])) if left else none


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 4, scale: float = 256.0) -> DataFrame:
    """For each row and component: id_col, component (from 1), n, deviation, whitened, explained, identity_error.

    The components are fitted to every distinct vector of whole numbers once; n is their number. `deviation` is the
    sum over dimensions of (n * x - sum of x)**2, exact, or the largest long if it is beyond that. `explained` is the component's
    share of all variance, and `identity_error` how far the covariance of the whitened vectors is from the identity.

    Vectors that are null or hold a null, NaN or infinite component are left out; shorter vectors are filled with zeros. Repeated rows
    and rows without an id each have their result. There are fewer than k components where the others have no variance, so equal
    vectors, or an empty table, give an empty result. Other columns play no part.
    """
    vector = F.col(vector_col)
    sound = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(sound).select(F.col(id_col).alias("id"), whole_vector(vector, scale).alias("x"))
    schema = (
        f"{id_col} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"
    )
    distinct = settled(rows.select("x").distinct())
    n, least, width = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if n and least < width:  # filled with zeros, some may be equal
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
        distinct = settled(distinct.select(filled.alias("x")).distinct())
        n = distinct.count()
    if not n or not width:
        return df.sparkSession.createDataFrame([], schema)
    add = lambda held, more: held + more.sum(0)
    sums = np.array(_added(_per_task(distinct, "x", width, np.zeros((1, width), np.int64), add), "x"))
    centred = lambda x: (n * x - sums) / n  # whole numbers until the division
    reduced = triangle(distinct, "x", width, centred)
    values, directions = top_directions(reduced, k)
    k = len(values)
    if not k:
        return df.sparkSession.createDataFrame([], schema)
    explained = values / (reduced**2).sum()
    weights = directions / np.sqrt(values / n)

    def products(held: np.ndarray, more: np.ndarray) -> np.ndarray:
        white = centred(more) @ weights
        return held + np.append(white.T @ white, white.sum(0))

    moments = np.array(_added(_per_task(distinct, "x", width, np.zeros((1, k * k + k)), products), "x")) / n
    mean = moments[k * k :]
    error = float(np.abs(moments[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", width)
            away = n * x - sums
            # wraps around beyond a long, where the rounded sum tells that it is too large
            deviation = np.where((away.astype(float) ** 2).sum(1) < MOST, (away * away).sum(1), MOST)
            every = lambda values: np.tile(values, len(x))
            columns = [
                batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(every(np.arange(1, k + 1)), pa.int32()),
                pa.array(np.full(len(x) * k, n), pa.int64()),
                pa.array(np.repeat(deviation, k), pa.int64()),
                pa.array((centred(x) @ weights).reshape(-1), pa.float64()),
                pa.array(every(explained), pa.float64()),
                pa.array(np.full(len(x) * k, error), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def embeddings_whitened(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding in its four strongest uncorrelated components."""
    return whiten(read_table(spark, base, "embeddings"))
