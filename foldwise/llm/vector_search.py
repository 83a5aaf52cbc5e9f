"""Exact search for the highest inner products, with one KD-tree per shard.

Vectors are dealt into shards of bounded size. A task reads a shard's vectors first and builds its tree:
median splits along the widest side give leaves with tight bounding boxes. Then the queries stream past it. The
highest inner product that a box allows is a bound on all its vectors, so each query visits leaves best bound first
and stops at the first whose bound is below its k-th score so far. A first pass takes each query to one shard; its k-th
scores are carried into the second pass over the other shards, which then skips most leaves. Each pass moves
every vector once, however many queries there are.

Components are scaled and rounded down to whole numbers, so scores are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled
from foldwise.sources.tables import read_table

SHARD_ROWS, LEAF_ROWS = 8192, 128
INTEGERS = np.vectorize(int, otypes=[object])
EXACT = 2.0**42  # products below this fit a 64-bit key together with a position in the shard
LEAST = -(2**63)


def whole_numbers(vectors: list, scale: float) -> np.ndarray:
    """floor(scale * x) of each vector as rows of one matrix; shorter vectors are filled with zeros.

    Values are floats where every inner product is exact in them, else Python integers.
    """
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    out = np.floor(out * scale)
    return out if out.size == 0 or np.abs(out).max() < (EXACT / out.shape[1]) ** 0.5 else INTEGERS(out)


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: halves along the widest side until at most LEAF_ROWS rows are left."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(np.sort(rows))
            continue
        part = points[rows]
        side = int(np.argmax(part.max(0) - part.min(0)))
        order = rows[np.argsort(part[:, side], kind="stable")]
        todo += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return done


class Tree:
    """The leaves of one shard's vectors. `ids` ascends, so that the earlier row wins a tie."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points, self.leaves = ids, points, leaves(points)
        self.low, self.high = (np.stack([f(points[rows], axis=0) for rows in self.leaves]) for f in (np.min, np.max))

    def search(self, queries: np.ndarray, asking: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each query's k best rows with at least its `floor` score.

        Rows with the query's own id (`asking`) are passed over.
        """
        width = min(self.points.shape[1], queries.shape[1])  # what a shorter vector lacks counts as zero
        points, low, high, queries = (x[:, :width] for x in (self.points, self.low, self.high, queries))
        if object in (points.dtype, queries.dtype):
            points, low, high, queries = (INTEGERS(x) for x in (points, low, high, queries))
        places = 1 << max(1, int(len(points)).bit_length())
        kind = points.dtype.type if points.dtype == object else np.int64
        least = LEAST * places if points.dtype == object else LEAST
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        visits = np.argsort(-bounds, axis=1, kind="stable")
        best = np.full((len(queries), k), least, kind)
        going = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = visits[going, turn]
            worst = np.maximum(best[going].min(1) // places, floor[going])
            more = bounds[going, leaf] >= worst
            going, leaf = going[more], leaf[more]
            for number in np.unique(leaf):
                who, rows = going[leaf == number], self.leaves[number]
                keys = (queries[who] @ points[rows].T).astype(kind) * places + (places - 1 - rows)
                keys[asking[who][:, None] == self.ids[rows]] = least
                best[who] = np.sort(np.concatenate([best[who], keys], 1), 1)[:, -k:]
        number, place = np.nonzero(best > least)
        keys = best[number, place]
        use = keys // places >= floor[number]
        return number[use], self.ids[(places - 1 - keys % places)[use].astype(np.int64)], (keys // places)[use]


def top_products(df: DataFrame, asks: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: float = 256.0) -> DataFrame:
    """query_id, rank (from 1), id_col and score: the k highest inner products of each row for which `asks` holds.

    All rows with another id are candidates; ties go to the smaller id. Fewer candidates than k give fewer rows. Rows
    without an id, and vectors that are null, empty or hold a null, NaN or infinite component, take no part. If rows repeat a
    query's id, its smallest vector asks; as candidates, repeated rows stand for themselves. Scores beyond a long are cut to it.
    """
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("v") > 0)
    every = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), asks.alias("asks"))
    every = settled(every.where(F.col("id").isNotNull() & sound))
    queries = every.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    shards = 1 + every.count() // SHARD_ROWS
    kind = every.schema["id"].dataType.simpleString()

    turn = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")  # even shards, also where an id repeats
    points = every.select(turn.alias("shard"), F.lit(False).alias("asks"), "id", "v", F.lit(LEAST).alias("least"))
    asking = queries.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("first"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One shard: its vectors come before its queries."""
        held, tree = [], None
        for batch in batches:
            asks = batch["asks"].to_numpy(bool)
            if not asks.all():
                held.append(batch[~asks])
            asked = batch[asks]
            if not len(asked) or not held:
                continue
            if tree is None:
                rows = pd.concat(held)
                tree = Tree(rows["id"].to_numpy(), whole_numbers([*rows["v"]], scale))
            who = asked["id"].to_numpy()
            row, ids, score = tree.search(whole_numbers([*asked["v"]], scale), who, asked["least"].to_numpy(), k)
            yield pd.DataFrame({"query_id": who[row], "id": ids, "score": [min(max(int(s), LEAST), -LEAST - 1) for s in score]})

    def visit(asking: DataFrame) -> DataFrame:
        """Searches `shard` for each row of asking (shard, id, v, least)."""
        both = points.union(asking.select("shard", F.lit(True), "id", "v", "least"))
        ordered = both.repartitionById(shards, F.col("shard")).sortWithinPartitions("asks", "id")
        return ordered.mapInPandas(find, f"query_id {kind}, id {kind}, score long")

    near = settled(visit(asking.select(F.col("first").alias("shard"), "id", "v", F.lit(LEAST).alias("least"))))
    reached = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
    carried = asking.join(reached, F.col("id") == F.col("query_id"), "left").select("id", "v", "first", F.coalesce("least", F.lit(LEAST)).alias("least"))
    others = carried.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != first")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = near.union(visit(others)).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embeddings_top_products(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    return top_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
