"""Near-duplicate documents by BagMinHash.

A document is a bag of five-word shingles, and likeness is weighted Jaccard: shared shingles over
all shingles, counted with repeats. BagMinHash draws, for every shingle, a Poisson process of points
over its weight. The weight axis is cut into doubling intervals, so a shingle that occurs a thousand times costs
about ten processes and not a thousand; a point counts if it lies below the shingle's weight. Each of
the signature's registers keeps its earliest point. Two documents agree in a register with a
probability equal to their likeness.

Search and proof:

1. Documents with the same bag are collapsed to one fingerprint, so exact copies never meet as pairs.
2. BANDS bands of ROWS registers deal fingerprints into buckets. At a likeness of 0.8, fewer than 1 in
   1000 pairs share no bucket; at 0.85, 1 in 100,000.
3. In each bucket every member is compared with the bucket's smallest member, and likeness is computed
   exactly from the two bags. The links found give components.
4. Where members of one bucket are still in different components, these components are compared with each other block by
   block, so no link between members of a bucket is lost. Members of one large component are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.components import components
from foldwise.llm.lineage import settled
from foldwise.llm.words import mix, shingles, slices, span_hashes, word_spans
from foldwise.sources.tables import read_table

BANDS, ROWS = 25, 6
POINTS = 60_000
BLOCK, SHARD_ITEMS, COLUMNS = 128, 1_000_000, 4096


def bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row (ascending), shingle hash, count."""
    starts, ends, row = word_spans(data, offsets)
    item, row = shingles(span_hashes(data, starts, ends), row)
    order = np.lexsort((item, row))
    item, row = item[order], row[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], item[at], np.diff(np.append(at, len(item)))


def signatures(row: np.ndarray, item: np.ndarray, count: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """BagMinHash signature of each row (rows x registers); rows without items keep infinity."""
    found = np.full(rows * registers, np.inf)
    parts = [(row, item, count, np.zeros(len(row)), np.ones(len(row)))]
    low = 1
    while (more := count > low).any():  # the next interval of weights, [low, 2 low)
        row, item, count = row[more], item[more], count[more]
        parts.append((row, item, count, np.full(len(row), float(low)), np.full(len(row), float(low))))
        low *= 2
    row, item, count, start, width = (np.concatenate(x) for x in zip(*parts))
    seed = mix(item ^ (start.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)))
    time, drawn = np.zeros(len(row)), 0
    while len(row):
        ahead = max(1, min(64, POINTS // len(row)))
        steps = np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
        bits = mix(seed[:, None] + steps)
        gaps = -np.log((np.right_shift(bits, np.uint64(11)) + 0.5) * 2.0**-53) / (registers * width[:, None])
        # added one by one from the carried time: the sum must not depend on `ahead`, since its bits are hashed
        times = np.cumsum(np.column_stack([time, gaps]), 1)[:, 1:]
        bits = mix(bits)
        register = (bits >> np.uint64(32)) % np.uint64(registers)
        level = start[:, None] + (bits & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32 * width[:, None]
        latest = found.reshape(rows, registers).max(1)
        use = (level < count[:, None]) & (times < latest[row][:, None])
        np.minimum.at(found, (row[:, None] * registers + register.astype(np.int64))[use], times[use])
        time, drawn = times[:, -1], drawn + ahead
        going = time < found.reshape(rows, registers).max(1)[row]
        row, count, start, width, seed, time = (x[going] for x in (row, count, start, width, seed, time))
    return found.reshape(rows, registers)


def _fingerprints(row: np.ndarray, item: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """16 bytes for each row's bag; equal bags have equal bytes."""
    both = np.zeros((rows, 2), np.uint64)
    for k in range(2):
        np.add.at(both[:, k], row, mix(mix(item + np.uint64(k)) ^ count.astype(np.uint64)))
    return both


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> (id, bag, bands); a text without words has no bands."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            n = end - first
            row, item, count = bags(data, offsets)
            found = signatures(row, item, count, n, BANDS * ROWS).view(np.uint64).reshape(n, BANDS, ROWS)
            keys = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys ^ found[:, :, k])
            has = np.bincount(row, minlength=n) > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], _binary(_fingerprints(row, item, count, n)), _lists(keys[has].ravel(), has * BANDS)],
                names=["id", "bag", "bands"],
            )


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) -> (node, items): the bag as a set, in which the n-th occurrence of a shingle is an item of its own."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(0)):
            row, item, count = bags(data, offsets)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            items = mix(np.repeat(item, count) + nth.astype(np.uint64) * np.uint64(0x8EBC6AF09C88C6E3))
            sizes = np.bincount(np.repeat(row, count), minlength=end - first)
            yield pa.RecordBatch.from_arrays(
                [_binary(_fingerprints(row, item, count, end - first)), _lists(items, sizes)], names=["node", "items"]
            )


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Rows (node, key) of keys with more than one node, and the smallest node of each as `hub`."""
    bucket = Window.partitionBy("key")
    low, high = F.min("node").over(bucket), F.max("node").over(bucket)
    return settled(keys.select("node", "key", low.alias("hub"), high.alias("last")).where("hub != last").drop("last"))


def linked(buckets: DataFrame, contents: DataFrame, likeness: float) -> DataFrame:
    """Components (node, root) of the nodes that share a bucket and are alike.

    buckets: (node, key, hub). contents: (node, items), the sets that likeness compares: shared items over all items.
    """

    def proven(pairs: DataFrame) -> DataFrame:
        left, right = contents.toDF("a", "x"), contents.toDF("b", "y")
        shared = F.size(F.array_intersect("x", "y"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("n"), (F.size("x") + F.size("y")).alias("m"))
        return both.where(F.col("n") >= likeness * (F.col("m") - F.col("n"))).select("a", "b")

    first = settled(proven(buckets.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()))
    placed = buckets.join(components(first), "node", "left").select("key", "node", "hub", F.coalesce("root", "node").alias("part"))
    bucket = Window.partitionBy("key")
    apart = settled(
        placed.select("*", F.min("part").over(bucket).alias("low"), F.max("part").over(bucket).alias("high"))
        .where("low != high")
        .select("node", "hub", "part")
        .distinct()
    )
    return components(first.union(_links_between_parts(apart, contents, likeness)))


def _links_between_parts(apart: DataFrame, contents: DataFrame, likeness: float) -> DataFrame:
    """Links (a, b) that join different parts of a family, the nodes whose buckets have the same hub.

    apart: (node, hub, part). A family is cut into blocks of about BLOCK nodes, and two blocks are compared as a whole, so
    that a family of any size is spread over many tasks and only links leave them. A part that fills a block has blocks of its
    own, which meet only the blocks of others; smaller parts share blocks.
    """
    sizes = apart.groupBy("hub", "part").agg(F.count(F.lit(1)).alias("n")).withColumn("alone", F.when(F.col("n") >= BLOCK, F.col("part")))
    family = Window.partitionBy("hub")
    blocks = sizes.groupBy("hub", "alone").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    blocks = blocks.select(
        F.col("hub").alias("of"),
        F.col("alone").alias("whose"),
        "blocks",
        F.sum("blocks").over(family.orderBy("alone")).cast("int").alias("end"),
        F.sum("blocks").over(family).cast("int").alias("all"),
    )
    dealt = sizes.join(blocks, (F.col("hub") == F.col("of")) & F.col("alone").eqNullSafe(F.col("whose"))).select(
        "hub", "part", "alone", "blocks", (F.col("end") - F.col("blocks")).alias("first"), "end", "all"
    )
    numbers = lambda start, end: F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))
    none, all_ = F.lit(0), F.col("all")
    met = F.when(F.col("alone").isNull(), numbers(none, all_)).otherwise(F.concat(numbers(none, F.col("first")), numbers(F.col("end"), all_)))
    own = (F.col("first") + F.pmod(F.xxhash64("node"), "blocks")).cast("int")
    rows = apart.join(dealt.withColumn("met", met), ["hub", "part"]).join(contents, "node").withColumn("own", own)
    volume = rows.agg(F.sum(F.size("items").cast("long") * F.size("met"))).first()[0] or 0
    dealt = rows.withColumn("other", F.explode("met")).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("hub", "low", "high"), F.lit(1 + volume // SHARD_ITEMS)))

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = [_alike(pair, likeness) for _, pair in shard.groupby(["hub", "low", "high"], sort=False)]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []})

    kind = apart.schema["node"].dataType.simpleString()
    columns = dealt.select("shard", "hub", "low", "high", "own", "node", "part", "items")
    return columns.groupBy("shard").applyInPandas(compare, f"a {kind}, b {kind}")


def _alike(pair: pd.DataFrame, likeness: float) -> pd.DataFrame:
    """One link for any two parts that have alike nodes in these two blocks (or this one)."""
    own, part, node = (pair[c].to_numpy() for c in ("own", "part", "node"))
    sizes = pair["items"].map(len).to_numpy()
    left, right = (np.flatnonzero(own == b) for b in (pair["low"].iloc[0], pair["high"].iloc[0]))
    item, count = np.unique(np.concatenate(pair["items"].to_numpy()), return_inverse=True, return_counts=True)[1:]
    use = count[item] > 1
    member, item = np.repeat(np.arange(len(pair)), sizes)[use], (np.cumsum(count > 1) - 1)[item[use]]
    order = np.argsort(item, kind="stable")
    member, item = member[order], item[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, COLUMNS):
        a, b = np.searchsorted(item, [first, first + COLUMNS])
        holds = np.zeros((len(pair), COLUMNS), np.float32)
        holds[member[a:b], item[a:b] - first] = 1
        shared += holds[left] @ holds[right].T
    names = np.unique(part, return_inverse=True)[1]
    alike = shared >= likeness * (sizes[left][:, None] + sizes[right] - shared)
    a, b = np.nonzero(alike & (names[left][:, None] != names[right]))
    a, b = left[a], right[b]
    one = np.unique(names[a] * len(pair) + names[b], return_index=True)[1]
    return pd.DataFrame({"a": node[a[one]], "b": node[b[one]]})


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", likeness: float = 0.8) -> DataFrame:
    """One row per input row: id_col, class_id (smallest id of its class), class_size, kept.

    A class holds the documents joined by links of at least `likeness`, directly or through others. `kept` marks one
    document of each class. Repeated rows belong to one class, and each row with the class's id counts as kept. A text
    without words (null, empty or only white space) is like nothing: it is a class of its own and kept. Rows without
    an id take part, and class_id is null only if no row of the class has one. An empty table gives an empty result.
    """
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType
    signed = T.StructType(
        [T.StructField("id", kind), T.StructField("bag", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    )
    documents = settled(source.mapInArrow(_sign, signed))
    worded = documents.where(F.size("bands") > 0)

    keys = worded.groupBy("bag").agg(F.min("bands").alias("bands")).select(F.col("bag").alias("node"), F.explode("bands").alias("key"))
    buckets = shared_buckets(keys)
    met = documents.join(buckets.select(F.col("node").alias("bag")).distinct(), "bag", "left_semi").select("id").distinct()
    texts = source.join(met, source["id"].eqNullSafe(met["id"]), "left_semi").select("text")
    contents = settled(texts.mapInArrow(_unfold, "node binary, items array<bigint>").dropDuplicates(["node"]))

    joined = linked(buckets, contents, likeness)
    classes = documents.join(joined.withColumnRenamed("node", "bag"), "bag", "left").select(
        "id", F.size("bands").alias("worded"), F.coalesce("root", "bag").alias("root")
    )
    best = classes.where("worded > 0").groupBy("root").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    return classes.join(best, "root", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("worded") > 0, F.col("least")).otherwise(F.col("id")).alias("class_id"),
        F.when(F.col("worded") > 0, F.col("n")).otherwise(F.lit(1)).alias("class_size"),
        ((F.col("worded") == 0) | F.col("id").eqNullSafe(F.col("least"))).alias("kept"),
    )


def documents_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its near-duplicate class."""
    return near_duplicates(read_table(spark, base, "documents"))


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", likeness: float = 0.8) -> DataFrame:
    """The rows of df that near_duplicates keeps, with all their columns; rows without an id stay."""
    text = F.xxhash64(text_col)  # tells apart texts that share an id
    row = F.struct(F.col(id_col).isNull().alias("lost"), F.col(id_col).alias("id"), text.alias("text"))
    marked = near_duplicates(df.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", likeness)
    dropped = marked.where("row.id != class_id.id").select(F.col("row.id").alias("dropped"), F.col("row.text").alias("dropped_text")).distinct()
    return df.join(dropped, (F.col(id_col) == F.col("dropped")) & (text == F.col("dropped_text")), "left_anti")
