"""Passages that documents share, by MinHash banding of paragraphs.

Paragraphs of LEAST_WORDS words or more are compared by their sets of five-word shingles:

1. MinHash signatures are cut into bands; paragraphs that agree in a band meet. The number of bands follows from the wanted
   recall at the wanted likeness.
2. For paragraphs that meet, the Jaccard likeness is computed exactly from their shingles.
3. Linked paragraphs form components. Of each component the first occurrence stays, the others are removed.

A passage may also be pasted into the middle of another paragraph, or run over several short ones. So what is left is searched for
equal runs of words as well. A run starts where the hash of two neighbouring words says so, on average at every EVERY-th word, and
ends at such a place LEAST_WORDS or more words on. Runs so depend neither on line and sentence ends nor on where a
text starts, and all runs inside a shared passage are found. Neighbouring runs with the same source are joined.

Equal paragraphs are one node from the start. Each task reports the bands of a paragraph once, so a line
that a third of all documents hold is counted per task and not per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled
from foldwise.llm.near_dedup import linked, shared_buckets
from foldwise.llm.words import mix, prefix_sums, range_hashes, shingles, slices, word_spans
from foldwise.sources.tables import read_table

LEAST_WORDS, EVERY, ROWS = 8, 6, 3
SEEN = 1_000_000


def bands_for(likeness: float, recall: float, rows: int = ROWS) -> int:
    """Bands of `rows` MinHash values needed for paragraphs of this likeness to meet with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - likeness**rows))


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, end, hash of the bytes of each line with enough words; then the hashes and paragraph number of their words."""
    starts, ends, row = word_spans(data, offsets)
    sums = prefix_sums(data)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none
    lines = np.cumsum(data == 10)
    new = np.concatenate([[True], (lines[starts[1:]] != lines[starts[:-1]]) | (row[1:] != row[:-1])])
    number = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    long = last - first + 1 >= LEAST_WORDS
    a, b = starts[first[long]], ends[last[long]]
    use = long[number]
    renumbered = (np.cumsum(long) - 1)[number[use]]
    return row[first[long]], a, b, range_hashes(sums, a, b), range_hashes(sums, starts[use], ends[use]), renumbered


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, end and hash of the bytes of each run of words."""
    starts, ends, row = word_spans(data, offsets)
    sums = prefix_sums(data)
    words = range_hashes(sums, starts, ends)
    new = np.ones(len(words), bool)
    new[1:] = (mix(words[1:] ^ mix(words[:-1])) % np.uint64(EVERY) == 0) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first, len(words))[np.searchsorted(first, first + LEAST_WORDS)]
    stop = np.minimum(stop, np.searchsorted(row, row[first], "right"))
    long = stop - first >= LEAST_WORDS
    first, stop = first[long], stop[long]
    a, b = starts[first], ends[stop - 1]
    return row[first], a, b, range_hashes(sums, a, b)


def _banded(bands: int):
    seeds = mix(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(text) -> (node, keys) for each paragraph that this task hasn't reported yet"""
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                _, _, _, node, words, number = paragraphs(data, offsets)
                if not len(node):
                    continue
                items, number = shingles(words, number)
                first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
                keys = np.zeros((len(node), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for k, seed in enumerate(seeds):
                    keys[:, k % bands] = mix(keys[:, k % bands] ^ np.minimum.reduceat(items * seed, first))
                numbers = node.tolist()
                fresh = np.array([not (x in seen or seen.add(x)) for x in numbers])
                if len(seen) > SEEN:
                    seen = set()
                ends = np.arange(0, bands * fresh.sum() + 1, bands, dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[fresh].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(node[fresh].view(np.int64)), lists], names=["node", "keys"])

    return band


def _placed(units: Callable):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, text) -> (id, node, first, size) for each paragraph or run"""
        for batch in batches:
            for begin, _, data, offsets in slices(batch.column(1)):
                row, a, b, node = units(data, offsets)[:4]
                ids = batch.column(0).take(pa.array(row + begin))
                columns = [ids, pa.array(node.view(np.int64)), pa.array((a - offsets[row]).astype(np.int32)), pa.array((b - a).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "node", "first", "size"])

    return place


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) -> (node, items), the set of shingles"""
    for batch in batches:
        for begin, end, data, offsets in slices(batch.column(1)):
            starts, ends, row = word_spans(data, offsets)
            items, row = shingles(range_hashes(prefix_sums(data), starts, ends), row)
            found = [np.unique(x).view(np.int64) for x in np.split(items, np.searchsorted(row, np.arange(1, end - begin)))]
            yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(found, pa.list_(pa.int64()))], names=["node", "items"])


def _alike_paragraphs(rows: DataFrame, kind: str, likeness: float, recall: float) -> DataFrame:
    """(id, first, size, stays) of each paragraph that is like an earlier one; `stays` is where the first of them is."""
    places = rows.mapInArrow(_placed(paragraphs), f"id {kind}, node bigint, first int, size int")
    banded = rows.select("text").mapInArrow(_banded(bands_for(likeness, recall)), "node bigint, keys array<bigint>")
    buckets = shared_buckets(banded.select("node", F.explode("keys").alias("key")))

    at = places.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "size")).alias("at"))
    met = buckets.select("node").distinct().withColumn("met", F.lit(True))
    kept = settled(at.join(met, "node", "left").where("n > 1 or met"))
    sought = kept.where("met").groupBy("at.id").agg(F.collect_list(F.struct("node", "at.first", "at.size")).alias("sought"))
    found = rows.join(sought, "id").select(F.col("text").cast("binary").alias("text"), F.explode("sought").alias("s"))
    texts = found.select("s.node", F.expr("cast(substring(text, s.first + 1, s.size) as string)").alias("text"))
    contents = settled(texts.mapInArrow(_items, "node bigint, items array<bigint>").dropDuplicates(["node"]))

    classes = kept.join(linked(buckets, contents, likeness), "node", "left").select("node", "n", "at", F.coalesce("root", "node").alias("root"))
    stays = classes.groupBy("root").agg(F.min("at").alias("stays"), F.sum("n").alias("all"))
    homes = classes.join(stays.where("all > 1"), "root").select("node", "stays")
    return _moved(places, homes)


def _moved(places: DataFrame, homes: DataFrame) -> DataFrame:
    """All places of nodes with a home, but for the home itself."""
    away = (F.col("id") != F.col("stays.id")) | (F.col("first") != F.col("stays.first"))
    return places.join(homes, "node").where(away).select("id", "first", "size", F.struct("stays.id", "stays.first").alias("stays"))


def _equal_runs(rows: DataFrame, kind: str, gone: DataFrame) -> DataFrame:
    """(id, first, size, stays) of runs of words that occur elsewhere. A run that touches a span of `gone`, which is removed
    anyway, only stays if all others do too; one that lies inside such a span is not reported again."""
    every = rows.mapInArrow(_placed(runs), f"id {kind}, node bigint, first int, size int")
    again = every.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
    spans = gone.groupBy("id").agg(F.collect_list(F.struct("first", (F.col("first") + F.col("size")).alias("end"))).alias("gone"))
    first, end = F.col("first"), F.col("first") + F.col("size")
    touched = F.exists("gone", lambda g: (g["first"] < end) & (g["end"] > first))
    inside = F.exists("gone", lambda g: (g["first"] <= first) & (g["end"] >= end))
    no = F.lit(False)
    places = every.join(again, "node").join(spans, "id", "left")
    places = settled(places.select("node", "id", "first", "size", F.coalesce(touched, no).alias("touched"), F.coalesce(inside, no).alias("inside")))
    homes = places.groupBy("node").agg(F.min(F.struct("touched", "id", "first", "size")).alias("stays"))
    return _moved(places.where("not inside"), homes)


def _joined(found: DataFrame) -> DataFrame:
    """Passages of one text that follow each other, in the text and where they stay, as one."""
    found = found.select("id", "first", (F.col("first") + F.col("size")).alias("end"), F.col("stays.id").alias("home"), (F.col("stays.first") - F.col("first")).alias("shift"))
    source = Window.partitionBy("id", "home", "shift").orderBy("first")
    reached = F.max("end").over(source.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")  # one byte of white space may part them
    numbered = found.withColumn("new", new).withColumn("part", F.sum("new").over(source))
    return numbered.groupBy("id", "home", "shift", "part").agg(F.min("first").alias("first"), F.max("end").alias("end"))


def shared_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", likeness: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row per repeated passage: id_col, first and size (its bytes in the text), keep_id and keep_first (where it stays).

    A passage is a whole paragraph that is like another one, or a longest run of words that occurs elsewhere. The occurrence in the
    smallest id, and there the earliest, stays and has no row. A passage repeated inside one document counts as well. Passages
    with different homes may overlap. Rows without an id, null and empty texts, and passages of fewer than LEAST_WORDS words take no
    part. If rows repeat an id, their equal places count as one. An empty table gives an empty result.
    """
    rows = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    alike = settled(_alike_paragraphs(rows, kind, likeness, recall))
    found = _joined(alike.union(_equal_runs(rows, kind, alike)))
    size, kept = F.col("end") - F.col("first"), F.col("first") + F.col("shift")
    return found.select(F.col("id").alias(id_col), "first", size.alias("size"), F.col("home").alias("keep_id"), kept.alias("keep_first"))


def documents_shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of documents: one whose passages are removed, and the one that keeps them, with their number and bytes."""
    found = shared_passages(read_table(spark, base, "documents"))
    return found.groupBy("doc_id", "keep_id").agg(F.count(F.lit(1)).alias("n_passages"), F.sum("size").alias("n_bytes"))
