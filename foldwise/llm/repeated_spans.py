"""Removal of long byte strings that occur more than once in a corpus, exactly, with suffix arrays.

Every window of `length` bytes has an anchor: the GRAM-byte string in it with the smallest hash. Equal windows have equal
anchors, so they meet without comparing all text with all text:

1. A run of windows with one anchor is a segment. Segments are described by three numbers each: anchor, hash of their
   bytes, place. Texts that are copies of each other are collapsed to one first.
2. Segments whose anchor occurs once can't hold a repeat, and are dropped. A segment that occurs twice as a whole
   repeats in all its windows.
3. What is left are the edges of repeats: different segments with one anchor. Their bytes are dealt out by anchor into
   shards of bounded size. A suffix array (induced sorting) puts equal windows next to each other, and the
   permuted common prefixes tell which share `length` bytes.
4. The windows found are mapped back to all texts that hold the segment, and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled
from foldwise.llm.suffix_array import common_prefixes, suffix_array
from foldwise.llm.words import BYTE_CODES, prefix_sums, range_hashes, slices
from foldwise.sources.tables import read_table

GRAM = 64
SHARD_BYTES = 1_500_000
GAP = 0xFF  # never occurs in UTF-8


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of `width` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, anchor, hash of the bytes, first and last window start in the row, and
    whether the anchor occurs more than once in the run."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return (none,) * 6
    sums = prefix_sums(data, BYTE_CODES)
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    top, place = grams & ~low, at.astype(np.uint64)
    width = length - GRAM + 1
    left = (lowest(top | place, width) & low).astype(np.int64)
    right = (low - (lowest(top | (low - place), width) & low)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(left)]
    inside = np.arange(len(left)) + length <= offsets[1:][row]
    start = np.flatnonzero(inside)
    if not len(start):
        return (none,) * 6
    anchor, row = grams[left[start]], row[start]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    a, b, row = start[first], start[last], row[first]
    return row, anchor[first], range_hashes(sums, a, b + length), a - offsets[row], b - offsets[row], left[a] != right[b]


def _describe(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(key, text) -> (key, parts): three numbers for each segment."""
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                row, anchor, body, a, b, again = segments(data, offsets, length)
                packed = (a << 32) | ((b - a) << 1) | again
                flat = np.stack([anchor.view(np.int64), body.view(np.int64), packed], 1).ravel()
                ends = 3 * np.searchsorted(row, np.arange(end - first + 1))
                parts = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], parts], names=["key", "parts"])

    return describe


def repeated_windows(bodies: list[bytes], length: int) -> list[list[int]]:
    """For each string, the runs (first, last, first, last, ...) of starts of `length` bytes that also start elsewhere in the strings."""
    data = np.frombuffer(b"".join(x + bytes([GAP]) for x in bodies), np.uint8)
    order = suffix_array(data)
    shared, before = common_prefixes(data, order)
    sizes = np.array([len(x) + 1 for x in bodies])
    starts = np.cumsum(sizes) - sizes
    whole = np.arange(len(data)) + length < np.repeat(starts + sizes, sizes)  # the window ends before the gap
    found = (shared >= length) & whole & (before >= 0)
    found[before[found]] = True
    out = []
    for start, size in zip(starts, sizes):
        hit = np.flatnonzero(np.diff(np.concatenate([[0], found[start : start + size].astype(np.int8), [0]])))
        out.append((hit - np.tile([0, 1], len(hit) // 2)).tolist())
    return out


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, text, runs) -> (id, n_bytes, spans, kept)"""
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sizes, spans, kept = [], [], []
                for text, runs in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                    text, merged = text or b"", []
                    for first, last in sorted(zip(runs[::2], runs[1::2])) if runs else ():
                        if merged and first <= merged[-1]:
                            merged[-1] = max(merged[-1], last + length)
                        else:
                            merged += [first, last + length]
                    edges = [0, *merged, len(text)]
                    sizes.append(len(text))
                    spans.append(merged)
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if merged else text)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "spans", "kept"])

    return cut


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per input row: id_col, n_bytes, spans (start, end, start, end, ... of the removed runs), kept (bytes that stay).

    Removes every byte covered by a string of `length` bytes that also starts anywhere else in the table, in the same text or another.
    Nothing stays of the first occurrence either. Null texts count as empty. Texts shorter than `length`, and an empty table, stay as
    they are. Repeated rows are repeats of each other. A cut may fall inside a character.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("key"), text.alias("text"))
    long = rows.where(F.octet_length("text") >= length).select("key", "text")
    described = long.mapInArrow(_describe(length), "key binary, parts array<bigint>")
    texts = described.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.first("parts").alias("parts"))
    number = lambda k: F.element_at("parts", 3 * F.col("i") + k)
    parts = texts.select("key", "copies", "parts", F.explode(F.sequence(F.lit(0), (F.size("parts") / 3 - 1).cast("int"))).alias("i")).select(
        "key", "copies", number(1).alias("anchor"), number(2).alias("body"), number(3).alias("place")
    )
    same_anchor, same_body = Window.partitionBy("anchor"), Window.partitionBy("anchor", "body")
    again = F.col("place").bitwiseAND(F.lit(1)) == 1
    shared = settled(
        parts.withColumn("near", F.sum("copies").over(same_anchor))
        .where((F.col("near") > 1) | again)
        .withColumn("n", F.sum("copies").over(same_body))
        .withColumn("kinds", F.min("body").over(same_anchor) != F.max("body").over(same_anchor))
        .select(
            "key",
            "anchor",
            "body",
            F.shiftright("place", 32).alias("first"),
            F.shiftright(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)), 1).alias("more"),
            (F.col("n") > 1).alias("whole"),
            (F.col("kinds") | again).alias("mixed"),
        )
    )
    # one text that holds each segment whose bytes have to be looked at
    kinds = shared.where("mixed").groupBy("anchor", "body").agg(F.min(F.struct("key", "first", "more")).alias("at"))
    kinds = settled(kinds.select("anchor", "body", "at.*"))
    shards = 1 + int((kinds.agg(F.sum(F.col("more") + length)).first()[0] or 0) // SHARD_BYTES)
    sought = kinds.groupBy("key").agg(F.collect_list(F.struct("anchor", "body", "first", "more")).alias("sought"))
    bodies = (
        long.join(sought, "key")
        .select(F.col("text").cast("binary").alias("text"), F.explode("sought").alias("s"))
        .select(
            F.pmod("s.anchor", F.lit(shards)).alias("shard"),
            "s.anchor",
            "s.body",
            F.expr(f"substring(text, cast(s.first + 1 as int), cast(s.more + {length} as int))").alias("bytes"),
        )
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["anchor", "body"])
        return group[["anchor", "body"]].assign(runs=repeated_windows(group["bytes"].tolist(), length))

    edges = bodies.groupBy("shard").applyInPandas(search, "anchor bigint, body bigint, runs array<bigint>").where(F.size("runs") > 0)
    whole = shared.where("whole").select("key", F.array("first", F.col("first") + F.col("more")).alias("runs"))
    partly = shared.where("mixed and not whole").join(edges, ["anchor", "body"]).select("key", F.transform("runs", lambda x: x + F.col("first")).alias("runs"))
    runs = whole.union(partly).groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    found = rows.join(runs, "key", "left").select("id", "text", "runs")
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(_cut(length), f"id {kind}, n_bytes bigint, spans array<bigint>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that the corpus repeats."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
