"""Exact deduplication by content sort.

Texts are normalised (A-Z lower-cased, null read as empty) and sorted by content. Sampled
splitters deal the sort order out in ranges, Spark's external sort puts equal texts next to
each other, and comparing each whole text with its neighbour marks the runs of copies.

The sort key starts with the text's first characters and its SHA-256, so splitters stay small
however long the texts are. A third part, a slice number taken from the row's id, lets a range
boundary fall inside a run: a text that makes up a third of the corpus is spread over SLICES
runs, which are then merged through one slim row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.lineage import settled
from foldwise.sources.tables import read_table

SLICES = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_case(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _runs(df: DataFrame, id_col: str, text_col: str, keep: str) -> tuple[DataFrame, Window]:
    """Rows in content order as (row, id, digest, slice, body), and the window of one run, best id first."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    body = fold_case(F.col(text_col))
    order = (
        df.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), body.alias("body"))
        .select(
            "row",
            "id",
            F.substring("body", 1, 16).alias("head"),
            F.sha2("body", 256).alias("digest"),
            F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("int").alias("slice"),
        )
        .repartitionByRange("head", "digest", "slice")
        .withColumn("body", fold_case(F.col("row").getField(text_col)))
    )
    run = Window.partitionBy("head", "digest", "slice", "body").orderBy(_best_first("id", keep))
    return order, run


def _best_first(column: str, keep: str) -> Column:
    return F.col(column).asc_nulls_last() if keep == "smallest" else F.col(column).desc_nulls_last()


def mark_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: id_col, keep_id, group_size, kept, text_sha256 (of the normalised text).

    Of equal texts, the row with the smallest (or largest) id is kept; a row without an id only if no copy has one.
    Of repeated rows with one id and equal texts, exactly one is kept. Null texts count as empty, and empty texts as
    equal. An empty table gives an empty result. Other columns play no part.
    """
    order, run = _runs(df.select(id_col, text_col), id_col, text_col, keep)
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = settled(
        order.select(
            "id",
            "digest",
            "slice",
            F.row_number().over(run).alias("nth"),
            F.first("id").over(whole).alias("slice_keep"),
            F.count(F.lit(1)).over(whole).alias("slice_size"),
        )
    )
    group = Window.partitionBy("digest")
    best = F.min if keep == "smallest" else F.max
    groups = rows.where("nth = 1").select(
        "digest",
        "slice",
        best("slice_keep").over(group).alias("keep_id"),
        F.sum("slice_size").over(group).alias("group_size"),
    )
    return rows.join(groups, ["digest", "slice"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("nth") == 1) & F.col("slice_keep").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows that mark_copies keeps, with all their columns."""
    order, run = _runs(df, id_col, text_col, keep)
    first = order.withColumn("nth", F.row_number().over(run)).where("nth = 1").drop("nth")
    between = Window.partitionBy("digest", "body").orderBy(_best_first("id", keep))
    return first.withColumn("nth", F.row_number().over(between)).where("nth = 1").select("row.*")


def documents_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for its text: the one with the largest id."""
    return mark_copies(read_table(spark, base, "documents"), keep="largest")
