"""A corpus pipeline: from raw documents to token ids.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps, with all
their columns; the last returns token ids. Between stages, documents are written as Parquet, so a lost
executor costs at most the stage under way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm import exact_dedup, mixing, near_dedup, piece_codec, quality
from foldwise.session import fresh_dir
from foldwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the quality classifier rejects. It learns from the labels of these documents."""
    return quality.keep_good(docs, read_table(spark, base, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """doc_id and token ids (little-endian 32-bit numbers) of each document."""
    return piece_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written to the shared work folder and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
