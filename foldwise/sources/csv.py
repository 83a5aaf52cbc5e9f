"""Comma-separated text input with a header line and a declared schema.

Reading with a declared schema skips the inference pass over the whole input
and makes the column types binding: a malformed value fails the job
instead of silently becoming null or changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, header: bool = True, sep: str = ",") -> DataFrame:
    """Reads CSV files; types are inferred only when no schema is given."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
