"""Reading raw tables with their declared schemas.

Tables are parquet folders or files named ``<name>.parquet`` under a base
folder. Reading with a declared schema skips footer-based inference across
files and fails fast when a file disagrees with the declared schema of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
