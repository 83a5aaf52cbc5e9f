"""Cutting a plan's lineage in the application's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.session import checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the shared folder, so that a lost executor costs no recomputation.

    Used only for slim tables (ids, hashes, small vectors), never for texts.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
