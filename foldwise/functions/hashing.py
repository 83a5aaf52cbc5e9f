"""Layout-independent split and fold assignment by key hash.

``h(purpose, seed, key)`` is the first 8 hex digits of
``md5('<purpose>:<seed>:<key>')`` read as a number, with the key written in
decimal. It depends only on the key, so the same row lands on the same side
whatever the partitioning, row order or number of copies, unlike
``randomSplit`` whose membership depends on layout. ``purpose`` keeps split and
fold assignments independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = "split"
FOLD = "fold"


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value))


def key_hash(purpose: str, seed, key: Column) -> Column:
    """h(purpose, seed, key) as bigint; a null key raises an error.

    ``seed`` may be a Python int or a Column (for example an exploded run seed).
    """
    text = F.concat(
        F.lit(f"{purpose}:"), _as_column(seed).cast("string"), F.lit(":"), key.cast("string")
    )
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.when(key.isNull(), F.raise_error(F.lit("null key in split or fold assignment"))).otherwise(h)


def trains(seed, key: Column, train_pct: int) -> Column:
    """True when the row belongs to the training side of a train_pct/100 split."""
    return (key_hash(SPLIT, seed, key) % 100) < F.lit(train_pct)


def fold_of(seed, key: Column, k: int) -> Column:
    """Fold number 0..k-1 of the row."""
    return (key_hash(FOLD, seed, key) % k).cast("int")


def row_key(columns: Sequence[str]) -> Column:
    """One key made of several columns, or of all columns of a table that has none: ``{"a":1,"b":"x"}``.

    Rows that are equal in these columns have equal keys, so copies of a row always fall on the same side of a split and into
    the same fold. A null column is left out of the text; the key itself is never null.
    """
    return F.to_json(F.struct(*columns))
