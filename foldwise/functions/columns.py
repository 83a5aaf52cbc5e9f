"""Small column expressions shared by validation and preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Sequence[Column]) -> Column:
    """OR of the conditions, null-safe (a null condition counts as false)."""
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def is_nan_or_inf(c: Column) -> Column:
    return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def squash_text(c: Column) -> Column:
    """Lower case with surrounding white space removed, for spelling-insensitive matching."""
    return F.lower(F.trim(F.regexp_replace(c, r"^\s+|\s+$", "")))


def first_reason(rules: Sequence[tuple[str, Column]], valid: str = "valid") -> Column:
    """Name of the first rule whose condition holds, else ``valid``."""
    out = None
    for reason, condition in rules:
        cond = F.coalesce(condition, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return F.lit(valid) if out is None else out.otherwise(F.lit(valid))


def utc_floor(ts: Column, unit: str, session_tz: str) -> Column:
    """``ts`` truncated to a UTC calendar ``unit`` ('day', 'month'), as an instant.

    Spark renders and truncates timestamps in the session time zone; shifting
    to UTC wall-clock time first makes the result independent of that setting.
    """
    return F.from_utc_timestamp(F.date_trunc(unit, F.to_utc_timestamp(ts, session_tz)), session_tz)


def utc_month(ts: Column, session_tz: str) -> Column:
    """'yyyy-MM' of the UTC calendar month of ``ts``."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy-MM")
