"""Row validation with reasons, quarantine and de-duplication by key.

A data set declares ordered rules ``(reason, condition)``; a row gets the first
reason whose condition holds, or ``valid``. Valid rows are canonicalised and
reduced to one row per key (repeated deliveries of a record are exact copies,
so any copy may stand for the record). Invalid rows go to the quarantine with
their reason, so every input key ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import first_reason

VALID = "valid"


@dataclass(frozen=True)
class Rules:
    """Validation rules of one raw table.

    ``build_checks`` returns the ordered ``(reason, condition)`` pairs and
    ``build_canonical`` the column rewrites of valid rows; both are called
    when a plan is built, so rules can be declared before a session exists.
    ``pack`` may hold the columns of valid rows in fewer ones, from which
    ``unpack`` adds them again: wide tables are shuffled and cached that way.
    """

    key: str
    build_checks: Callable[[], Sequence[tuple[str, Column]]]
    build_canonical: Callable[[], Mapping[str, Column]] = field(default=lambda: {})
    pack: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)
    unpack: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)

    @property
    def checks(self) -> Sequence[tuple[str, Column]]:
        return self.build_checks()

    @property
    def canonical(self) -> Mapping[str, Column]:
        return self.build_canonical()


def with_reason(df: DataFrame, rules: Rules, column: str = "reason") -> DataFrame:
    """Adds the first failing rule's name (or ``valid``) to every row."""
    return df.withColumn(column, first_reason(rules.checks, VALID))


def is_valid(rules: Rules) -> Column:
    """True when no rule fails: the conjunction of the negated (null-safe) conditions."""
    ok = None
    for _, condition in rules.checks:
        c = ~F.coalesce(condition, F.lit(False))
        ok = c if ok is None else ok & c
    return F.lit(True) if ok is None else ok


def valid_rows(df: DataFrame, rules: Rules, packed: bool = False) -> DataFrame:
    """One canonical row per valid key; ``packed`` leaves its columns packed.

    The filter runs before the de-duplication so the shuffle only carries valid
    rows; Spark aggregates the duplicates map-side before exchanging them.
    """
    ok = df.where(is_valid(rules))
    for name, expr in rules.canonical.items():
        ok = ok.withColumn(name, expr)
    once = rules.pack(ok).dropDuplicates([rules.key])
    return once if packed else rules.unpack(once).select(*df.columns)


def quarantine_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Every invalid input row, repeats included, with its reason."""
    return with_reason(df, rules).where(F.col("reason") != F.lit(VALID))


def reason_counts(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Rows and distinct keys per reason (and optional grouping columns), valid included."""
    return (
        with_reason(df, rules)
        .groupBy("reason", *by)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(rules.key).alias("n_ids"))
    )


def write_clean_and_quarantine(df: DataFrame, rules: Rules, out_dir: str) -> tuple[str, str]:
    """Writes ``clean`` and ``quarantine`` parquet folders under ``out_dir``."""
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    valid_rows(df, rules).write.mode("errorifexists").parquet(clean_path)
    quarantine_rows(df, rules).write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path
