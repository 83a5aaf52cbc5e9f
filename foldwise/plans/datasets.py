"""The four labelled data sets: schemas, validation rules and task roles.

* flowers      measurements of three varieties (balanced multiclass)
* biopsies     tumour cell scores, benign or malignant (imbalanced binary)
* matches      game picks and outcome (wide, 116 raw features)
* gait_angles  joint angles over the gait cycle (regression)

Each data set is described once here; the jobs in the other plan modules read
raw rows through :func:`raw`, keep :func:`valid` rows and train on
:func:`prepared` rows (key, encoded label, numeric features).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.columns import any_of, is_nan_or_inf, squash_text
from foldwise.operators.naive_bayes import NONZERO
from foldwise.operators.prepare import (
    Task,
    collect_dictionary,
    encode_with_classes,
    label_dictionary,
    rename_positional,
)
from foldwise.operators.validate import Rules, valid_rows
from foldwise.session import cached, fresh_dir
from foldwise.sources.tables import read_table

N_HEROES = 113
HERO_COLUMNS = [f"hero{j}" for j in range(1, N_HEROES + 1)]
PICKS_PER_WORD = 32
PACKED_PICKS = ("_picks0", "_picks1", "_picks2", "_picks3")
MATCH_CODES = "array({})".format(
    ", ".join(f"struct({j} AS j, CAST({c} AS DOUBLE) AS x)" for j, c in enumerate(("cluster_id", "game_mode", "game_type")))
)

# The three flower varieties, as spelled in clean rows.
VARIETIES = ("Setosa", "Versicolor", "Virginica")
FLOWER_MEASUREMENTS = ("sepallength", "sepalwidth", "petallength", "petalwidth")
BIOPSY_SCORES = (
    "clump_thickness",
    "cell_size_uniformity",
    "cell_shape_uniformity",
    "marginal_adhesion",
    "single_epi_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
)
GAIT_FEATURES = ("subject", "condition", "replication", "leg", "joint", "time")
MATCH_LEADING = ("match_id", "played_at", "win", "cluster_id", "game_mode", "game_type")


def _match_feature_names() -> tuple[str, ...]:
    names = ["cluster_id", "game_mode", "game_type"]
    for j in range(1, N_HEROES + 1):
        names += [f"hero{j}_first", f"hero{j}_second"]
    return tuple(names)


def _match_feature_sql() -> tuple[str, ...]:
    exprs = ["cluster_id", "game_mode", "game_type"]
    for h in HERO_COLUMNS:
        exprs += [f"CAST({h} = 1 AS INT)", f"CAST({h} = -1 AS INT)"]
    return tuple(exprs)


def _match_nonzero_sql() -> str:
    """A match as its non-zero features: three codes and ten picks instead of 229 columns."""
    picks = f"transform(array({', '.join(HERO_COLUMNS)}), (h, i) -> CASE WHEN h != 0 THEN struct(3 + 2 * i + CAST(h < 0 AS INT) AS j, 1D AS x) END)"
    return f"concat({MATCH_CODES}, filter({picks}, p -> p IS NOT NULL))"


def pack_picks(df: DataFrame) -> DataFrame:
    """Valid matches with their 113 picks in four numbers, two bits each (-1, 0, 1 or null).

    Every column of a row takes eight bytes in a shuffle, so packed rows are a tenth as large.
    """
    if PACKED_PICKS[0] in df.columns:
        return df
    codes = [f"shiftleft(CAST(coalesce({h} + 1, 3) AS BIGINT), {2 * (i % PICKS_PER_WORD)})" for i, h in enumerate(HERO_COLUMNS)]
    words = [F.expr(" | ".join(codes[PICKS_PER_WORD * i : PICKS_PER_WORD * (i + 1)])).alias(w) for i, w in enumerate(PACKED_PICKS)]
    return df.select(*[c for c in df.columns if c not in HERO_COLUMNS], *words)


def unpack_picks(df: DataFrame) -> DataFrame:
    """Adds the picks that :func:`pack_picks` has packed."""
    bits = [f"shiftrightunsigned({PACKED_PICKS[i // PICKS_PER_WORD]}, {2 * (i % PICKS_PER_WORD)}) & 3" for i in range(N_HEROES)]
    return df.select("*", *[F.expr(f"get(array(-1Y, 0Y, 1Y), CAST({b} AS INT)) AS {h}") for b, h in zip(bits, HERO_COLUMNS)])


def picked_features(*words: pa.Array) -> pa.Array:
    """Positions of the non-zero pick features of packed matches."""
    packed = np.stack([w.to_numpy(zero_copy_only=False).astype("<i8") for w in words], axis=1)
    picks = (packed.view(np.uint8)[:, :, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).reshape(len(packed), -1)[:, :N_HEROES]
    row, hero = np.nonzero(picks & 1 == 0)
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(packed)))])
    return pa.ListArray.from_arrays(ends.astype(np.int32), (3 + 2 * hero + (picks[row, hero] == 0)).astype(np.int32))


def packed_nonzero() -> Column:
    """The non-zero features of packed matches, as in ``nonzero_sql``."""
    positions = F.arrow_udf(picked_features, "array<int>")(*PACKED_PICKS)
    return F.concat(F.expr(MATCH_CODES), F.transform(positions, lambda j: F.struct(j.alias("j"), F.lit(1.0).alias("x"))))


MATCH_FEATURES = _match_feature_names()


@dataclass(frozen=True)
class Dataset:
    """A raw labelled table and how to clean and use it."""

    table: str
    schema: str
    rules: Rules
    task: Task
    label_column: str  # the class value, for dictionaries
    raw_features: tuple[str, ...]  # raw columns the features are computed from

    @property
    def key(self) -> str:
        return self.task.key

    @property
    def label_value(self) -> Column:
        return F.col(self.label_column)


FLOWERS = Dataset(
    table="flowers",
    schema="flower_id bigint, sepallength double, sepalwidth double, petallength double, "
    "petalwidth double, variety string",
    rules=Rules(
        key="flower_id",
        build_checks=lambda: (
            ("null_measurement", any_of([F.col(c).isNull() for c in FLOWER_MEASUREMENTS])),
            ("nan_measurement", any_of([F.isnan(F.col(c)) for c in FLOWER_MEASUREMENTS])),
            ("negative_measurement", any_of([F.col(c) < 0 for c in FLOWER_MEASUREMENTS])),
            ("missing_variety", F.col("variety").isNull()),
            ("unknown_variety", ~squash_text(F.col("variety")).isin([v.lower() for v in VARIETIES])),
        ),
        build_canonical=lambda: {"variety": F.initcap(squash_text(F.col("variety")))},
    ),
    task=Task(key="flower_id", features=FLOWER_MEASUREMENTS, label="variety"),
    label_column="variety",
    raw_features=FLOWER_MEASUREMENTS,
)

BIOPSIES = Dataset(
    table="biopsies",
    schema="biopsy_id bigint, clump_thickness double, cell_size_uniformity double, "
    "cell_shape_uniformity double, marginal_adhesion double, single_epi_cell_size double, "
    "bare_nuclei int, bland_chromatin double, normal_nucleoli double, mitoses double, class int",
    rules=Rules(
        key="biopsy_id",
        build_checks=lambda: (
            ("null_score", any_of([F.col(c).isNull() for c in BIOPSY_SCORES])),
            (
                "negative_score",
                any_of([(F.col(c) < 0) | F.isnan(F.col(c).cast("double")) for c in BIOPSY_SCORES]),
            ),
            ("missing_class", F.col("class").isNull()),
            ("unknown_class", ~F.col("class").isin(0, 1)),
        ),
    ),
    task=Task(key="biopsy_id", features=BIOPSY_SCORES, label="class"),
    label_column="class",
    raw_features=BIOPSY_SCORES,
)

MATCHES = Dataset(
    table="matches",
    schema=", ".join(
        ["match_id bigint", "played_at timestamp", "win int", "cluster_id int", "game_mode int", "game_type int"]
        + [f"{h} tinyint" for h in HERO_COLUMNS]
    ),
    rules=Rules(
        key="match_id",
        build_checks=lambda: (
            ("missing_win", F.col("win").isNull()),
            ("unknown_win", ~F.col("win").isin(1, -1)),
            ("missing_cluster", F.col("cluster_id").isNull()),
            # Picks are integers, so "some pick outside -1, 0, 1" is a range check on the
            # smallest and largest pick: two n-ary expressions instead of 113 alternatives.
            ("bad_pick", F.expr(f"least({', '.join(HERO_COLUMNS)}) < -1 OR greatest({', '.join(HERO_COLUMNS)}) > 1")),
        ),
        pack=pack_picks,
        unpack=unpack_picks,
    ),
    task=Task(
        key="match_id", features=MATCH_FEATURES, label="win", derive_sql=_match_feature_sql(), nonzero_sql=_match_nonzero_sql()
    ),
    label_column="win",
    raw_features=("cluster_id", "game_mode", "game_type", *HERO_COLUMNS),
)
# The same matches with the 116 raw columns as features, for models that take signed picks. They read every pick in every pass,
# so theirs are not packed.
MATCH_PICKS = replace(MATCHES, rules=Rules(MATCHES.rules.key, MATCHES.rules.build_checks), task=Task(key="match_id", features=MATCHES.raw_features, label="win"))

GAIT = Dataset(
    table="gait_angles",
    schema="reading_id bigint, subject int, condition int, replication int, leg int, joint int, "
    "time int, angle double",
    rules=Rules(
        key="reading_id",
        build_checks=lambda: (
            ("null_angle", F.col("angle").isNull()),
            ("non_finite_angle", is_nan_or_inf(F.col("angle"))),
        ),
    ),
    task=Task(key="reading_id", features=GAIT_FEATURES, label="angle", kind="regression"),
    label_column="angle",
    raw_features=GAIT_FEATURES,
)


def raw(spark: SparkSession, base: str, ds: Dataset) -> DataFrame:
    """Raw rows read with the declared schema; match columns are named by position."""
    if ds.table != MATCHES.table:
        return read_table(spark, base, ds.table, ds.schema)
    df = rename_positional(read_table(spark, base, ds.table), MATCH_LEADING, "hero")
    return df.select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(ds.schema)))


def valid(spark: SparkSession, base: str, ds: Dataset, packed: bool = False) -> DataFrame:
    """One canonical row per valid key; ``packed`` leaves the columns as the data set's rules pack them."""
    return valid_rows(raw(spark, base, ds), ds.rules, packed)


def write_quarantine(spark: SparkSession, base: str, ds: Dataset) -> str:
    """Writes this run's rejected raw rows with their reasons to a fresh folder; returns its path.

    A filter over the raw scan: only rejected rows are written, nothing is shuffled.
    """
    from foldwise.operators.validate import quarantine_rows

    path = fresh_dir(spark, f"{ds.table}_quarantine")
    quarantine_rows(raw(spark, base, ds), ds.rules).write.parquet(path)
    return path


def dictionary(valid_df: DataFrame, ds: Dataset) -> DataFrame:
    """Class dictionary learned from valid rows: ``(value, label, n)``."""
    return label_dictionary(valid_df, ds.label_value)


@dataclass
class Prepared:
    """Training rows ``(key, label, features...)`` plus the class dictionary.

    ``cached`` is the persisted slim projection of the valid rows the training
    rows are computed from; :meth:`release` (or leaving a ``with`` block)
    unpersists it.
    """

    rows: DataFrame
    classes: list[tuple[str, float]]
    task: Task
    cached: DataFrame | None = None

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    @property
    def key(self) -> str:
        return self.task.key

    @property
    def features(self) -> list[str]:
        return list(self.task.features)

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()

    def __enter__(self) -> Prepared:
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def prepare(valid_df: DataFrame, ds: Dataset, extra: tuple[str, ...] = ()) -> Prepared:
    """Encodes labels with the dictionary of the same rows and projects key, label, features.

    The valid rows are de-duplicated by a shuffle, so their slim projection
    (key, raw label, raw feature columns, ``extra``) is persisted once and
    serves the dictionary and every later pass. ``extra`` keeps further raw
    columns (for example a grouping column of a report).
    """
    return prepare_table(valid_df, ds.task, ds.raw_features, extra, ds.rules)


def prepare_table(
    df: DataFrame, task: Task, raw_features: Sequence[str] | None = None, extra: Sequence[str] = (), rules: Rules | None = None
) -> Prepared:
    """Like :func:`prepare`, for any table with one row per key and the column roles of ``task``.

    ``raw_features`` are the columns that ``task.derive_sql`` reads (default: the features themselves).
    The rows are cached as ``rules`` packs them.
    """
    keep = list(dict.fromkeys([task.key, task.label, *(raw_features or task.features), *extra]))
    rows = df if rules is None else rules.pack(df)
    if PACKED_PICKS[0] in rows.columns:
        keep = [c for c in keep if c not in HERO_COLUMNS] + list(PACKED_PICKS)
    kept = cached(rows.select(*keep))
    base = kept if rules is None else rules.unpack(kept)
    if task.kind == "regression":
        rows = base.select(task.key, F.col(task.label).cast("double").alias("label"), *task.feature_columns(), *extra)
        return Prepared(rows, [], task, kept)
    classes = collect_dictionary(label_dictionary(base, F.col(task.label)))
    labelled = encode_with_classes(base, F.col(task.label), classes)
    extra_cols = [F.col(c).alias(f"{c}_raw") if c in task.features else F.col(c) for c in extra]
    short = packed_nonzero if PACKED_PICKS[0] in base.columns else lambda: F.expr(task.nonzero_sql)
    nonzero = [] if task.nonzero_sql is None else [short().alias(NONZERO)]
    rows = labelled.select(task.key, "label", *task.feature_columns(), *nonzero, *extra_cols)
    return Prepared(rows, classes, task, kept)


def stored(spark: SparkSession, base: str, ds: Dataset, extra: tuple[str, ...] = ()) -> Prepared:
    """Training rows written to the work folder, for results that are computed after the job returns.

    The raw table is scanned and de-duplicated once; dictionary, fit and scoring read what was written.
    """
    path = fresh_dir(spark, f"{ds.table}_training")
    with prepare(valid(spark, base, ds, packed=True), ds, extra) as p:
        p.rows.write.parquet(path)
    return replace(p, rows=spark.read.parquet(path), cached=None)
