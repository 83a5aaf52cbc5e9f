"""Multinomial naive Bayes, fitted and applied as Spark aggregations and projections.

With smoothing λ, N training rows, the C classes present in training, d
features and S(c, j) the sum of feature j over class c:

    pi(c)       = ln((n_c + λ) / (N + C·λ))
    theta(c, j) = ln((S(c, j) + λ) / (Σ_j S(c, j) + d·λ))

and a row's prediction is the class maximising ``pi(c) + Σ_j x_j·theta(c, j)``,
ties to the lower class index. These are MLlib's formulas, but the statistics
are sums, so the whole model is one grouped aggregation with map-side
combine, and many models (folds, runs, smoothing candidates) come out of one
pass: the training statistics of fold i are the sums over the other folds.

The statistics (groups × classes × features numbers, bounded by the schema
and protocol rather than the row count) are collected after a size check,
and the weights follow from them with numpy, as in MLlib. For scoring, many
models become a small table keyed by their group columns (for example run
and fold), joined to the rows by those keys and broadcast only after its size
is checked; a single model is inlined as literals so scoring is pure codegen.

Class indices are those of the label dictionary: a class absent from a
training part is never predicted, and the others keep their index (unlike a
bare MLlib fit, which renumbers the classes it saw).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import balanced_sum, double, name

# Broadcast a model table of at most this many numbers (about 64 MB of doubles).
BROADCAST_MODEL_VALUES = 8_000_000
# Collect class statistics of at most this many numbers to the driver.
COLLECT_STATS_VALUES = 16_000_000


# Above this many features the statistics are aggregated in long form (one row
# per class and feature position). Below it one buffer per feature is faster:
# measured on 229 features, repeated k-fold took 23 s wide and 35 s long,
# because the long form multiplies the rows by the feature count.
WIDE_FEATURE_LIMIT = 1000

# Column with a row's non-zero features as an array of (position, value). Rows that have it are summed from it: a match has 13
# such features instead of 229 columns.
NONZERO = "_nonzero"


def class_stats(df: DataFrame, label: str, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Row count, smallest feature value and feature sums per group and class.

    With few features: one row per class, ``(by..., label, n, _min, s0..s{d-1})``.
    With a column of non-zero features: ``(by..., label, j, n, _min, s)`` per feature position that occurs, and n, the number of
    rows, only at position -1. With many features: the same per feature position j, from
    a ``posexplode`` inside the scan pipeline and one narrow, code-generated
    hash aggregation (combined map-side, so each task emits at most
    groups x classes x d partial rows). Aggregates are parsed from SQL text.
    ``_min`` lets :func:`collect_stats` reject negative features (multinomial
    counts must be non-negative) without a check per feature.
    """
    lab = name(label)
    checked_label = F.expr(
        f"CASE WHEN {lab} IS NULL OR {lab} < 0 THEN raise_error('null or negative class label') ELSE {lab} END"
    ).alias("label")
    cols = [name(f) for f in features]
    if NONZERO in df.columns:
        # -1 counts the rows; the last position is always there, so the length of the sums is known
        held = F.expr(f"concat(array(struct(-1 AS j, 1D AS x), struct({len(cols) - 1} AS j, 0D AS x)), {NONZERO})")
        long = df.select(*by, checked_label, F.explode(held).alias("f")).select(*by, "label", "f.j", "f.x")
        return long.groupBy(*by, "label", "j").agg(
            F.expr("CASE WHEN j = -1 THEN count(1) END AS n"), F.expr("min(x) AS _min"), F.expr("sum(x) AS s")
        )
    if len(cols) > WIDE_FEATURE_LIMIT:
        values = F.expr(f"posexplode(array({', '.join(f'CAST({c} AS DOUBLE)' for c in cols)})) AS (j, x)")
        long = df.select(*by, checked_label, values)
        return long.groupBy(*by, "label", "j").agg(
            F.expr("count(1) AS n"), F.expr("min(x) AS _min"), F.expr("sum(x) AS s")
        )
    smallest = cols[0] if len(cols) == 1 else f"least({', '.join(cols)})"
    aggs = [F.expr("count(1) AS n"), F.expr(f"CAST(min({smallest}) AS DOUBLE) AS _min")]
    aggs += [F.expr(f"CAST(sum({c}) AS DOUBLE) AS s{j}") for j, c in enumerate(cols)]
    return df.groupBy(*by, checked_label).agg(*aggs)


@dataclass(frozen=True)
class ClassStats:
    """Statistics of one class within one group (for example a run and fold)."""

    group: tuple
    label: int
    n: int
    sums: np.ndarray


def collect_stats(stats: DataFrame, by: Sequence[str] = (), max_values: int = COLLECT_STATS_VALUES) -> list[ClassStats]:
    """Brings a class-statistics table (either form of :func:`class_stats`) to the driver.

    Its size is groups x classes x features, fixed by the schema and the
    protocol rather than by the number of rows; it is checked against
    ``max_values`` before collecting.
    """
    long_form = "j" in stats.columns
    s_cols = [] if long_form else sorted(
        (c for c in stats.columns if c.startswith("s") and c[1:].isdigit()), key=lambda c: int(c[1:])
    )
    per_row = 1 if long_form else max(1, len(s_cols))
    rows = stats.limit(max_values // per_row + 1).collect()
    if len(rows) * per_row > max_values:
        raise ValueError("naive Bayes statistics exceed the driver-side size bound; raise COLLECT_STATS_VALUES")
    if any(r["_min"] is not None and r["_min"] < 0 for r in rows):
        raise ValueError("negative feature value: naive Bayes needs non-negative features")
    if not long_form:
        return [
            ClassStats(
                tuple(r[b] for b in by),
                int(r["label"]),
                int(r["n"]),
                np.array([0.0 if r[c] is None else float(r[c]) for c in s_cols], dtype=np.float64),
            )
            for r in rows
        ]
    d = 1 + max((int(r["j"]) for r in rows), default=-1)
    counts: dict[tuple, int] = {}
    grouped: dict[tuple, np.ndarray] = {}
    for r in rows:
        key = (tuple(r[b] for b in by), int(r["label"]))
        if r["n"] is not None:
            counts[key] = int(r["n"])
        sums = grouped.setdefault(key, np.zeros(d, dtype=np.float64))
        if r["j"] >= 0:
            sums[int(r["j"])] = 0.0 if r["s"] is None else float(r["s"])
    return [ClassStats(g, lab, counts[g, lab], sums) for (g, lab), sums in grouped.items()]


def leave_one_out(stats: list[ClassStats], k: int) -> list[ClassStats]:
    """Training statistics of every held-out fold from per-fold statistics.

    Input groups end with the fold number; the statistics of held-out fold i
    are the sums over the other k-1 folds of the same outer group.
    """
    acc: dict[tuple, ClassStats] = {}
    for st in stats:
        outer, fold = st.group[:-1], st.group[-1]
        for i in range(k):
            if i == fold:
                continue
            g = (*outer, i)
            prev = acc.get((g, st.label))
            acc[(g, st.label)] = (
                ClassStats(g, st.label, st.n, st.sums.copy())
                if prev is None
                else ClassStats(g, st.label, prev.n + st.n, prev.sums + st.sums)
            )
    return list(acc.values())


def pooled(stats: list[ClassStats], group: tuple) -> list[ClassStats]:
    """Statistics of all groups pooled into one group per class."""
    acc: dict[int, ClassStats] = {}
    for st in stats:
        prev = acc.get(st.label)
        acc[st.label] = (
            ClassStats(group, st.label, st.n, st.sums.copy())
            if prev is None
            else ClassStats(group, st.label, prev.n + st.n, prev.sums + st.sums)
        )
    return list(acc.values())


@dataclass(frozen=True)
class ClassModel:
    group: tuple
    label: int
    pi: float
    theta: np.ndarray


def fit_models(stats: list[ClassStats], smoothing) -> list[ClassModel]:
    """Naive Bayes weights of every group; ``smoothing`` is a number or a function of the group.

    Classes without rows are dropped, so C counts the classes present in each group.
    """
    by_group: dict[tuple, list[ClassStats]] = {}
    for st in stats:
        if st.n > 0:
            by_group.setdefault(st.group, []).append(st)
    out = []
    for g, members in by_group.items():
        lam = float(smoothing(g) if callable(smoothing) else smoothing)
        n_total, n_cls = sum(m.n for m in members), len(members)
        for m in sorted(members, key=lambda m: m.label):
            d = len(m.sums)
            theta = np.log((m.sums + lam) / (m.sums.sum() + d * lam))
            out.append(ClassModel(g, m.label, math.log((m.n + lam) / (n_total + n_cls * lam)), theta))
    return out


def model_frame(spark, models: list[ClassModel], by: Sequence[str] = (), by_types: Sequence[str] = ()) -> DataFrame:
    """``(by..., label, pi, theta)`` as a small local DataFrame."""
    types = list(by_types) or ["int"] * len(by)
    schema = ", ".join([f"{b} {t}" for b, t in zip(by, types)] + ["label double", "pi double", "theta array<double>"])
    rows = [(*m.group, float(m.label), float(m.pi), [float(t) for t in m.theta]) for m in models]
    return spark.createDataFrame(rows, schema)


@dataclass(frozen=True)
class LocalModel:
    """A single fitted model on the driver: per class index its pi and theta (or None if absent)."""

    pis: tuple[float | None, ...]
    thetas: tuple[tuple[float, ...] | None, ...]

    @staticmethod
    def from_models(models: list[ClassModel], n_classes: int) -> LocalModel:
        if len({m.group for m in models}) > 1:
            raise ValueError("more than one model given; pass their group columns")
        pis: list[float | None] = [None] * n_classes
        thetas: list[tuple[float, ...] | None] = [None] * n_classes
        for m in models:
            if m.label >= n_classes:
                raise ValueError(f"class index {m.label} outside the dictionary of {n_classes} classes")
            pis[m.label], thetas[m.label] = float(m.pi), tuple(float(t) for t in m.theta)
        if all(p is None for p in pis):
            raise ValueError("naive Bayes model without any class: the training part is empty")
        return LocalModel(tuple(pis), tuple(thetas))


def _scores_literal(model: LocalModel, x: Sequence[str]) -> list[str | None]:
    """Per class the SQL text of pi + Σ x_j·theta_j with the weights as exact literals."""
    out: list[str | None] = []
    for pi, theta in zip(model.pis, model.thetas):
        if pi is None:
            out.append(None)
        else:
            out.append(balanced_sum([double(pi)] + [f"{double(t)} * {xj}" for t, xj in zip(theta, x)]))
    return out


def _sparse_score(pi: str, theta: str) -> str:
    """SQL text of a class score from the row's non-zero features; ``theta`` is the text of the class's weights, an array."""
    return f"aggregate({NONZERO}, {pi}, (s, f) -> s + {theta}[f.j] * f.x)"


def class_scores(model: LocalModel, features: Sequence[str], columns: Sequence[str]) -> list[str | None]:
    """Per class the SQL text of its score in rows with ``columns``, from the non-zero features if the rows have them."""
    if NONZERO not in columns:
        return _scores_literal(model, [f"CAST({name(f)} AS DOUBLE)" for f in features])
    weights = [None if t is None else f"array({', '.join(map(double, t))})" for t in model.thetas]
    return [None if pi is None else _sparse_score(double(pi), w) for pi, w in zip(model.pis, weights)]


def _scores_joined(n_classes: int, x: Sequence[str]) -> list[str | None]:
    """Per class the SQL text of the score with weights read from the joined model arrays."""
    return [
        balanced_sum([f"_nb_pis[{c}]"] + [f"_nb_thetas[{c}][{j}] * {xj}" for j, xj in enumerate(x)])
        for c in range(n_classes)
    ]


def _decide(df: DataFrame, scores: list[str | None], with_probability: bool) -> DataFrame:
    """Adds ``prediction`` (highest score, ties to the lower class index) and ``probability``.

    Scores are projected once as columns and referenced by name, so the long
    dot products are not repeated in the decision expressions.
    """
    present = [(c, s) for c, s in enumerate(scores) if s is not None]
    scored = df.select("*", *[F.expr(f"{s} AS _nb_s{c}") for c, s in present])
    cols = [f"_nb_s{c}" for c, _ in present]
    best = cols[0] if len(cols) == 1 else f"greatest({', '.join(cols)})"
    choice = " ".join(f"WHEN {col} = _nb_best THEN {float(c)!r}D" for (c, _), col in zip(present, cols))
    out = scored.withColumn("_nb_best", F.expr(best)).withColumn(
        "prediction", F.expr(f"CASE {choice} END")
    )
    if with_probability:
        total = balanced_sum([f"coalesce(exp({col} - _nb_best), 0D)" for col in cols])
        out = out.withColumn("probability", F.expr(f"1D / ({total})"))
    return out.drop("_nb_best", *cols)


def dense_models(models: DataFrame, n_classes: int, by: Sequence[str]) -> DataFrame:
    """One row per group with ``_nb_pis`` and ``_nb_thetas`` indexed by class (null when absent)."""
    lab = F.col("label")
    return models.groupBy(*by).agg(
        F.array(*[F.first(F.when(lab == c, F.col("pi")), ignorenulls=True) for c in range(n_classes)]).alias("_nb_pis"),
        F.array(*[F.first(F.when(lab == c, F.col("theta")), ignorenulls=True) for c in range(n_classes)]).alias(
            "_nb_thetas"
        ),
    )


def predict(
    df: DataFrame,
    models: list[ClassModel],
    features: Sequence[str],
    n_classes: int,
    by: Sequence[str] = (),
    with_probability: bool = False,
) -> DataFrame:
    """Adds ``prediction`` (and ``probability``, the posterior of the predicted class).

    Without group columns the single model is inlined as literals. With group
    columns the models form a small table joined on them, broadcast when its
    checked size (groups x classes x features) allows. Rows whose group
    has no model fail the job rather than vanish.
    """
    if not by:
        return _decide(df, class_scores(LocalModel.from_models(models, n_classes), features, df.columns), with_probability)
    by_types = [df.schema[b].dataType.simpleString() for b in by]
    dense = dense_models(model_frame(df.sparkSession, models, by, by_types), n_classes, by)
    n_groups = len({m.group for m in models})
    if n_groups * n_classes * (len(features) + 1) <= BROADCAST_MODEL_VALUES:
        dense = F.broadcast(dense)
    joined = df.join(dense, list(by), "left")
    missing = F.when(
        F.col("_nb_pis").isNull(), F.raise_error(F.lit("no naive Bayes model for this row's group"))
    )
    if NONZERO in df.columns:
        scores = [_sparse_score(f"_nb_pis[{c}]", f"_nb_thetas[{c}]") for c in range(n_classes)]
    else:
        scores = _scores_joined(n_classes, [f"CAST({name(f)} AS DOUBLE)" for f in features])
    scored = _decide(joined, scores, with_probability)
    out = scored.withColumn("prediction", missing.otherwise(F.col("prediction")))
    return out.drop("_nb_pis", "_nb_thetas")


def model_rows(spark, models: list[ClassModel], feature_names: Sequence[str]) -> list[tuple]:
    """The model as rows ``(label, feature, pi, theta)``, one per class and feature."""
    return [
        (float(m.label), name, float(m.pi), float(t))
        for m in sorted(models, key=lambda m: m.label)
        for name, t in zip(feature_names, m.theta)
    ]
