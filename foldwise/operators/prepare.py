"""Feature and label preparation: roles, vectors, label dictionaries.

The label dictionary is learned once, before any split, so every split and
fold shares one encoding. Classes are ordered by descending frequency, ties by
ascending text (the order MLlib's ``StringIndexer`` uses), and a class is
addressed by its zero-based position as a double.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.sqltext import name

# A dictionary with at most this many classes is broadcast to label rows.
BROADCAST_DICTIONARY_ROWS = 100_000


@dataclass(frozen=True)
class Task:
    """Column roles of a supervised task.

    ``features`` are output names in model order; ``derive_sql`` optionally
    gives, per feature, a SQL expression over raw columns (default: the
    column of that name). Wide feature sets are parsed from SQL text in one
    call per feature instead of being assembled call by call. ``nonzero_sql``
    gives a mostly empty feature set in short form: an array of structs
    (j, x), one for each feature position j with a value x other than 0.
    """

    key: str
    features: tuple[str, ...]
    label: str
    kind: str = "classification"
    derive_sql: tuple[str, ...] | None = None
    nonzero_sql: str | None = None

    def feature_sql(self) -> list[str]:
        if self.derive_sql is None:
            return [name(f) for f in self.features]
        return list(self.derive_sql)

    @property
    def feature_exprs(self) -> list[Column]:
        return [F.expr(e) for e in self.feature_sql()]

    def feature_columns(self) -> list[Column]:
        return [F.expr(f"CAST(({e}) AS DOUBLE) AS {name(f)}") for e, f in zip(self.feature_sql(), self.features)]


def rename_positional(df: DataFrame, leading: Sequence[str], prefix: str) -> DataFrame:
    """Names columns by position: ``leading`` names first, then prefix1, prefix2, ..."""
    n_rest = len(df.columns) - len(leading)
    if n_rest < 0:
        raise ValueError(f"table has {len(df.columns)} columns, fewer than {len(leading)} leading names")
    return df.toDF(*leading, *[f"{prefix}{i}" for i in range(1, n_rest + 1)])


def select_roles(df: DataFrame, task: Task, label_alias: str | None = None) -> DataFrame:
    """Key, features in task order, then the label; values unchanged."""
    label = F.col(task.label)
    return df.select(task.key, *task.features, label.alias(label_alias) if label_alias else label)


def feature_array(df: DataFrame, task: Task, name: str = "features") -> DataFrame:
    """Adds the features as an ordered ``array<double>``; a null or NaN value fails the job."""
    cols = task.feature_columns()
    bad = None
    for c in cols:
        cond = c.isNull() | F.isnan(c)
        bad = cond if bad is None else bad | cond
    checked = F.when(bad, F.raise_error(F.lit("null or NaN feature reached vector assembly")))
    return df.withColumn(name, checked.otherwise(F.array(*cols)))


def assemble_features(df: DataFrame, task: Task, name: str = "features") -> DataFrame:
    """Adds an MLlib vector of the features, in task order and unscaled."""
    return feature_array(df, task, name).withColumn(name, array_to_vector(F.col(name)))


def vector_as_array(c: str | Column) -> Column:
    return vector_to_array(F.col(c) if isinstance(c, str) else c)


def label_text(c: Column) -> Column:
    """The class value as text: integers in decimal, strings unchanged."""
    return c.cast("string")


def label_dictionary(df: DataFrame, value: Column) -> DataFrame:
    """``(value string, label double, n bigint)``: classes by count desc, then text asc.

    The grouped count is the only pass over the data; ranking runs on the
    small table of distinct classes.
    """
    counts = df.groupBy(label_text(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    rank = (F.row_number().over(Window.orderBy(F.desc("n"), F.asc_nulls_last("value"))) - 1).cast("double")
    label = F.when(
        F.col("value").isNull(), F.raise_error(F.lit("null class value in label dictionary")).cast("double")
    ).otherwise(rank)
    return counts.select("value", label.alias("label"), "n")


def collect_dictionary(dictionary: DataFrame) -> list[tuple[str, float]]:
    """The dictionary on the driver, in label order (it has one row per class)."""
    rows = dictionary.orderBy("label").collect()
    return [(r["value"], float(r["label"])) for r in rows]


def encode_labels(df: DataFrame, value: Column, dictionary: DataFrame, name: str = "label") -> DataFrame:
    """Adds the dictionary index of each row's class; an unseen or null class fails the job.

    The dictionary has one row per class; it is broadcast after its size is
    checked, otherwise joined by shuffle.
    """
    n_classes = dictionary.count()
    d = dictionary.select(F.col("value").alias("_class_value"), F.col("label").alias(name))
    if n_classes <= BROADCAST_DICTIONARY_ROWS:
        d = F.broadcast(d)
    joined = df.withColumn("_class_value", label_text(value)).join(d, "_class_value", "left")
    return joined.withColumn(name, _require_label(F.col(name), F.col("_class_value"))).drop("_class_value")


def encode_with_classes(df: DataFrame, value: Column, classes: Sequence[tuple[str, float]], name: str = "label") -> DataFrame:
    """Like :func:`encode_labels` with a collected dictionary, inlined as a literal map (no join)."""
    if len(classes) > BROADCAST_DICTIONARY_ROWS:
        spark = df.sparkSession
        d = spark.createDataFrame(list(classes), "value string, label double")
        return encode_labels(df, value, d, name)
    mapping = F.create_map(*[x for v, lab in classes for x in (F.lit(v), F.lit(float(lab)))])
    text = label_text(value)
    return df.withColumn(name, _require_label(F.try_element_at(mapping, text), text))


def _require_label(label: Column, text: Column) -> Column:
    message = F.concat(F.lit("class value not in label dictionary: "), F.coalesce(text, F.lit("null")))
    return F.when(label.isNull(), F.raise_error(message)).otherwise(label).cast("double")


def repartition_input(df: DataFrame, n: int) -> DataFrame:
    """Redistributes rows round-robin into ``n`` partitions; rows are not changed."""
    return df.repartition(n)
