"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics (length, kinds of characters, repetition, line shape),
transformed so that they spread evenly. Each class is a Gaussian with its own mean and its own
covariance, shrunk towards the variances of all documents, so that a good text with one odd trait stays good. The score is the probability of the good class from the
difference of the two log-densities, computed with the Cholesky factor of each covariance.

Fitting needs the count, sum and sum of products per class. Spark adds those up over all labelled
documents, so training data is neither sampled nor gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.lineage import settled
from foldwise.llm.words import WHITE, slices, span_hashes, word_spans
from foldwise.sources.tables import read_table

SHRINKAGE = 0.2
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS = np.isin(np.arange(256), range(65, 91))
DIGITS = np.isin(np.arange(256), range(48, 58))
STOPS = np.isin(np.arange(256), [ord(c) for c in ".?!\n"])
PLAIN = np.isin(np.arange(256), [ord(c) for c in " \n\t.,;:?!'\"-()=+@/_|"]) | LETTERS | DIGITS
FEATURES = 12
PRIOR_WORDS, PRIOR_BYTES = 10, 60


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """FEATURES transformed statistics of each text (rows x FEATURES).

    Shares are of what would be unusual in prose, and are taken over a few imaginary ordinary words more, so that a
    text of one word isn't judged by that word alone. An empty text has all-zero shares.
    """
    n = len(offsets) - 1

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / (np.diff(offsets) + PRIOR_BYTES)

    starts, ends, row = word_spans(data, offsets)
    words = np.bincount(row, minlength=n)
    hashes = span_hashes(data, starts, ends)
    per_word = lambda mask: np.bincount(row[mask], minlength=n) / (words + PRIOR_WORDS)
    again = np.zeros(len(row), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(3)
    order = np.lexsort((pairs, row))
    seen = np.zeros(len(row), bool)
    seen[order[1:]] = (pairs[order[1:]] == pairs[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    bare = ~LETTERS[data[starts]] & ~DIGITS[data[starts]] & (ends - starts <= 2)
    last = data[ends - 1] if len(ends) else data[:0]
    odd_end = ~PLAIN[last]
    length = (np.bincount(row, weights=ends - starts, minlength=n) + 5 * PRIOR_WORDS) / (words + PRIOR_WORDS)
    root = np.sqrt
    return np.stack(
        [
            np.log1p(words),
            np.log1p(length),
            root(share(~LETTERS[data] & ~DIGITS[data] & ~WHITE[data])),
            root(share(CAPITALS[data])),
            root(share(~PLAIN[data])),
            root(share(data == ord("!"))),
            root(share(STOPS[data])),
            root(per_word(again)),
            root(per_word(seen)),
            root(per_word(bare)),
            root(per_word(odd_end)),
            root(per_word(CAPITALS[data[starts]])),
        ],
        1,
    )


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(..., text) -> (..., vector)"""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(batch.num_columns - 1)):
            flat = pa.array(statistics(data, offsets).ravel())
            ends = pa.array(np.arange(0, (end - first + 1) * FEATURES, FEATURES, dtype=np.int32))
            kept = [c[first:end] for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(ends, flat)], names=[*batch.schema.names[:-1], "vector"])


def with_statistics(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns `keep` and `vector`, the statistics of the whole text; null reads as empty."""
    rows = df.select(*keep, F.col(text_col).alias("text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("vector", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(_vectors, schema)


class QuadraticDiscriminant:
    """Two shrunken Gaussians over the statistics, held as means, inverse Cholesky factors and log weights."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE):
        """moments: class (0 or 1) -> count, sums, sums of products. A class without rows gives constant scores."""
        self.parts = {}
        everything, sums, squares = (sum(x) for x in zip(*((n, s, np.diag(p)) for n, s, p in moments.values()))) if moments else (0, 0, 0)
        for label, (n, total, products) in moments.items():
            mean = total / n
            spread = products / n - np.outer(mean, mean)
            overall = np.diag(squares / everything - (sums / everything) ** 2 + 1e-6)
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * overall)
            self.parts[label] = (mean, np.linalg.inv(factor), np.log(n / everything) - np.log(np.diag(factor)).sum())

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if len(self.parts) < 2:
            return np.full(len(vectors), float(next(iter(self.parts), 1)))
        heights = {k: w - 0.5 * (((vectors - m) @ f.T) ** 2).sum(1) for k, (m, f, w) in self.parts.items()}
        return 1 / (1 + np.exp(np.clip(heights[0] - heights[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """A classifier from rows (vector, label). Rows whose label is not 0 or 1 are left out; without any, all scores are 1."""
    products = F.flatten(F.transform("vector", lambda x: F.transform("vector", lambda y: x * y)))
    cells = labelled.where("label in (0, 1)").select(
        F.col("label").cast("int").alias("label"), F.posexplode(F.concat(F.array(F.lit(1.0)), "vector", products)).alias("cell", "value")
    )
    sums: dict[int, np.ndarray] = {}
    for label, cell, value in cells.groupBy("label", "cell").agg(F.sum("value")).collect():
        sums.setdefault(label, np.zeros(1 + FEATURES + FEATURES**2))[cell] = value
    return QuadraticDiscriminant({k: (v[0], v[1 : 1 + FEATURES], v[1 + FEATURES :].reshape(FEATURES, FEATURES)) for k, v in sums.items()}, shrinkage)


def with_score(rows: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Replaces `vector` by `score`."""

    @F.pandas_udf("double")
    def score(vectors):
        import pandas as pd

        return pd.Series(model.score(np.stack(vectors.to_numpy())) if len(vectors) else [], dtype=float)

    return rows.withColumn("score", score("vector")).drop("vector")


def held_out(key) -> F.Column:
    """True for the third of the ids whose labels are never learned; a row without an id is not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def classify(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per input row: id_col, held_out, score, predicted (1 if score >= 0.5).

    Learns from the labelled rows that are not held out. Null and empty texts are scored like others. Repeated rows get
    equal scores; labels of ids that df lacks, and null labels, are ignored. An empty table gives an empty result.
    """
    rows = settled(with_statistics(df, text_col, [id_col]))
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label"))
    model = fit(rows.where(~held_out(F.col(id_col))).join(known, F.col(id_col) == F.col("labelled")).select("vector", "label"))
    scored = with_score(rows.withColumn("held_out", held_out(F.col(id_col))), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its quality score."""
    return classify(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def keep_good(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of df with a score of at least 0.5, with all their columns; rows and labels as in classify."""
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label"))
    learned = df.select(id_col, text_col).where(~held_out(F.col(id_col))).join(known, F.col(id_col) == F.col("labelled"))
    model = fit(with_statistics(learned, text_col, ["label"]))
    rows = with_statistics(df.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), "text", ["row"])
    return with_score(rows, model).where("score >= 0.5").select("row.*")
