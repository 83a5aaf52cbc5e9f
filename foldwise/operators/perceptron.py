"""Perceptrons that learn together: one pass over the rows per solver step, however many models there are.

Cross-validation fits dozens of perceptrons to parts of the same rows, each in hundreds of short L-BFGS steps. As jobs of
their own these steps cost far more than their arithmetic. Here every step of every model is one Spark job: its tasks add up
the loss and gradient of all models over blocks of rows, and only these sums reach the driver. Network, loss, starting
weights and solver settings are those of MLlib, and so are the fitted models.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 2048  # the layers' outputs for one block stay in the processor's cache
ROWS_PER_TASK = 500_000
LEAST_WORK = 250_000  # rows times models that are worth a task of their own
DIRECT_SUMS = 64  # sums of more tasks are added up on the executors first
SOLVER_MEMORY = 10
SETTLED_STEPS = 20  # the solver stops when so many steps together gain less than the tolerance


@dataclass(frozen=True)
class Learned:
    """Weights in MLlib's order, and the mean loss before the first and after every step."""

    weights: np.ndarray
    losses: list[float]


class Perceptron(MultilayerPerceptronClassifier):
    """MLlib's perceptron, fitted by :func:`learn`."""

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        (learned,) = learn(dataset, [(self, F.lit(True))])
        return self.with_weights(dataset, learned.weights)

    def starting_weights(self, dataset: DataFrame) -> np.ndarray:
        """The random weights that MLlib starts from with this seed."""
        return self._without_steps(dataset, {}).weights.toArray()

    def with_weights(self, dataset: DataFrame, weights: np.ndarray) -> MultilayerPerceptronClassificationModel:
        """MLlib's model with these weights."""
        return self._without_steps(dataset, {self.initialWeights: Vectors.dense(weights)})

    def _without_steps(self, dataset: DataFrame, params: dict) -> MultilayerPerceptronClassificationModel:
        """MLlib's fit with no solver steps, which leaves the weights as they start."""
        zeros = Vectors.dense([0.0] * self.getLayers()[0])
        row = dataset.sparkSession.createDataFrame([(0.0, zeros)], [self.getLabelCol(), self.getFeaturesCol()]).coalesce(1)
        return MultilayerPerceptronClassifier._fit(self.copy({**params, self.maxIter: 0}), row)


def learn(rows: DataFrame, fits: Sequence[tuple[Perceptron, Column]]) -> list[Learned]:
    """Fits each perceptron to the rows that its condition selects. All read the same label and feature columns."""
    nets = [tuple(p.getLayers()) for p, _ in fits]
    starts = {(net, p.getSeed()): p for net, (p, _) in zip(nets, fits)}
    starts = {at: p.starting_weights(rows) for at, p in starts.items()}
    solvers = [minimise(starts[net, p.getSeed()], p.getMaxIter(), p.getTol()) for net, (p, _) in zip(nets, fits)]
    points, done = {i: next(s) for i, s in enumerate(solvers)}, {}
    blocks = _blocks(rows, fits[0][0], [c for _, c in fits]).persist(StorageLevel.MEMORY_AND_DISK)
    depth = 1 if blocks.getNumPartitions() <= DIRECT_SUMS else 2
    try:
        while points:
            now = {i: (nets[i], w) for i, w in points.items()}
            sums = blocks.mapPartitions(lambda part, now=now: [loss_sums(part, now)]).treeReduce(add, depth)
            at = 0
            for i, w in list(points.items()):
                n, loss, gradient = sums[at], sums[at + 1], sums[at + 2 : at + 2 + len(w)]
                at += 2 + len(w)
                try:
                    points[i] = solvers[i].send((loss / max(n, 1), gradient / max(n, 1)))
                except StopIteration as end:
                    done[i] = end.value
                    del points[i]
    finally:
        blocks.unpersist()
    return [done[i] for i in range(len(fits))]


def learn_together(rows: DataFrame, fits: Mapping[Hashable, tuple[Estimator, Column]]) -> dict[Hashable, Callable]:
    """Fits the perceptrons among the estimators; for each of them, a function that makes its model."""
    ours = {at: fit for at, fit in fits.items() if isinstance(fit[0], Perceptron)}
    learned = learn(rows, list(ours.values())) if ours else []
    return {at: partial(p.with_weights, rows, done.weights) for (at, (p, _)), done in zip(ours.items(), learned)}


def _blocks(rows: DataFrame, reader: Perceptron, conditions: Sequence[Column]):
    """Blocks of features (one row per feature), labels, and per model one bit a row that tells whether it learns from it."""
    used = [F.coalesce(c, F.lit(False)) for c in conditions]
    numbers = vector_to_array(reader.getFeaturesCol(), "float32").alias("x")
    slim = rows.select(numbers, F.col(reader.getLabelCol()).cast("int").alias("y"), F.array(*used).alias("used"))
    width, n_models = reader.getLayers()[0], len(conditions)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            y = batch.column(1).to_numpy()
            used = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_models)
            cuts = [slice(i, i + ROWS_PER_BLOCK) for i in range(0, len(y), ROWS_PER_BLOCK)]
            parts = [[x[c].T.tobytes() for c in cuts], [y[c].tobytes() for c in cuts], [np.packbits(used[c].T, axis=1).tobytes() for c in cuts]]
            yield pa.RecordBatch.from_arrays([pa.array(p, pa.binary()) for p in parts], ["x", "y", "used"])

    def unpack(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y = np.frombuffer(block[1], np.int32)
        return np.frombuffer(block[0], np.float32).reshape(width, -1), y, np.frombuffer(block[2], np.uint8).reshape(n_models, -1)

    n = rows.count()
    tasks = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, n * n_models // LEAST_WORK), -(-n // ROWS_PER_TASK))
    return slim.mapInArrow(pack, "x binary, y binary, used binary").repartition(tasks).rdd.map(unpack)


def loss_sums(blocks: Iterable, nets: dict[int, tuple[Sequence[int], np.ndarray]]) -> np.ndarray:
    """Number of rows, loss and gradient of each model, summed over the blocks, one model after another."""
    sums = {i: np.zeros(2 + len(w)) for i, (_, w) in nets.items()}
    layers = {i: _matrices(net, w.astype(np.float32)) for i, (net, w) in nets.items()}
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for x, y, used in blocks:
            for i in nets:
                rows = np.flatnonzero(np.unpackbits(used[i], count=len(y)))
                if len(rows):
                    sums[i] += _block_sums(x.take(rows, axis=1), y[rows], layers[i])
    return np.concatenate(list(sums.values()))


def _matrices(layers: Sequence[int], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Weight matrix and offsets of each layer, and the matrix that takes its errors back to the layer before.

    Hidden layers hold t = tanh(z / 2) in place of the sigmoid (1 + t) / 2, which is faster; the matrices make up for it.
    """
    out, at = [], 0
    for i, (n, m) in enumerate(zip(layers, layers[1:])):
        w, b = weights[at : at + n * m].reshape(n, m).T, weights[at + n * m : at + (n + 1) * m, None]
        back = w.T / 4  # the sigmoid's slope is (1 - t * t) / 4
        if i > 0:
            w, b = w / 2, b + w.sum(axis=1, keepdims=True) / 2
        if i < len(layers) - 2:
            w, b = w / 2, b / 2
        out.append((np.ascontiguousarray(w), b, np.ascontiguousarray(back)))
        at += (n + 1) * m
    return out


def _block_sums(x: np.ndarray, y: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sigmoid layers, then softmax with cross-entropy; the gradient by back-propagation."""
    outputs = [x]
    for w, b, _ in layers:
        z = w @ outputs[-1]
        z += b
        if len(outputs) < len(layers):
            np.tanh(z, out=z)
        outputs.append(z)
    z = outputs.pop()
    z -= z.max(axis=0)
    at = (y, np.arange(len(y)))
    chosen = z[at].sum(dtype=np.float64)
    np.exp(z, out=z)
    total = z.sum(axis=0)
    loss = np.log(total).sum(dtype=np.float64) - chosen
    z /= total
    z[at] -= 1
    gradient = []
    for (_, _, back), t in zip(reversed(layers), reversed(outputs)):
        offsets, matrix = z.sum(axis=1), t @ z.T
        gradient += [offsets, (matrix if t is x else (matrix + offsets) / 2).ravel()]
        if t is not x:
            z = back @ z
            np.multiply(t, t, out=t)
            z *= np.subtract(1, t, out=t)
    return np.concatenate([[len(y), loss], *reversed(gradient)])


def minimise(x: np.ndarray, max_steps: int, tolerance: float) -> Generator[np.ndarray, tuple[float, np.ndarray], Learned]:
    """L-BFGS as a generator: yields the points whose loss and gradient it needs, and returns the best weights."""
    loss, gradient = yield x
    losses, pairs = [loss], deque(maxlen=SOLVER_MEMORY)
    while len(losses) <= max_steps and np.linalg.norm(gradient) > tolerance * abs(loss):
        if len(losses) > SETTLED_STEPS and losses[-SETTLED_STEPS - 1] - loss <= tolerance * losses[0]:
            break
        direction = -_times_inverse_curvature(gradient, pairs)
        slope = gradient @ direction
        step, low, high = 1.0 if pairs else 1 / np.linalg.norm(gradient), 0.0, np.inf
        for _ in range(20):  # until the step lowers the loss enough and is not too short
            moved = step * direction
            new_loss, new_gradient = yield x + moved
            if not new_loss <= loss + 1e-4 * step * slope:
                high = step
            elif new_gradient @ direction < 0.9 * slope:
                low = step
            else:
                break
            step = 2 * low if high == np.inf else (low + high) / 2
        if not new_loss < loss:
            if not pairs:
                break
            pairs.clear()  # start again from the steepest descent
            continue
        turned = new_gradient - gradient
        if moved @ turned > 0:
            pairs.append((moved, turned, 1 / (moved @ turned)))
        x, loss, gradient = x + moved, new_loss, new_gradient
        losses.append(loss)
    return Learned(x, losses)


def _times_inverse_curvature(gradient: np.ndarray, pairs: Sequence[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """The two-loop recursion of L-BFGS."""
    q, weights = gradient.copy(), []
    for moved, turned, scale in reversed(pairs):
        weights.append(scale * (moved @ q))
        q -= weights[-1] * turned
    if pairs:
        _, turned, scale = pairs[-1]
        q /= scale * (turned @ turned)
    for (moved, turned, scale), weight in zip(pairs, reversed(weights)):
        q += (weight - scale * (turned @ q)) * moved
    return q
