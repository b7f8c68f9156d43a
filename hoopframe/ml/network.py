"""Training of feed-forward networks by L-BFGS, with the gradient summed over all rows by Spark.

Rows are packed into matrices once and cached. Every step then multiplies whole matrices
in single precision where they lie; what travels is one gradient per task, added up in
slices, so the last sum that reaches Spark's driver is as large as the network and not
as the table. The result is MLlib's own network model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that go through the network together.
_ROWS = 2048
_SLICES = 16


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.iloc[start:start + _ROWS]
            yield pd.DataFrame({"x": [np.stack(part["x"]).astype("f4").tobytes()], "y": [part["y"].to_numpy("i8").tobytes()]})


def _layers(weights: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix and offsets, in MLlib's order."""
    found, at = [], 0
    for rows, cols in zip(sizes, sizes[1:]):
        end = at + rows * cols
        found.append((weights[at:end].reshape(rows, cols), weights[end:end + cols]))
        at = end + cols
    return found


def loss_and_gradient(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed log loss of the classes ``y`` and its gradient: sigmoid hidden layers, softmax on top.

    Hidden outputs are the largest arrays by far, so they are changed in place.
    """
    layers, gradient = _layers(weights, sizes), np.empty_like(weights)
    outputs = [x]
    for matrix, offsets in layers[:-1]:
        output = outputs[-1] @ (0.5 * matrix)
        output += 0.5 * offsets
        np.tanh(output, out=output)
        output *= 0.5
        output += 0.5
        outputs.append(output)
    outputs.append(outputs[-1] @ layers[-1][0] + layers[-1][1])
    scores = outputs[-1] - outputs[-1].max(axis=1, keepdims=True)
    chances = np.exp(scores)
    total = chances.sum(axis=1, keepdims=True)
    each = np.arange(len(y))
    loss = float((np.log(total[:, 0]) - scores[each, y]).sum(dtype="f8"))
    error = chances / total
    error[each, y] -= 1
    for i in reversed(range(len(layers))):
        matrix, offsets = _layers(gradient, sizes)[i]
        np.matmul(outputs[i].T, error, out=matrix)
        error.sum(axis=0, out=offsets)
        if i:
            error = error @ layers[i][0].T
            error *= outputs[i]
            error *= np.subtract(1, outputs[i], out=outputs[i])
    return loss, gradient


def minimize(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, iterations: int,
             tolerance: float = 1e-6, memory: int = 10) -> np.ndarray:
    """L-BFGS: the point reached after ``iterations`` steps, or where the value stops falling."""
    x, (value, slope) = start, function(start)
    pairs: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
    for _ in range(iterations):
        way, parts = -slope, []
        for s, y in reversed(pairs):
            parts.append(s @ way / (s @ y))
            way = way - parts[-1] * y
        if pairs:
            way = way * (pairs[-1][0] @ pairs[-1][1]) / (pairs[-1][1] @ pairs[-1][1])
        for (s, y), part in zip(pairs, reversed(parts)):
            way = way + s * (part - y @ way / (s @ y))
        step = 1.0 if pairs else 1 / max(float(np.linalg.norm(slope)), 1e-12)
        for _ in range(20):
            new, (reached, steepness) = x + step * way, function(x + step * way)
            if reached <= value + 1e-4 * step * (slope @ way):
                break
            step /= 2
        else:
            return x
        s, y = new - x, steepness - slope
        if s @ y > 1e-10 * (y @ y):
            pairs.append((s, y))
        fell = value - reached
        x, value, slope = new, reached, steepness
        if fell <= tolerance * max(abs(value), 1e-12):
            break
    return x


def fit_perceptron(train: DataFrame, sizes: Sequence[int], label: str, iterations: int,
                   seed: int) -> MultilayerPerceptronClassificationModel:
    """Network with layers of ``sizes``, fitted on the column ``features`` of all rows of ``train``."""
    spark, sizes = train.sparkSession, list(sizes)
    # Without iterations MLlib returns the weights it starts from.
    shell = MultilayerPerceptronClassifier(featuresCol="features", labelCol=label, layers=sizes, maxIter=0, seed=seed)
    one = train.limit(1)
    start = shell.fit(one).weights.toArray()
    rows = train.select(vector_to_array("features").alias("x"), F.col(label).cast("long").alias("y"))
    packed = (rows.repartition(spark.sparkContext.defaultParallelism)
              .mapInPandas(_matrices, "x binary, y binary").persist())
    count = packed.agg(F.sum(F.length("y") / 8)).first()[0]

    def mean(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = spark.sparkContext.broadcast(weights.astype("f4"))

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loss, gradient = 0.0, np.zeros(len(sent.value))
            for batch in batches:
                for x, y in zip(batch["x"], batch["y"]):
                    more = loss_and_gradient(sent.value, sizes, np.frombuffer(x, "f4").reshape(-1, sizes[0]), np.frombuffer(y, "i8"))
                    loss += more[0]
                    gradient += more[1]
            yield pd.DataFrame({"slice": range(_SLICES), "loss": [loss] + [0.0] * (_SLICES - 1),
                                "gradient": [g.astype("f4").tobytes() for g in np.array_split(gradient, _SLICES)]})

        def added(parts: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(g, "f4").astype("f8") for g in parts["gradient"])
            return pd.DataFrame({"slice": parts["slice"][:1], "loss": [parts["loss"].sum()], "gradient": [total.tobytes()]})

        form = "slice int, loss double, gradient binary"
        slices = sorted(packed.mapInPandas(part, form).groupBy("slice").applyInPandas(added, form).collect())
        sent.destroy()
        return sum(s["loss"] for s in slices) / count, np.concatenate([np.frombuffer(s["gradient"]) for s in slices]) / count

    weights = minimize(mean, start, iterations)
    packed.unpersist()
    return shell.setInitialWeights(Vectors.dense(weights)).fit(one)
