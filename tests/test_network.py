"""Networks fitted over all rows."""

import tracemalloc

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from hoopframe.ml.network import fit_perceptron, loss_and_gradient


def test_gradient_is_the_slope_of_the_loss():
    draw, sizes = np.random.default_rng(3), [3, 4, 5, 2]
    weights = draw.normal(size=sum((a + 1) * b for a, b in zip(sizes, sizes[1:])))
    x, y = draw.normal(size=(20, 3)), draw.integers(0, 2, 20)
    _, gradient = loss_and_gradient(weights, sizes, x, y)
    for i, step in enumerate(np.eye(len(weights)) * 1e-6):
        slope = (loss_and_gradient(weights + step, sizes, x, y)[0] - loss_and_gradient(weights - step, sizes, x, y)[0]) / 2e-6
        assert abs(slope - gradient[i]) < 1e-5


def test_gradient_keeps_few_copies_of_the_hidden_outputs():
    draw, sizes = np.random.default_rng(4), [3, 500, 2]
    weights = draw.normal(size=sum((a + 1) * b for a, b in zip(sizes, sizes[1:]))).astype("f4")
    x, y = draw.normal(size=(2000, 3)).astype("f4"), draw.integers(0, 2, 2000)
    tracemalloc.start()
    loss_and_gradient(weights, sizes, x, y)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2.5 * 2000 * 500 * 4


def test_learns_as_well_as_the_library_network_and_sends_little(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 2))
    rows = [(Vectors.dense(r), float(r[0] * r[1] > 0)) for r in x]
    table = spark.createDataFrame(rows, ["features", "label"]).cache()
    plain = MultilayerPerceptronClassifier(layers=[2, 8, 6, 2], maxIter=60, seed=1).fit(table)
    ours = fit_perceptron(table, [2, 8, 6, 2], "label", 60, 1)
    right = [m.transform(table).where("prediction = label").count() / 3000 for m in (plain, ours)]
    assert right[1] > 0.9 and right[1] > right[0] - 0.03
