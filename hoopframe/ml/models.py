"""Classifier workflows: fit on training rows, score every row, save models.

Each workflow is a ``Pipeline`` of (population scaler, assembler,
classifier), fitted on the training rows only, so the saved
``PipelineModel`` applies the training moments to any later table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.ml.network import fit_perceptron
from hoopframe.ml.scaling import fit_population_scaler

FOREST_TREES = 100
FOREST_DEPTH = 6
NET_HIDDEN = (64, 256, 1024, 64)
NET_ITERATIONS = 50
SVM_ITERATIONS = 100


def _stages(train: DataFrame, cols: Sequence[str]):
    scaler = fit_population_scaler(train, cols)
    assembler = VectorAssembler(inputCols=[f"{c}_Z" for c in cols], outputCol="features",
                                handleInvalid="keep")
    return [scaler, assembler]


def fit_forest(train: DataFrame, cols: Sequence[str], label: str = "LABEL",
               trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = 40) -> PipelineModel:
    """Random forest on standardized features (sqrt of features per split)."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                                maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    return Pipeline(stages=_stages(train, cols) + [rf]).fit(train)


def fit_logistic(train: DataFrame, cols: Sequence[str], label: str = "LABEL",
                 penalty: float = 0.1) -> PipelineModel:
    """Logistic regression with a ridge penalty, quick enough to fit once a season."""
    logistic = LogisticRegression(featuresCol="features", labelCol=label, regParam=penalty,
                                  standardization=False, maxIter=50)
    return Pipeline(stages=_stages(train, cols) + [logistic]).fit(train)


def fit_network(train: DataFrame, cols: Sequence[str], label: str = "LABEL",
                hidden: Sequence[int] = NET_HIDDEN, iterations: int = NET_ITERATIONS,
                seed: int = 42) -> PipelineModel:
    """Feed-forward network with the given hidden layers and a 2-way output."""
    prepare = PipelineModel(stages=_stages(train, cols))
    network = fit_perceptron(prepare.transform(train), [len(cols), *hidden, 2], label, iterations, seed)
    return PipelineModel(stages=[*prepare.stages, network])


def fit_linear_svm(train: DataFrame, cols: Sequence[str], c: float, label: str = "LABEL",
                   rows: int | None = None) -> PipelineModel:
    """Linear SVM with penalty ``c`` on hinge loss, as C * sum(hinge) + |w|²/2.

    MLlib minimizes mean(hinge) + regParam/2 |w|², so regParam = 1 / (c * n).
    """
    n = rows if rows is not None else train.count()
    svm = LinearSVC(featuresCol="features", labelCol=label, regParam=1.0 / (c * max(n, 1)),
                    standardization=False, maxIter=SVM_ITERATIONS, tol=1e-6)
    return Pipeline(stages=_stages(train, cols) + [svm]).fit(train)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("GAME_ID",),
          label: str = "LABEL") -> DataFrame:
    """Probability of class 1 and the thresholded prediction for every row."""
    out = model.transform(df)
    prob = vector_to_array("probability")[1]
    return out.select(*keep, prob.alias("PROBABILITY"),
                      (prob > F.lit(0.5)).cast("int").alias("PREDICTION"),
                      F.col(label).cast("int").alias("LABEL"))


def svm_scores(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("GAME_ID",),
               label: str = "LABEL") -> DataFrame:
    """Signed decision value and the 0/1 prediction of a linear SVM pipeline."""
    out = model.transform(df)
    margin = vector_to_array("rawPrediction")[1]
    return out.select(*keep, margin.alias("SCORE"),
                      (margin > F.lit(0.0)).cast("int").alias("PREDICTION"),
                      F.col(label).cast("int").alias("LABEL"))


def balanced_accuracy(scored: DataFrame, label: str = "LABEL",
                      prediction: str = "PREDICTION") -> float | None:
    """Mean of the two class recalls."""
    y, p = F.col(label), F.col(prediction)
    r = scored.agg(F.try_divide(F.count_if((y == 1) & (p == 1)), F.count_if(y == 1)).alias("a"),
                   F.try_divide(F.count_if((y == 0) & (p == 0)), F.count_if(y == 0)).alias("b")).first()
    if r["a"] is None or r["b"] is None:
        return None
    return (r["a"] + r["b"]) / 2


def balanced_accuracy_evaluator(label: str = "LABEL") -> BinaryClassificationEvaluator:
    """Area under ROC of the hard 0/1 prediction, which equals balanced accuracy."""
    return BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol=label,
                                         metricName="areaUnderROC")
