"""Standardization with population moments, as a saveable pipeline stage.

MLlib's ``StandardScaler`` divides by the sample deviation; the feature
workflows here use the population deviation of the training rows. The
fitted moments become a ``SQLTransformer`` statement, so the scaler is saved
and loaded with the rest of a ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.stats import moments_of


def fit_population_scaler(train: DataFrame, cols: Sequence[str], suffix: str = "_Z",
                          fill_null: bool = True) -> SQLTransformer:
    """Learn mean and population deviation of each column on ``train`` (nulls
    counted as 0 when ``fill_null``) and return a stage that adds
    ``{col}{suffix}`` = (x - mean) / std to any table (0 for a constant column)."""
    base = train
    if fill_null:
        base = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                              for c in cols])
    moments = moments_of(base, cols)
    exprs = []
    for c in cols:
        m, s = moments[c]
        x = f"coalesce(CAST(`{c}` AS DOUBLE), 0D)" if fill_null else f"CAST(`{c}` AS DOUBLE)"
        if m is None or not s:
            exprs.append(f"CAST(0 AS DOUBLE) AS `{c}{suffix}`")
        else:
            exprs.append(f"({x} - ({float(m)!r}D)) / ({float(s)!r}D) AS `{c}{suffix}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")
