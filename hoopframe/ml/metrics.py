"""Classification metrics from confusion counts, in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def threshold(prob_col: str = "PROBABILITY", t: float = 0.5):
    """1 when the probability is strictly above ``t``, else 0."""
    return (F.col(prob_col) > F.lit(t)).cast("int")


def confusion_metrics(scored: DataFrame, label: str = "LABEL",
                      prediction: str = "PREDICTION") -> DataFrame:
    """TP, FP, FN, TN, accuracy, positive-class F1 and balanced accuracy.

    A ratio with a zero denominator is null.
    """
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(F.count_if((y == 1) & (p == 1)).alias("TP"),
                   F.count_if((y == 0) & (p == 1)).alias("FP"),
                   F.count_if((y == 1) & (p == 0)).alias("FN"),
                   F.count_if((y == 0) & (p == 0)).alias("TN"))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("TP", "FP", "FN", "TN"))
    return c.select(
        "TP", "FP", "FN", "TN",
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("ACCURACY"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("F1"),
        ((F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2).alias("BALANCED_ACCURACY"))
