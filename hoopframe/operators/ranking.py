"""Distributed 0-based positions of sorted keys.

A global ``row_number`` over a whole table runs in a single task. Here the
keys are cut into ``buckets`` slices of about equally many rows, at
approximate quantiles, so that clustered ids spread as well as even ones; the
per-slice counts (a table of at most groups x buckets rows) give each
slice's starting offset, and a window inside each (group, slice) numbers
the keys. The result equals a global row number but every task only sorts
one slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def positions(df: DataFrame, group_cols: Sequence[str], key: str, out: str = "POSITION",
              buckets: int = 1024) -> DataFrame:
    """Add ``out``: the 0-based rank (long) of numeric ``key`` within its group,
    ordered ascending. Groups should be few (kinds, not entities). The quantiles
    are taken at once, so ``df`` is read when this is called; rows without a key
    come in a slice of their own, after the others."""
    group_cols = list(group_cols)
    if not group_cols:
        return positions(df.withColumn("_all", F.lit(0)), ["_all"], key, out, buckets).drop("_all")
    keyed = df.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(math.nan)))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(keyed.approxQuantile("_key", shares, 0.25 / buckets)))
    slices = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="_key", outputCol="_slice",
                        handleInvalid="keep")
    sliced = slices.transform(keyed).drop("_key")
    counts = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_slice",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group_cols, "_slice").orderBy(key)
    return (sliced.join(offsets, group_cols + ["_slice"])
            .withColumn(out, (F.col("_off") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_slice", "_off"))
