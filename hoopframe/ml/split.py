"""Seeded, repeatable splits and folds that depend only on the row key.

``randomSplit`` depends on partitioning; here a row's side comes from a hash
of the seed and its key, so reruns, repartitioning and other rows never
change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.ranking import positions


def key_uniform(key: str, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(seed ':' key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def train_test_split(df: DataFrame, key: str, test_fraction: float, seed: int = 42,
                     out: str = "SPLIT") -> DataFrame:
    """Tag each row 'test' when its key hashes below ``test_fraction``, else 'train'."""
    side = F.when(key_uniform(key, seed) < F.lit(test_fraction), "test").otherwise("train")
    return df.withColumn(out, side)


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int = 42,
                     out: str = "FOLD") -> DataFrame:
    """Assign folds 0..k-1 so that each label's rows are spread evenly.

    Rows of each label are ordered by their key hash and dealt round-robin;
    the order positions are computed slice by slice, never in one task.
    """
    h = (df.withColumn("_h", F.conv(F.substring(F.md5(F.concat(
        F.lit(f"fold{seed}:"), F.col(key).cast("string"))), 1, 12), 16, 10).cast("long")))
    ranked = positions(h, [label], "_h", out="_pos")
    return ranked.withColumn(out, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_h", "_pos")
