"""Per-team value distributions: normal fits, density histograms and
seeded synthetic draws. Groups are (team, feature); every statistic is a
grouped aggregate that combines map-side, so a team holding many games
never lands in one task as raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def team_feature_values(games: DataFrame, features: Sequence[str]) -> DataFrame:
    """Stack games into (TEAM_ID, FEATURE, VALUE) rows, one per side and
    feature, skipping null values."""
    sides = []
    for side in ("HOME", "AWAY"):
        sides.append(F.struct(F.col(f"{side}_TEAM_ID").alias("TEAM_ID"),
                              *[F.col(f"{side}_{f}").cast("double").alias(f) for f in features]))
    rows = games.select(F.inline(F.array(*sides)))
    long = rows.select("TEAM_ID", F.inline(F.array(*[
        F.struct(F.lit(f).alias("FEATURE"), F.col(f).alias("VALUE")) for f in features])))
    return long.where(F.col("VALUE").isNotNull() & ~F.isnan("VALUE"))


def fit_normal(values: DataFrame) -> DataFrame:
    """Maximum-likelihood normal per group: mean and population deviation."""
    return values.groupBy("TEAM_ID", "FEATURE").agg(
        F.lit("norm").alias("FAMILY"), F.count(F.lit(1)).alias("N"),
        F.avg("VALUE").alias("LOC"), F.stddev_pop("VALUE").alias("SCALE"))


def density_histogram(values: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width density histogram per group, empty bins included.

    Groups with a single distinct value have no width and give no rows. The
    maximum value falls in the last bin.
    """
    stats = (values.groupBy("TEAM_ID", "FEATURE")
             .agg(F.min("VALUE").alias("_lo"), F.max("VALUE").alias("_hi"),
                  F.count(F.lit(1)).alias("_n"))
             .where(F.col("_hi") > F.col("_lo"))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    bin_of = F.least(F.floor((F.col("VALUE") - F.col("_lo")) / F.col("_w")),
                     F.lit(bins - 1)).cast("int")
    counts = (values.join(stats, ["TEAM_ID", "FEATURE"])
              .groupBy("TEAM_ID", "FEATURE", bin_of.alias("BIN"))
              .agg(F.count(F.lit(1)).alias("COUNT")))
    grid = stats.withColumn("BIN", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, ["TEAM_ID", "FEATURE", "BIN"], "left")
    cnt = F.coalesce(F.col("COUNT"), F.lit(0)).cast("long")
    return out.select(
        "TEAM_ID", "FEATURE", "BIN",
        (F.col("_lo") + F.col("BIN") * F.col("_w")).alias("LOW"),
        (F.col("_lo") + (F.col("BIN") + 1) * F.col("_w")).alias("HIGH"),
        cnt.alias("COUNT"),
        (cnt / (F.col("_n") * F.col("_w"))).alias("DENSITY"))


def _uniform(seed: int, *parts: Column) -> Column:
    """A number in (0, 1) from a 64-bit hash of the seed and the row's keys."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def sample_normal_rows(fits: DataFrame, features: Sequence[str], n: int, seed: int) -> DataFrame:
    """``n`` synthetic rows per team having a fit for every feature.

    Each value is an independent normal draw by Box-Muller from two uniforms
    hashed from (seed, team, draw, feature), so the rows depend only on the
    seed and the fits, never on partitioning.
    """
    wide = (fits.groupBy("TEAM_ID").pivot("FEATURE", list(features))
            .agg(F.first(F.struct("LOC", "SCALE"))))
    complete = wide.where(F.greatest(*[F.col(f).isNull() for f in features]) == F.lit(False))
    draws = complete.withColumn("DRAW", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    cols = []
    for i, f in enumerate(features):
        u1 = _uniform(seed, F.col("TEAM_ID"), F.col("DRAW"), F.lit(2 * i))
        u2 = _uniform(seed, F.col("TEAM_ID"), F.col("DRAW"), F.lit(2 * i + 1))
        z = F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
        cols.append((F.col(f"`{f}`.LOC") + F.col(f"`{f}`.SCALE") * z).alias(f))
    return draws.select("TEAM_ID", F.col("DRAW").cast("int").alias("DRAW"), *cols)
