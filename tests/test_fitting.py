"""Distribution fits: densities integrate to one, histograms and samples obey their laws."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopframe.operators.distributions import density_histogram, fit_normal, sample_normal_rows
from hoopframe.operators.fitting import FAMILIES, best_fit, density, fit_families, fit_family


def values(spark, n=400, seed=2):
    rnd = random.Random(seed)
    rows = [(1, "AST", rnd.gauss(24, 4)) for _ in range(n)]
    rows += [(1, "FG_PCT", rnd.betavariate(9, 11)) for _ in range(n)]
    rows += [(2, "AST", rnd.gammavariate(5, 2)) for _ in range(n)]
    rows += [(3, "REB", 40.0)] * 5                    # constant: no histogram, no fit
    return spark.createDataFrame(rows, "TEAM_ID long, FEATURE string, VALUE double")


PLANTED = {"norm": (1, 1, 24, 4), "t": (4, 1, 3, 2), "f": (8, 12, 0, 3), "chi": (5, 1, 1, 2), "cosine": (1, 1, 10, 2),
           "alpha": (3, 1, 0, 5), "beta": (4, 6, 0, 1), "gamma": (5, 1, 2, 2), "dgamma": (3, 1, 10, 1),
           "dweibull": (2.5, 1, 10, 2), "maxwell": (1, 1, 3, 2), "pareto": (3, 1, -1, 2), "fisk": (4, 1, 1, 3)}


def drawn(family, n=20_000):
    """Values of a family, by inverting its summed density on a fine grid."""
    a, b, loc, scale = PLANTED[family]
    x = loc + scale * np.concatenate([np.linspace(-30, 30, 120_001), np.geomspace(30.001, 3000, 20_000)])
    mass = np.cumsum(density(family, x, a, b, loc, scale) * np.gradient(x))
    assert mass[-1] == pytest.approx(1.0, abs=0.01), family
    return np.interp((np.arange(n) + 0.5) / n, mass / mass[-1], x)


@pytest.mark.parametrize("family", FAMILIES)
def test_densities_sum_to_one_and_planted_parameters_are_found(family):
    x = drawn(family)
    x = x[x <= np.quantile(x, 0.9999)]
    low, high = x.min(), x.max()
    place = np.minimum((x - low) / (high - low) * 1000, 999).astype(int)
    n, total = np.bincount(place, minlength=1000), np.bincount(place, x, 1000)
    found = fit_family(family, total[n > 0] / n[n > 0], n[n > 0].astype(float))
    grid = np.linspace(low, high, 20_001)
    apart = np.abs(density(family, grid, *found) - density(family, grid, *PLANTED[family])).sum() * (grid[1] - grid[0]) / 2
    assert apart < 0.05
    if family not in ("alpha", "pareto", "f"):  # much the same density from other shapes and locations
        assert found[3] == pytest.approx(PLANTED[family][3], rel=0.1)
        assert found[0] == pytest.approx(PLANTED[family][0], rel=0.15)


def test_best_fit_picks_a_fitted_family(spark):
    best = {(r["TEAM_ID"], r["FEATURE"]): r for r in best_fit(values(spark)).collect()}
    assert (3, "REB") not in best
    assert best[(1, "AST")]["FAMILY"] in {"norm", "t", "cosine", "dweibull", "dgamma", "gamma", "beta", "chi", "f"}
    assert set(best[(1, "AST")]["PARAMS"]) >= {"loc", "scale"}


def test_every_family_is_fitted_to_every_group_that_varies(spark):
    fits = fit_families(values(spark)).collect()
    assert sorted((r["TEAM_ID"], r["FEATURE"], r["FAMILY"]) for r in fits) == sorted(
        (*group, family) for group in ((1, "AST"), (1, "FG_PCT"), (2, "AST")) for family in FAMILIES)
    assert all(r["SCALE"] > 0 and math.isfinite(r["SSE"]) and r["N"] == 400 for r in fits)


def test_histogram_law(spark):
    h = density_histogram(values(spark))
    sums = h.groupBy("TEAM_ID", "FEATURE").agg(
        F.sum(F.col("DENSITY") * (F.col("HIGH") - F.col("LOW"))).alias("s"), F.count(F.lit(1)).alias("bins"))
    for r in sums.collect():
        assert r["s"] == pytest.approx(1.0) and r["bins"] == 100
    assert h.where("TEAM_ID = 3").count() == 0


def test_samples_match_fits(spark):
    fits = fit_normal(values(spark).where("TEAM_ID = 1"))
    features = ["AST", "FG_PCT"]
    s = sample_normal_rows(fits, features, 2000, seed=42)
    again = sample_normal_rows(fits, features, 2000, seed=42).repartition(3)
    assert sorted(s.collect()) == sorted(again.collect())
    stats = s.agg(F.avg("AST"), F.stddev_pop("AST"), F.avg("FG_PCT"), F.stddev_pop("FG_PCT")).first()
    f = {r["FEATURE"]: r for r in fits.collect()}
    assert abs(stats[0] - f["AST"]["LOC"]) < 4 * f["AST"]["SCALE"] / math.sqrt(2000)
    assert stats[1] == pytest.approx(f["AST"]["SCALE"], rel=0.1)
    assert abs(stats[2] - f["FG_PCT"]["LOC"]) < 4 * f["FG_PCT"]["SCALE"] / math.sqrt(2000)
