"""Fit thirteen distribution families per group and keep the one that fits best.

A group's values are first counted in a thousand equal intervals, where the rows lie,
so what reaches one task is bounded however many values a team has; figures that are
whole numbers or rounded lose nothing by it, very long tails some detail at the other
end. Each family's parameters then climb to
the greatest likelihood by damped Newton steps. The family whose density comes closest
to the group's histogram of a hundred bins wins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_KEYS = ["TEAM_ID", "FEATURE"]
_LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)
_INTERVALS = 1000


def _beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


#: Log density of each family in standard form, by y and up to two shapes, named as in
#: the scientific Python convention. Outside the support the result isn't finite.
LOG_DENSITY: dict[str, Callable[[np.ndarray, float, float], np.ndarray]] = {
    "norm": lambda y, a, b: -y * y / 2 - _LOG_SQRT_2PI,
    "t": lambda y, a, b: (math.lgamma((a + 1) / 2) - math.lgamma(a / 2) - 0.5 * math.log(a * math.pi)
                          - (a + 1) / 2 * np.log1p(y * y / a)),
    "f": lambda y, a, b: (a / 2 * math.log(a / b) - _beta(a / 2, b / 2) + (a / 2 - 1) * np.log(y)
                          - (a + b) / 2 * np.log1p(a * y / b)),
    "chi": lambda y, a, b: (a - 1) * np.log(y) - y * y / 2 - (a / 2 - 1) * math.log(2) - math.lgamma(a / 2),
    "cosine": lambda y, a, b: np.where(np.abs(y) < math.pi, np.log1p(np.cos(y)), -np.inf) - math.log(2 * math.pi),
    "alpha": lambda y, a, b: (np.where(y > 0, -(a - 1 / y) ** 2 / 2 - 2 * np.log(y), -np.inf) - _LOG_SQRT_2PI
                              - math.log(0.5 * math.erfc(-a / math.sqrt(2)))),
    "beta": lambda y, a, b: (a - 1) * np.log(y) + (b - 1) * np.log1p(-y) - _beta(a, b),
    "gamma": lambda y, a, b: (a - 1) * np.log(y) - y - math.lgamma(a),
    "dgamma": lambda y, a, b: (a - 1) * np.log(np.abs(y)) - np.abs(y) - math.lgamma(a) - math.log(2),
    "dweibull": lambda y, a, b: (a - 1) * np.log(np.abs(y)) - np.abs(y) ** a + math.log(a / 2),
    "maxwell": lambda y, a, b: 2 * np.log(y) - y * y / 2 + 0.5 * math.log(2 / math.pi),
    "pareto": lambda y, a, b: np.where(y >= 1, math.log(a) - (a + 1) * np.log(y), -np.inf),
    "fisk": lambda y, a, b: math.log(a) + (a - 1) * np.log(y) - 2 * np.log1p(y ** a),
}
FAMILIES = list(LOG_DENSITY)
SHAPES = {"norm": 0, "cosine": 0, "maxwell": 0, "f": 2, "beta": 2}  # one shape elsewhere
_CENTRED = {"norm", "t", "cosine"}   # any location
_MIRRORED = {"dgamma", "dweibull"}   # around the mean; elsewhere values lie above the location


def density(family: str, x: np.ndarray, a: float, b: float, loc: float, scale: float) -> np.ndarray:
    """Density of a family at ``x``, 0 outside its support."""
    with np.errstate(all="ignore"):
        found = np.exp(LOG_DENSITY[family]((x - loc) / scale, a, b)) / scale
    return np.where(np.isfinite(found), found, 0.0)


def _climb(height: Callable[[np.ndarray], float], at: np.ndarray, steps: int = 60, width: float = 1e-3) -> np.ndarray:
    """The parameters near ``at`` where ``height`` is greatest, by damped Newton steps."""
    n, best, damping = len(at), height(at), 1e-3
    moves = np.eye(n) * width
    for _ in range(steps):
        up, down = [height(at + m) for m in moves], [height(at - m) for m in moves]
        slope = (np.array(up) - down) / (2 * width)
        bend = np.diag((np.array(up) + down - 2 * best) / width ** 2)
        for i in range(n):
            for k in range(i):
                both = height(at + moves[i] + moves[k]) - up[i] - up[k] + best
                bend[i, k] = bend[k, i] = both / width ** 2
        if not (np.isfinite(slope).all() and np.isfinite(bend).all()):
            return at
        curvature, axes = np.linalg.eigh(-bend)
        while damping < 1e9:
            step = axes @ ((axes.T @ slope) / (np.abs(curvature) + damping))
            step *= min(1.0, 1.0 / max(np.abs(step).max(), 1e-300))
            reached = height(at + step)
            if reached > best:
                break
            damping *= 4
        else:
            return at
        at, gain, best, damping = at + step, reached - best, reached, max(damping / 8, 1e-9)
        if gain < 1e-10:
            break
    return at


def fit_family(family: str, x: np.ndarray, weight: np.ndarray) -> tuple[float, float, float, float]:
    """Shapes ``a`` and ``b``, location and scale of the greatest likelihood.

    All but the location are searched as logarithms, so they stay positive. Where values
    lie above the location, it is searched as their distance from it, which stays above half an
    interval: nearer, some likelihoods grow without end.
    """
    low, high, mean = x.min(), x.max(), np.average(x, weights=weight)
    spread, share = math.sqrt(np.average((x - mean) ** 2, weights=weight)), weight / weight.sum()
    nearest, shapes = (high - low) / (2 * _INTERVALS), SHAPES.get(family, 1)

    def parameters(p: np.ndarray) -> tuple[float, float, float, float]:
        a, b = [*np.exp(p[:shapes]), 1.0, 1.0][:2]
        if family in _CENTRED:
            return a, b, mean + spread * p[-2], spread * math.exp(p[-1])
        if family in _MIRRORED:
            return a, b, mean, spread * math.exp(p[-1])
        below = nearest + spread * math.exp(p[-2])
        if family == "pareto":  # its density is greatest where values begin
            return a, b, low - below, below
        if family == "beta":
            return a, b, low - below, high - low + below + nearest + spread * math.exp(p[-1])
        return a, b, low - below, spread * math.exp(p[-1])

    def height(p: np.ndarray) -> float:
        if np.abs(p).max() > 20:
            return -math.inf
        a, b, loc, scale = parameters(p)
        y = (x - loc) / scale
        if family in _MIRRORED:  # a value at the centre itself counts as half an interval off
            y = np.maximum(np.abs(y), nearest / scale)
        found = float(share @ LOG_DENSITY[family](y, a, b)) - math.log(scale)
        return found if math.isfinite(found) else -math.inf

    starts = [[1.0] * shapes + [0.0, s] for s in (0.0, 1.0, -1.0)]
    if family not in _CENTRED | _MIRRORED:
        starts += [[2.0] * shapes + [1.0, s] for s in (0.0, -1.0)]
    with np.errstate(all="ignore"):
        start = max((np.array(s) for s in starts), key=height)
        return parameters(_climb(height, start))


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    """All families fitted to one group's counted intervals."""
    x, n, place = rows["x"].to_numpy(), rows["n"].to_numpy("f8"), rows["place"].to_numpy()
    low, high = rows["lo"].iloc[0], rows["hi"].iloc[0]
    bins = np.bincount(place * 100 // _INTERVALS, n, 100) / (n.sum() * (high - low) / 100)
    centres = low + (np.arange(100) + 0.5) * (high - low) / 100
    out = []
    for family in FAMILIES:
        a, b, loc, scale = fit_family(family, x, n)
        sse = float(((density(family, centres, a, b, loc, scale) - bins) ** 2).sum())
        shapes = SHAPES.get(family, 1)
        out.append((family, int(n.sum()), sse, a if shapes else None, b if shapes > 1 else None, loc, scale))
    found = pd.DataFrame(out, columns=["FAMILY", "N", "SSE", "A", "B", "LOC", "SCALE"]).astype({"A": "f8", "B": "f8"})
    return pd.concat([rows[_KEYS].iloc[[0] * len(out)].reset_index(drop=True), found], axis=1)


def fit_families(values: DataFrame) -> DataFrame:
    """Greatest-likelihood parameters of every family per team and feature, with the
    squared error of its density against the 100-bin histogram.

    Groups whose values are all equal have no density and are left out.
    """
    ends = (values.groupBy(*_KEYS).agg(F.min("VALUE").alias("lo"), F.max("VALUE").alias("hi"))
            .where(F.col("hi") > F.col("lo")))
    place = F.least(F.floor((F.col("VALUE") - F.col("lo")) / (F.col("hi") - F.col("lo")) * _INTERVALS), F.lit(_INTERVALS - 1))
    counted = (values.join(ends, _KEYS).groupBy(*_KEYS, "lo", "hi", place.cast("int").alias("place"))
               .agg(F.count("VALUE").alias("n"), F.avg("VALUE").alias("x")).where(F.col("n") > 0))
    group = ", ".join(f"{c} {values.schema[c].dataType.simpleString()}" for c in _KEYS)
    return counted.groupBy(*_KEYS).applyInPandas(
        _fit_group, f"{group}, FAMILY string, N long, SSE double, A double, B double, LOC double, SCALE double")


def best_fit(values: DataFrame) -> DataFrame:
    """Per group, the family whose density best matches the density histogram.

    Output: TEAM_ID, FEATURE, FAMILY, N, SSE and PARAMS (a map of the
    family's shape parameters, loc and scale). Equal errors go to the family name.
    """
    w = Window.partitionBy(*_KEYS).orderBy("SSE", "FAMILY")
    best = (fit_families(values).where(~F.isnan("SSE"))
            .withColumn("_r", F.row_number().over(w)).where("_r = 1"))
    params = F.map_filter(F.create_map(F.lit("a"), F.nanvl("A", F.lit(None).cast("double")), F.lit("b"), F.nanvl("B", F.lit(None).cast("double")),
                                       F.lit("loc"), F.col("LOC"), F.lit("scale"), F.col("SCALE")),
                          lambda k, v: v.isNotNull())
    return best.select(*_KEYS, "FAMILY", "N", "SSE", params.alias("PARAMS"))
