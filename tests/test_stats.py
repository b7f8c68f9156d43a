"""Statistics: moments, z-scores, correlations, Gram products, audits, ranks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hoopframe.operators.ranking import positions
from hoopframe.operators.stats import (
    column_moments, correlation_matrix, feature_gram, null_audit, zscore,
)


def test_moments_and_zscore(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None)],
                               "x double, c double, n double")
    m = {r["FEATURE"]: r for r in column_moments(df, ["x", "c", "n"]).collect()}
    assert m["x"]["N"] == 3 and m["x"]["MEAN"] == 2 and m["x"]["STD"] == pytest.approx(math.sqrt(2 / 3))
    assert m["c"]["STD"] == 0 and m["n"]["N"] == 0 and m["n"]["MEAN"] is None
    z = [r["x"] for r in zscore(df, ["x", "c"]).orderBy("x").collect()]
    assert z == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert all(r["c"] is None for r in zscore(df, ["x", "c"]).collect())


def test_correlation_pairwise_deletion(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 1.0), (3.0, 7.0, 1.0), (9.0, None, 1.0)],
                               "a double, b double, k double")
    got = {(r["COL_A"], r["COL_B"]): r for r in correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert got[("a", "b")]["R"] == pytest.approx(0.993399, abs=1e-6) and got[("a", "b")]["N"] == 3
    assert got[("b", "a")]["R"] == got[("a", "b")]["R"]
    assert got[("a", "a")]["R"] == pytest.approx(1.0) and got[("a", "a")]["N"] == 4
    assert got[("a", "k")]["R"] is None and got[("k", "k")]["R"] is None


def test_correlation_matches_brute_force(spark):
    rnd = random.Random(5)
    data = [tuple(None if rnd.random() < 0.2 else rnd.gauss(100, 15) for _ in range(3)) for _ in range(300)]
    df = spark.createDataFrame(data, "a double, b double, c double").repartition(7)
    got = {(r["COL_A"], r["COL_B"]): r["R"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            pairs = [(r[i], r[j]) for r in data if r[i] is not None and r[j] is not None]
            mx = sum(p[0] for p in pairs) / len(pairs)
            my = sum(p[1] for p in pairs) / len(pairs)
            sxy = sum((p[0] - mx) * (p[1] - my) for p in pairs)
            sxx = sum((p[0] - mx) ** 2 for p in pairs)
            syy = sum((p[1] - my) ** 2 for p in pairs)
            assert got[(x, y)] == pytest.approx(sxy / math.sqrt(sxx * syy), abs=1e-9)


def test_gram_divides_by_column_count(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0), (5.0, None)], "a double, b double")
    g = {(r["COL_A"], r["COL_B"]): r["VALUE"] for r in feature_gram(df, ["a", "b"]).collect()}
    assert g[("a", "a")] == pytest.approx(35 / 2) and g[("a", "b")] == pytest.approx(14 / 2)
    assert g[("b", "a")] == g[("a", "b")] and g[("b", "b")] == pytest.approx(20 / 2)


def test_null_audit_counts_nan_not_empty(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, None), (None, "x")], "d double, s string")
    got = {r["COLUMN_NAME"]: r for r in null_audit(df, "t").collect()}
    assert got["d"]["MISSING"] == 2 and got["s"]["MISSING"] == 1 and got["s"]["ROWS"] == 3
    assert got["d"]["ANY_MISSING"]


def test_positions_equal_global_rank(spark):
    rnd = random.Random(11)
    keys = rnd.sample(range(10 ** 9), 500)
    df = spark.createDataFrame([("k1" if i % 3 else "k2", k) for i, k in enumerate(keys)],
                               "KIND string, KEY_ID long")
    got = positions(df, ["KIND"], "KEY_ID", buckets=16).collect()
    for kind in ("k1", "k2"):
        mine = sorted((r["KEY_ID"], r["POSITION"]) for r in got if r["KIND"] == kind)
        assert [p for _, p in mine] == list(range(len(mine)))


def test_positions_of_clustered_repeated_and_absent_keys(spark):
    keys = [*range(3000), 10 ** 12, 10 ** 12 + 1, None]
    df = spark.createDataFrame([(k,) for k in keys], "KEY_ID long")
    got = {r["KEY_ID"]: r["POSITION"] for r in positions(df, [], "KEY_ID", buckets=32).collect()}
    assert got == {k: i for i, k in enumerate(keys)}
    assert positions(df.limit(0), [], "KEY_ID").count() == 0
    same = positions(spark.createDataFrame([(7,)] * 5, "KEY_ID long"), [], "KEY_ID").collect()
    assert sorted(r["POSITION"] for r in same) == list(range(5))
