"""Vector searches against brute force, with absent, odd and repeated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopframe.llm import exact_search, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(3).standard_normal((900, 16)) * 0.2
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [float("nan")] * 16), (2002, [None] * 16), (2003, [])]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute(x, query, k):
    scores = x @ x[query]
    return [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:k]


def test_the_best_products_are_exact(vectors):
    x, table = vectors
    found = exact_search.top_products(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(x * 256)
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (q, i, int(whole[q] @ whole[i])) for q in range(0, 900, 50) for i in brute(whole, q, 5)]


def test_most_neighbours_are_found(vectors):
    x, table = vectors
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    near = {}
    for r in found:
        near.setdefault(r.query_id, set()).add(r.vec_id)
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id])
    assert np.mean([len(near[q] & set(brute(x, q, 20))) / 20 for q in range(0, 900, 20)]) >= 0.9


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert exact_search.top_products(table, F.col("vec_id") == 0).collect() == [(0, 1, 1, 256 * 128)]
    assert exact_search.top_products(table.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_every_query_gets_as_many_neighbours_as_there_are(spark):
    """Ten vectors in all directions: each query has nine others, and twenty are asked for."""
    x = np.random.default_rng(6).standard_normal((10, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") >= 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, int(i)) for q in range(10) for i in brute(x, q, 20)]


def test_long_vectors_are_found_at_wide_angles(spark):
    draw = np.random.default_rng(7)
    x = draw.standard_normal((1500, 16)) * draw.lognormal(0.0, 0.5, (1500, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    near = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(near[q] & set(map(int, brute(x, q, 20)))) / 20 for q in range(0, 1500, 20)]) >= 0.9
