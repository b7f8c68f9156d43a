"""Exact top-k search over quantised vectors by descending impact.

A vector's components are whole numbers, its impacts. Within a block of rows,
the postings are cut into segments by the size of the impact, and a query adds
up the segments from the largest impacts down. What is still to come is bounded:
by the smaller of the query's weight times the largest impact left, and of the
product of both lengths. A query stops only once that bound proves that no other
row can reach its k-th score; all rows that still can are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.tables import corpus_table
from hoopframe.llm.vectors import best_of, search, usable

SEGMENTS = 6


def impact_ordered(k: int):
    """The search within one block, for ``vectors.search``."""

    def find(own: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> tuple:
        size = np.abs(rows)
        edges = np.unique(np.quantile(size, np.linspace(0, 1, SEGMENTS + 1)[1:-1]).astype(np.int64))[::-1]
        weight, length = np.abs(queries).sum(1), np.sqrt((queries ** 2).sum(1))
        same = own[:, None] == ids
        so_far = np.zeros((len(queries), len(rows)))
        open_, members, above = np.arange(len(queries)), {}, np.inf
        for edge in [*edges, -1]:
            segment = np.where((size > edge) & (size <= above), rows, 0.0)
            so_far[open_] += queries[open_] @ segment.T
            above = edge
            rest = np.sqrt((np.where(size <= edge, rows, 0.0) ** 2).sum(1))
            bound = np.minimum(weight[open_, None] * max(edge, 0), length[open_, None] * rest)
            least, most = so_far[open_] - bound, so_far[open_] + bound
            least[same[open_]] = most[same[open_]] = -np.inf
            kth = np.partition(least, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            possible = (most >= kth[:, None] - 0.5) & (most > -np.inf)
            # Proven for a query once few rows remain possible; these are scored in full.
            proven = (possible.sum(1) <= 8 * k) | (edge < 0)
            for i in np.flatnonzero(proven):
                members[open_[i]] = np.flatnonzero(possible[i])
            open_ = open_[~proven]
            if not len(open_):
                break
        q, n, score = [], [], []
        for i, places in members.items():
            exact = rows[places] @ queries[i]
            best = best_of(ids[places], exact, k)
            q += [i] * len(best)
            n += places[best].tolist()
            score += exact[best].tolist()
        return np.array(q, np.int64), np.array(n, np.int64), np.array(score, float)

    return find


def top_products(vectors: DataFrame, is_query, k: int = 5, levels: int = 256) -> DataFrame:
    """For each query row its ``k`` largest integer inner products with other rows.

    Components are quantised to ``floor(levels * x)``. Vectors that are absent,
    empty or hold a component that is absent or not finite take no part; with
    fewer rows than ``k``, all are returned.
    """
    whole = usable(vectors, zero=True).select(
        "vec_id", F.transform("v", lambda x: F.floor(x * levels).cast("double")).alias("v"))
    return search(whole, is_query, k, impact_ordered(k)).withColumn("score", F.col("score").cast("long"))


def quantised_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by quantised inner product for every fiftieth vector."""
    return top_products(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
