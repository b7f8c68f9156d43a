"""Approximate nearest neighbours by multiprobe p-stable hashing.

Several tables hash a vector by its projections on random directions, cut into
slots of equal width. Near vectors often fall just beyond a slot's border, so a
query also visits perturbed buckets, those first whose borders it is closest to.
The candidates of all tables are merged and ranked by the exact inner product of
the original vectors. The index is built within blocks of rows, which bounds it
however many rows share a bucket.

Buckets follow directions, nearness is the inner product. So that long vectors are met
as often as their products deserve, rows get one more component that brings all of a
block to the same length; queries have none there. A query that meets fewer rows of a block than it asks
for is compared with all of them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.tables import corpus_table
from hoopframe.llm.vectors import best_of, search, usable

TABLES = 16
HASHES = 8
SLOT_WIDTH = 1.8
PROBES = 120


@lru_cache(maxsize=4)
def directions(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and offsets of all tables, the same in every task."""
    draw = np.random.default_rng(11)
    planes, offsets = draw.standard_normal((TABLES, HASHES, width)), draw.random((TABLES, HASHES))
    return np.concatenate([planes, draw.standard_normal((TABLES, HASHES, 1))], axis=2) / SLOT_WIDTH, offsets


@lru_cache(maxsize=1)
def perturbations() -> list[tuple[int, ...]]:
    """Sets of steps over slot borders, by their expected cost.

    Step ``i`` crosses the border that is ``i``-th closest; of ``2 * HASHES``
    borders, ``i`` and ``2 * HASHES - 1 - i`` belong to the same projection.
    """
    count = 2 * HASHES
    cost = [(i + 1) * (i + 2) if i < HASHES else 4 * (HASHES + 1) * (HASHES + 2) * (1 - (count - i) / (HASHES + 1)
            + (count - i) * (count - i + 1) / (4 * (HASHES + 1) * (HASHES + 2))) for i in range(count)]
    sets = [c for n in range(HASHES + 1) for c in combinations(range(count), n)
            if not any(count - 1 - i in c for i in c)]
    return sorted(sets, key=lambda c: (sum(cost[i] for i in c), c))[:PROBES]


def _bucket(slots: np.ndarray) -> np.ndarray:
    code = np.zeros(slots.shape[:-1], np.int64)
    for k in range(HASHES):
        code = code * 1_000_003 + slots[..., k]
    return code


def probed(k: int):
    """The search within one block, for ``vectors.search``."""

    def find(own: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> tuple:
        planes, offsets = directions(rows.shape[1])
        lengths, sizes = (np.sqrt((x ** 2).sum(1, keepdims=True)) for x in (rows, queries))
        longest = lengths.max()
        near_rows = np.hstack([rows, np.sqrt(np.maximum(longest ** 2 - lengths ** 2, 0.0))]) / longest
        near_queries = np.hstack([queries / sizes, np.zeros_like(sizes)])
        candidate = np.zeros((len(queries), len(rows)), bool)
        for plane, offset in zip(planes, offsets):
            buckets, of_row = np.unique(_bucket(np.floor(near_rows @ plane.T + offset).astype(np.int64)), return_inverse=True)
            visited = np.zeros((len(queries), len(buckets)), bool)
            place = near_queries @ plane.T + offset
            slots = np.floor(place).astype(np.int64)
            below = place - slots
            borders = np.argsort(np.hstack([below, 1 - below]), axis=1, kind="stable")
            for steps in perturbations():
                moved = slots.copy()
                for i in steps:
                    border = borders[:, i]
                    moved[np.arange(len(moved)), border % HASHES] += np.where(border < HASHES, -1, 1)
                wanted = _bucket(moved)
                at = np.minimum(np.searchsorted(buckets, wanted), len(buckets) - 1)
                met = np.flatnonzero(buckets[at] == wanted)
                visited[met, at[met]] = True
            candidate |= visited[:, of_row]
        others = own[:, None] != ids
        candidate &= others
        short = candidate.sum(1) < k
        candidate[short] = others[short]
        # One product serves all candidates; those near the k-th place are then summed alike, so that equal vectors tie.
        products = np.where(candidate, queries @ rows.T, -np.inf)
        last = max(0, len(rows) - k)
        least = np.maximum(np.partition(products, last, axis=1)[:, last] - 1e-9, np.finfo(float).min)
        q, n, score = [], [], []
        for i in range(len(queries)):
            places = np.flatnonzero(products[i] >= least[i])
            exact = (rows[places] * queries[i]).sum(1)
            best = best_of(ids[places], exact, k)
            q += [i] * len(best)
            n += places[best].tolist()
            score += exact[best].tolist()
        return np.array(q, np.int64), np.array(n, np.int64), np.array(score, float)

    return find


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each query row about its ``k`` largest inner products with other rows, always
    ``k`` of them, or all rows if there are fewer.

    Vectors that are absent, empty, zero or hold a component that is absent or
    not finite take no part.
    """
    return search(usable(vectors, zero=False), is_query, k, probed(k))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one."""
    return nearest(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
