"""Vectors in blocks, so that queries meet all rows without a row for each pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hoopframe.llm.tables import stored

NEIGHBOURS = (T.StructType().add("query_id", T.LongType()).add("vec_id", T.LongType()).add("score", T.DoubleType()))


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """``vec_id, v`` of the rows whose vector has values, all of them finite; with ``zero``, also zero vectors.

    A repeated id counts once.
    """
    v = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(F.col("vec_id").cast("long"), v.alias("v"))
    kept = kept.where((F.size("v") > 0) & ~F.exists("v", bad))
    if not zero:
        kept = kept.where(F.exists("v", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.min("v").alias("v"))


def matrix(rows: list) -> np.ndarray:
    return np.array([np.asarray(x, dtype=float) for x in rows])


def _packed(rows: DataFrame, name: str, block_rows: int, count: int) -> DataFrame:
    """One row for each block of about ``block_rows`` vectors of equal length: ids, and vectors as an array."""
    blocks = max(1, -(-count // block_rows))
    return (rows.withColumn("size", F.size("v")).groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name))
            .agg(F.sort_array(F.collect_list(F.struct("vec_id", "v"))).alias(f"{name}_rows")))


def search(vectors: DataFrame, is_query: Column, k: int, in_block: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple],
           row_block: int = 8192, query_block: int = 512) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id, rank, vec_id, score``.

    Rows and queries are packed into blocks, every block of queries is sent to
    every block of rows of equal length, and ``in_block(query_ids, queries,
    row_ids, rows)`` returns the best pairs in there (places of queries and of
    rows, scores). Equal scores are ordered by id, and a query never finds itself.
    """
    spark = vectors.sparkSession
    vectors = stored(spark, vectors, "vectors")
    queries = vectors.where(is_query)
    rows = _packed(vectors, "rows", row_block, vectors.count())
    asked = _packed(queries, "asked", query_block, queries.count())

    def find(batches):
        for batch in batches:
            for asked_rows, there in zip(batch["asked_rows"], batch["rows_rows"]):
                ids, own = (np.array([r["vec_id"] for r in part], np.int64) for part in (there, asked_rows))
                q, n, score = in_block(own, matrix([r["v"] for r in asked_rows]), ids, matrix([r["v"] for r in there]))
                yield pd.DataFrame({"query_id": own[q], "vec_id": ids[n], "score": score})

    pairs = rows.join(asked, "size").repartition(F.col("size"), F.col("rows"), F.col("asked")).select("asked_rows", "rows_rows")
    found = pairs.mapInPandas(find, NEIGHBOURS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, equal ones by the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]
