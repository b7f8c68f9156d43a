"""Connected groups of a table of links, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.tables import stored


def _stars(links: DataFrame, all_sides: bool) -> DataFrame:
    """One step towards stars: neighbours of a node are linked to its smallest one.

    With ``all_sides`` a node hands over its larger neighbours, else its smaller
    ones and itself. Either keeps every group connected.
    """
    near = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if all_sides
            else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    if all_sides:
        moved = joined.where(F.col("b") > F.col("a")).select("b", F.col("least").alias("to"))
    else:
        moved = joined.select("b", F.col("least").alias("to")).unionByName(
            least.select(F.col("a").alias("b"), F.col("least").alias("to")))
    return moved.where(F.col("b") != F.col("to")).select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()


def groups_of(links: DataFrame) -> DataFrame:
    """``id, group`` of every node of ``links`` (columns ``a, b``): the smallest id it is connected with.

    Each round rewrites the links as shallower stars and stores them; it ends
    when a round changes nothing, after about log n rounds.
    """
    spark = links.sparkSession
    links = stored(spark, links.where(F.col("a") != F.col("b")).distinct(), "links")
    mark = None
    while True:
        links = stored(spark, _stars(_stars(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    leaves = links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    return leaves.unionByName(leaves.select(F.col("group").alias("id"), "group").distinct())
