"""Edge cases of labels, fits, correlations, counts and partitioned writes; all rows are made up."""

import os

from pyspark.sql import functions as F

from hoopframe.functions import season_label
from hoopframe.operators.fitting import best_fit
from hoopframe.operators.stats import correlation_matrix
from hoopframe.plans.reports import approx_count_keys
from hoopframe.sources.sinks import write_partitioned


def test_an_absent_year_has_no_label(spark):
    rows = spark.createDataFrame([(2021,), (None,)], "y int").select(season_label("y").alias("l")).collect()
    assert [r.l for r in rows] == ["2021-22", None]


def test_two_different_values_can_be_fitted(spark):
    values = spark.createDataFrame([(1, "PTS", 90.0), (1, "PTS", 110.0)], "TEAM_ID long, FEATURE string, VALUE double")
    best = best_fit(values).collect()
    assert len(best) == 1 and best[0].N == 2 and best[0].SSE >= 0


def test_a_constant_column_has_no_correlation(spark):
    rows = [(0.1 + 0.2, float(i), None if i % 2 else 1.0) for i in range(50)]
    found = correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    assert all(r.R is None for r in found.where("COL_A = 'a' OR COL_B = 'a'").collect())


def test_counts_of_few_keys_are_exact(spark):
    box = spark.range(99).select(F.format_string("00221%05d", "id").alias("GAME_ID"), F.col("id").alias("TEAM_ID"), F.col("id").alias("PLAYER_ID"))
    row = approx_count_keys(box).first()
    assert (row.ROWS, row.GAMES, row.TEAMS, row.PLAYERS) == (99, 99, 99, 99)


def test_a_season_larger_than_a_task_is_split(spark, tmp_path):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        rows = spark.range(200_000, numPartitions=8).select("id", F.rand(1).alias("x"), F.lit(2021).alias("SEASON"))
        write_partitioned(rows, str(tmp_path / "t"), ["SEASON"])
    finally:
        spark.conf.set(name, before)
    assert len([f for f in os.listdir(tmp_path / "t" / "SEASON=2021") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000
