"""Loading and keeping tables current: partitioned ingest, per-season
export, CSV round trips and merges of later batches."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions import (
    canonical_game_id, clock_minutes, height_cm, parse_number, season_from_id,
)
from hoopframe.operators.cleaning import CURRENT_TEAM_COLUMNS, current_team_rows
from hoopframe.operators.games import GAME_COLUMNS, pair_sides
from hoopframe.plans.common import feed
from hoopframe.session import run_folder
from hoopframe.sources.csv import read_csv, write_csv
from hoopframe.sources.sinks import (
    latest_per_key, load_seasons, merge_latest, newest_values, read_seasons, write_partitioned,
)


def export_games_by_season(spark: SparkSession, root: str,
                           refresh_seasons=(2020, 2021)) -> DataFrame:
    """Write games one folder per season, then rebuild and overwrite only the
    seasons in ``refresh_seasons``; returns all rows read back."""
    log = feed(spark, root, "team_game_log")
    games = pair_sides(current_team_rows(log)).select(*GAME_COLUMNS)
    path = run_folder(spark, "games_by_season")
    write_partitioned(games, path, ["SEASON"])
    refreshed = games.where(F.col("SEASON").isin(list(refresh_seasons)))
    write_partitioned(refreshed, path, ["SEASON"])
    return spark.read.schema(games.schema).parquet(path).select(*GAME_COLUMNS)


def games_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write games as headered CSV (no index column) and read them back by
    declared schema, restoring id zeros, dates and doubles."""
    games = pair_sides(current_team_rows(feed(spark, root, "team_game_log"))).select(*GAME_COLUMNS)
    path = run_folder(spark, "games_csv")
    write_csv(games, path)
    return read_csv(spark, path, games.schema)


BOX_COLUMNS = ["GAME_ID", "SEASON", "TEAM_ID", "TEAM_ABBREVIATION", "PLAYER_ID", "PLAYER_NAME",
               "START_POSITION", "COMMENT", "MIN", "MINUTES", "PTS", "FGA", "AST", "PLUS_MINUS"]


def season_box_rows(box: DataFrame, log: DataFrame, years=None) -> DataFrame:
    """``ingest_box_scores`` with each row's arrival time, the form in which
    the per-season table takes later corrections.

    Rows are moved once, to their game's season, and versions are resolved there.
    """
    seasons = log.select(canonical_game_id("GAME_ID").alias("GAME_ID"),
                         season_from_id("SEASON_ID").alias("SEASON"))
    if years is not None:
        seasons = seasons.where(F.col("SEASON").isin(list(years)))
    rows = (box.where(F.col("PLAYER_ID").isNotNull())
            .withColumn("GAME_ID", canonical_game_id("GAME_ID"))
            .join(seasons.where(F.col("SEASON").isNotNull()).distinct().hint("shuffle_hash"), "GAME_ID")
            .select(*[c for c in BOX_COLUMNS if c != "MINUTES"], "ingested_at"))
    return (newest_values(rows, ["GAME_ID", "SEASON", "PLAYER_ID"], "ingested_at")
            .withColumn("MINUTES", clock_minutes("MIN")).select(*BOX_COLUMNS, "ingested_at"))


def ingest_box_scores(box: DataFrame, log: DataFrame, years=None) -> DataFrame:
    """Player rows of the requested seasons' games (by default of all), tagged
    with the season.

    A row's season comes from any team-log row of the same canonical id; rows
    of other seasons are dropped before versions are resolved. One row is kept
    per canonical id and player (the latest ``ingested_at``).
    """
    return season_box_rows(box, log, years).select(*BOX_COLUMNS)


def ingest_box_scores_job(spark: SparkSession, root: str, years=tuple(range(2013, 2023)),
                          table: str | None = None) -> DataFrame:
    """Player box rows of the seasons ``years``, written partitioned by season.

    With the path of a lasting ``table`` a run replaces just these seasons in it;
    without one, the rows go to a folder of their own.
    """
    rows = ingest_box_scores(feed(spark, root, "player_box"), feed(spark, root, "team_game_log"),
                             years)
    return load_seasons(spark, rows, table or run_folder(spark, "player_box_by_season"), years)


def read_stored_seasons(spark: SparkSession, root: str, years=(2020, 2021)) -> DataFrame:
    """Store the player rows of all seasons, then read back those of ``years``
    with the columns that per-season datasets are built from."""
    rows = ingest_box_scores(feed(spark, root, "player_box"), feed(spark, root, "team_game_log"))
    path = run_folder(spark, "player_box_all_seasons")
    write_partitioned(rows, path, ["SEASON"])
    return read_seasons(spark, path, rows.schema, years).select(
        "GAME_ID", "PLAYER_ID", "SEASON", "TEAM_ID", "TEAM_ABBREVIATION", "MIN")


def upsert_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Store the player rows of all seasons, then merge the corrections sent
    later; only seasons with corrections are written again."""
    log = feed(spark, root, "team_game_log")
    rows = season_box_rows(feed(spark, root, "player_box"), log)
    path = run_folder(spark, "player_box_current")
    write_partitioned(rows, path, ["SEASON"])
    fixes = season_box_rows(feed(spark, root, "player_box_fixes"), log)
    return merge_latest(spark, path, fixes, ["GAME_ID", "PLAYER_ID"], "ingested_at", ["SEASON"])


def upsert_team_game_log(spark: SparkSession, root: str,
                         cutoff: datetime.datetime = datetime.datetime(2019, 1, 1)) -> DataFrame:
    """Load rows ingested before ``cutoff`` as the table, then merge the later
    rows into it in place, newest version per canonical id and team winning."""
    log = feed(spark, root, "team_game_log")
    c = F.lit(cutoff).cast("timestamp")
    path = run_folder(spark, "team_game_current")
    initial = current_team_rows(log.where(F.col("ingested_at") < c))
    write_partitioned(initial, path, ["SEASON"])
    batch = (log.where(F.col("ingested_at") >= c)
             .withColumn("GAME_ID", canonical_game_id("GAME_ID"))
             .withColumn("SEASON", season_from_id("SEASON_ID"))
             .select(*CURRENT_TEAM_COLUMNS))
    merge_latest(spark, path, batch, ["GAME_ID", "TEAM_ID"], "ingested_at", ["SEASON"])
    return spark.read.schema(initial.schema).parquet(path).select(*CURRENT_TEAM_COLUMNS)


BIO_COLUMNS = ["PERSON_ID", "FIRST_NAME", "LAST_NAME", "BIRTHDATE", "HEIGHT", "WEIGHT",
               "SEASON_EXP", "POSITION", "fetched_at"]


def upsert_player_bio(spark: SparkSession, root: str,
                      cutoff: datetime.datetime = datetime.datetime(2020, 1, 1)) -> DataFrame:
    """Load profiles fetched before ``cutoff``, merge the later fetches by
    player (latest fetch wins) and return the current profiles with parsed
    height and weight."""
    bio = feed(spark, root, "player_bio").select(*BIO_COLUMNS)
    c = F.lit(cutoff).cast("timestamp")
    path = run_folder(spark, "player_bio_current")
    latest_per_key(bio.where(F.col("fetched_at") < c), ["PERSON_ID"], "fetched_at") \
        .write.mode("overwrite").parquet(path)
    merge_latest(spark, path, bio.where(F.col("fetched_at") >= c), ["PERSON_ID"], "fetched_at")
    cur = spark.read.schema(bio.schema).parquet(path)
    return cur.select("PERSON_ID", "FIRST_NAME", "LAST_NAME", "BIRTHDATE", "HEIGHT",
                      height_cm("HEIGHT").alias("HEIGHT_CM"),
                      parse_number("WEIGHT").alias("WEIGHT"), "SEASON_EXP", "POSITION",
                      "fetched_at")


_CANON = "CASE WHEN length(GAME_ID) >= 10 THEN GAME_ID ELSE lpad(GAME_ID, 10, '0') END"



def _box_sql(feeds: str, years: str, columns: str) -> str:
    """One row per canonical id and player of ``feeds``: the newest values."""
    values = ", ".join(f"max({c}) AS {c}" for c in BOX_COLUMNS if c not in ("GAME_ID", "SEASON", "PLAYER_ID", "MINUTES"))
    return f"""
WITH s AS (SELECT DISTINCT {_CANON} AS GAME_ID, CAST(right(SEASON_ID, 4) AS INTEGER) AS SEASON
           FROM team_game_log WHERE CAST(right(SEASON_ID, 4) AS INTEGER) {years}),
b AS (SELECT GAME_ID, PLAYER_ID, {values}, max(ingested_at) AS ingested_at
      FROM (SELECT *, rank() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY ingested_at DESC) AS rn
            FROM (SELECT * REPLACE ({_CANON} AS GAME_ID) FROM {feeds} WHERE PLAYER_ID IS NOT NULL) x) y
      WHERE rn = 1 GROUP BY GAME_ID, PLAYER_ID),
t AS (SELECT b.*, s.SEASON, CASE WHEN strpos(MIN, ':') > 0 THEN TRY_CAST(split_part(MIN, ':', 1) AS DOUBLE)
             + TRY_CAST(substr(MIN, strpos(MIN, ':') + 1) AS DOUBLE) / 60 END AS MINUTES
      FROM b JOIN s ON b.GAME_ID = s.GAME_ID)
SELECT {columns} FROM t"""


# Player rows of seasons 2013 to 2022, one per canonical id and player.
INGEST_BOX_SCORES_SQL = _box_sql("player_box", "BETWEEN 2013 AND 2022", ", ".join(BOX_COLUMNS))
# The stored rows of seasons 2020 and 2021.
READ_STORED_SEASONS_SQL = _box_sql("player_box", "IN (2020, 2021)",
                                   "GAME_ID, PLAYER_ID, SEASON, TEAM_ID, TEAM_ABBREVIATION, MIN")
# Player rows of all seasons with the corrections, as if both had arrived in one feed.
UPSERT_BOX_SCORES_SQL = _box_sql("(SELECT * FROM player_box UNION ALL BY NAME SELECT * FROM player_box_fixes)",
                                 "IS NOT NULL", ", ".join([*BOX_COLUMNS, "ingested_at"]))

# Current profiles after merging later fetches.
UPSERT_PLAYER_BIO_SQL = """
SELECT PERSON_ID, FIRST_NAME, LAST_NAME, BIRTHDATE, HEIGHT,
       CASE WHEN strpos(HEIGHT, '-') > 0 THEN TRY_CAST(split_part(HEIGHT, '-', 1) AS DOUBLE) * 30.48
            + TRY_CAST(substr(HEIGHT, strpos(HEIGHT, '-') + 1) AS DOUBLE) * 2.54 END AS HEIGHT_CM,
       TRY_CAST(trim(WEIGHT) AS DOUBLE) AS WEIGHT, SEASON_EXP, POSITION, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY PERSON_ID ORDER BY fetched_at DESC) AS rn
      FROM player_bio) b WHERE rn = 1"""
