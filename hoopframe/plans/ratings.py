"""Jobs over team season ratings: ingest and the game-plus-ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.plans.common import feed
from hoopframe.plans.games import GAMES_SQL_CTE, load_games
from hoopframe.plans.reports import rating_season
from hoopframe.schemas import FORM13, RATING11

RATING_YEARS = tuple(range(2013, 2022))


def ingest_team_ratings(ratings: DataFrame, years) -> DataFrame:
    """Ratings rows of the requested seasons keyed by team and start year,
    with team names trimmed."""
    season = F.substring("SEASON_ID", 1, 4).try_cast("int")
    return (ratings.withColumn("SEASON", season).where(F.col("SEASON").isin(list(years)))
            .select("TEAM_ID", F.trim("TEAM_NAME").alias("TEAM_NAME"), "SEASON", *RATING11))


def ingest_team_ratings_job(spark: SparkSession, root: str, years=RATING_YEARS) -> DataFrame:
    """Advanced ratings of seasons 2013 to 2021."""
    return ingest_team_ratings(feed(spark, root, "team_ratings"), years)


# Ratings of seasons 2013 to 2021.
INGEST_TEAM_RATINGS_SQL = """
SELECT TEAM_ID, trim(TEAM_NAME) AS TEAM_NAME, CAST(substr(SEASON_ID, 1, 4) AS INTEGER) AS SEASON,
       OFF_RATING, DEF_RATING, AST_PCT, AST_TO, OREB_PCT, DREB_PCT, TM_TOV_PCT, EFG_PCT, TS_PCT, PACE, PIE
FROM team_ratings WHERE TRY_CAST(substr(SEASON_ID, 1, 4) AS INTEGER) BETWEEN 2013 AND 2021"""

RATING_FEATURES = ([f"HOME_{c}" for c in FORM13] + [f"HOME_R_{c}" for c in RATING11]
                   + [f"AWAY_{c}" for c in FORM13] + [f"AWAY_R_{c}" for c in RATING11])


def team_rating_dataset(games: DataFrame, ratings: DataFrame, years) -> DataFrame:
    """Per game inside a ratings season window: both sides' own box values and
    their season ratings, matched by trimmed team name; nulls become 0.

    The ratings table has one row per team and season, so it is small next
    to the games; adaptive execution broadcasts it when its measured size
    allows and falls back to a shuffle join otherwise.
    """
    g = games.withColumn("SEASON", rating_season()).where(F.col("SEASON").isin(list(years)))
    r = ingest_team_ratings(ratings, years)
    home_r = r.select(F.col("TEAM_NAME").alias("HOME_TEAM_NAME"), "SEASON",
                      *[F.col(c).alias(f"HOME_R_{c}") for c in RATING11])
    away_r = r.select(F.col("TEAM_NAME").alias("AWAY_TEAM_NAME"), "SEASON",
                      *[F.col(c).alias(f"AWAY_R_{c}") for c in RATING11])
    j = g.join(home_r, ["HOME_TEAM_NAME", "SEASON"]).join(away_r, ["AWAY_TEAM_NAME", "SEASON"])
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RATING_FEATURES]
    return j.select("GAME_ID", "SEASON", "HOME_TEAM_WIN", *feats)


def team_rating_dataset_job(spark: SparkSession, root: str, years=RATING_YEARS) -> DataFrame:
    """Games of seasons 2013 to 2021 with both teams' box values and season ratings."""
    return team_rating_dataset(load_games(spark, root), feed(spark, root, "team_ratings"), years)


def _rating_sql() -> str:
    home = ", ".join([f"coalesce(CAST(g.HOME_{c} AS DOUBLE), 0) AS HOME_{c}" for c in FORM13]
                     + [f"coalesce(h.{c}, 0) AS HOME_R_{c}" for c in RATING11])
    away = ", ".join([f"coalesce(CAST(g.AWAY_{c} AS DOUBLE), 0) AS AWAY_{c}" for c in FORM13]
                     + [f"coalesce(a.{c}, 0) AS AWAY_R_{c}" for c in RATING11])
    return ("WITH " + GAMES_SQL_CTE + """,
gs AS (SELECT *, CASE WHEN month(GAME_DATE) >= 10 THEN year(GAME_DATE) ELSE year(GAME_DATE) - 1 END AS yy
       FROM games),
gw AS (SELECT * REPLACE (CAST(yy AS INTEGER) AS SEASON) FROM gs
       WHERE GAME_DATE > make_date(yy, 10, 1) AND GAME_DATE < make_date(yy + 1, 6, 1)
         AND yy BETWEEN 2013 AND 2021),
r AS (SELECT *, trim(TEAM_NAME) AS TN, CAST(substr(SEASON_ID, 1, 4) AS INTEGER) AS S FROM team_ratings)
SELECT g.GAME_ID, g.SEASON, g.HOME_TEAM_WIN, """ + home + ", " + away + """
FROM gw g JOIN r h ON h.TN = g.HOME_TEAM_NAME AND h.S = g.SEASON
          JOIN r a ON a.TN = g.AWAY_TEAM_NAME AND a.S = g.SEASON""")


# Games with both teams' box values and season ratings, seasons 2013 to 2021.
TEAM_RATING_DATASET_SQL = _rating_sql()
