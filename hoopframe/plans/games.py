"""Jobs over the team game log: current rows, games and game-level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.operators.cleaning import current_team_rows
from hoopframe.operators.form import team_averages
from hoopframe.operators.games import GAME_COLUMNS, build_games, pair_sides, team_game_rows
from hoopframe.plans.common import feed, save_table
from hoopframe.session import run_folder
from hoopframe.sources.sinks import load_seasons

# Current team rows and games, stated in SQL; the reports below build on it.
GAMES_SQL_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY ingested_at DESC) AS rn
    FROM (SELECT * REPLACE (CASE WHEN length(GAME_ID) >= 10 THEN GAME_ID
                                 ELSE lpad(GAME_ID, 10, '0') END AS GAME_ID)
          FROM team_game_log) t) r
  WHERE rn = 1),
flagged AS (
  SELECT *, count(*) FILTER (WHERE MATCHUP LIKE '%vs.%') OVER (PARTITION BY GAME_ID) AS nh,
            count(*) FILTER (WHERE MATCHUP LIKE '%@%') OVER (PARTITION BY GAME_ID) AS na
  FROM cur),
games AS (
  SELECT h.GAME_ID, h.GAME_DATE, CAST(right(h.SEASON_ID, 4) AS INTEGER) AS SEASON,
         h.SEASON_TYPE, h.LEAGUE_ID,
         h.TEAM_ID AS HOME_TEAM_ID, a.TEAM_ID AS AWAY_TEAM_ID,
         h.TEAM_ABBREVIATION AS HOME_TEAM_ABBREVIATION, a.TEAM_ABBREVIATION AS AWAY_TEAM_ABBREVIATION,
         h.TEAM_NAME AS HOME_TEAM_NAME, a.TEAM_NAME AS AWAY_TEAM_NAME,
         CAST(coalesce(h.WL = 'W', false) AS INTEGER) AS HOME_TEAM_WIN,
         h.FGM AS HOME_FGM, h.FGA AS HOME_FGA, h.FG_PCT AS HOME_FG_PCT, h.FG3M AS HOME_FG3M,
         h.FG3A AS HOME_FG3A, h.FG3_PCT AS HOME_FG3_PCT, h.FTM AS HOME_FTM, h.FTA AS HOME_FTA,
         h.FT_PCT AS HOME_FT_PCT, h.OREB AS HOME_OREB, h.DREB AS HOME_DREB, h.REB AS HOME_REB,
         h.AST AS HOME_AST, h.STL AS HOME_STL, h.BLK AS HOME_BLK, h.TOV AS HOME_TOV,
         h.PF AS HOME_PF, h.PTS AS HOME_PTS,
         a.FGM AS AWAY_FGM, a.FGA AS AWAY_FGA, a.FG_PCT AS AWAY_FG_PCT, a.FG3M AS AWAY_FG3M,
         a.FG3A AS AWAY_FG3A, a.FG3_PCT AS AWAY_FG3_PCT, a.FTM AS AWAY_FTM, a.FTA AS AWAY_FTA,
         a.FT_PCT AS AWAY_FT_PCT, a.OREB AS AWAY_OREB, a.DREB AS AWAY_DREB, a.REB AS AWAY_REB,
         a.AST AS AWAY_AST, a.STL AS AWAY_STL, a.BLK AS AWAY_BLK, a.TOV AS AWAY_TOV,
         a.PF AS AWAY_PF, a.PTS AS AWAY_PTS,
         h.WL AS HOME_WL, a.WL AS AWAY_WL
  FROM flagged h JOIN flagged a
    ON h.GAME_ID = a.GAME_ID AND h.MATCHUP LIKE '%vs.%' AND a.MATCHUP LIKE '%@%'
  WHERE h.nh = 1 AND h.na = 1)
"""

# The games table: one row per paired game.
GAMES_SQL = "WITH " + GAMES_SQL_CTE + " SELECT * EXCLUDE (HOME_WL, AWAY_WL) FROM games"


def load_games(spark: SparkSession, root: str) -> DataFrame:
    """Games built from the team game log feed (not persisted)."""
    return build_games(feed(spark, root, "team_game_log"))


def build_games_table(spark: SparkSession, root: str) -> DataFrame:
    """Pair home and away rows into games and write them partitioned by season."""
    return save_table(spark, load_games(spark, root), "games", ["SEASON"])


# Current team-game rows (latest restatement per canonical id and team).
CURRENT_ROWS_SQL = """
SELECT * EXCLUDE (rn, SEASON_ID) FROM (
  SELECT *, CAST(right(SEASON_ID, 4) AS INTEGER) AS SEASON,
         row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY ingested_at DESC) AS rn
  FROM (SELECT * REPLACE (CASE WHEN length(GAME_ID) >= 10 THEN GAME_ID
                               ELSE lpad(GAME_ID, 10, '0') END AS GAME_ID)
        FROM team_game_log) t) r
WHERE rn = 1
"""


def ingest_team_game_log(spark: SparkSession, root: str, years: Sequence[int] | None = None,
                         table: str | None = None) -> DataFrame:
    """Load the raw log with its declared schema, repair ids, keep the latest
    restatement of each team-game and write a table partitioned by season and
    season type.

    With ``years`` only these seasons are loaded; in a lasting ``table`` (a path) the
    run replaces them and leaves all other seasons as they are.
    """
    current = current_team_rows(feed(spark, root, "team_game_log"))
    path, by = table or run_folder(spark, "team_game_current"), ["SEASON", "SEASON_TYPE"]
    if years is None:
        return save_table(spark, current, "team_game_current", by, path)
    return load_seasons(spark, current, path, years, by)


# Side-neutral team rows with per-game ratios, as a CTE over games.
TEAM_ROWS_SQL_CTE = """
sides AS (
  SELECT GAME_ID, HOME_TEAM_ID AS TEAM_ID, AWAY_TEAM_ID AS OPPONENT_ID, true AS IS_HOME,
         GAME_DATE, SEASON, SEASON_TYPE, HOME_TEAM_WIN, HOME_WL AS WL,
         HOME_FGM AS FGM, HOME_FGA AS FGA, HOME_FG_PCT AS FG_PCT, HOME_FG3M AS FG3M,
         HOME_FG3A AS FG3A, HOME_FG3_PCT AS FG3_PCT, HOME_FTM AS FTM, HOME_FTA AS FTA,
         HOME_FT_PCT AS FT_PCT, HOME_OREB AS OREB, HOME_DREB AS DREB, HOME_REB AS REB,
         HOME_AST AS AST, HOME_STL AS STL, HOME_BLK AS BLK, HOME_TOV AS TOV, HOME_PF AS PF,
         HOME_PTS AS PTS, AWAY_OREB AS OPP_OREB, AWAY_DREB AS OPP_DREB
  FROM games
  UNION ALL
  SELECT GAME_ID, AWAY_TEAM_ID, HOME_TEAM_ID, false, GAME_DATE, SEASON, SEASON_TYPE,
         HOME_TEAM_WIN, AWAY_WL,
         AWAY_FGM, AWAY_FGA, AWAY_FG_PCT, AWAY_FG3M, AWAY_FG3A, AWAY_FG3_PCT, AWAY_FTM,
         AWAY_FTA, AWAY_FT_PCT, AWAY_OREB, AWAY_DREB, AWAY_REB, AWAY_AST, AWAY_STL,
         AWAY_BLK, AWAY_TOV, AWAY_PF, AWAY_PTS, HOME_OREB, HOME_DREB
  FROM games),
team_rows AS (
  SELECT GAME_ID, TEAM_ID, OPPONENT_ID, IS_HOME, GAME_DATE, SEASON, SEASON_TYPE, HOME_TEAM_WIN,
         CAST(coalesce(WL = 'W', false) AS INTEGER) AS WIN,
         FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM, FTA, FT_PCT, OREB, DREB, REB, AST, STL,
         BLK, TOV, PF, PTS,
         AST / NULLIF(FGM, 0) AS AST_PCT,
         AST / NULLIF(TOV, 0) AS AST_TO,
         OREB / NULLIF(OREB + OPP_DREB, 0) AS OREB_PCT,
         DREB / NULLIF(DREB + OPP_OREB, 0) AS DREB_PCT,
         (FGM + 0.5 * FG3M) / NULLIF(FGA, 0) AS EFG_PCT,
         PTS / NULLIF(2 * (FGA + 0.44 * FTA), 0) AS TS_PCT
  FROM sides)
"""

# Two rows per game, one per side.
TEAM_GAME_ROWS_SQL = ("WITH " + GAMES_SQL_CTE + "," + TEAM_ROWS_SQL_CTE + """
SELECT GAME_ID, TEAM_ID, OPPONENT_ID, IS_HOME, GAME_DATE, SEASON, WIN,
       FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM, FTA, FT_PCT, OREB, DREB, REB, AST, STL,
       BLK, TOV, PF, PTS, AST_PCT, AST_TO, OREB_PCT, DREB_PCT, EFG_PCT, TS_PCT
FROM team_rows""")


def team_game_rows_table(spark: SparkSession, root: str) -> DataFrame:
    """Two side-neutral rows per game with opponent, venue, result and ratios."""
    games = pair_sides(current_team_rows(feed(spark, root, "team_game_log")))
    return team_game_rows(games)


# Team means over all regular-season games, both venues pooled.
TEAM_AVERAGES_SQL = ("WITH " + GAMES_SQL_CTE + "," + TEAM_ROWS_SQL_CTE + """
SELECT TEAM_ID, count(*) AS GAMES_PLAYED,
       avg(FGA) AS FGA, avg(FG_PCT) AS FG_PCT, avg(FG3A) AS FG3A, avg(FG3_PCT) AS FG3_PCT,
       avg(FTA) AS FTA, avg(FT_PCT) AS FT_PCT, avg(OREB) AS OREB, avg(DREB) AS DREB,
       avg(AST) AS AST, avg(STL) AS STL, avg(BLK) AS BLK, avg(TOV) AS TOV, avg(PF) AS PF,
       avg(AST_PCT) AS AST_PCT, avg(AST_TO) AS AST_TO, avg(OREB_PCT) AS OREB_PCT,
       avg(DREB_PCT) AS DREB_PCT, avg(EFG_PCT) AS EFG_PCT, avg(TS_PCT) AS TS_PCT
FROM team_rows WHERE SEASON_TYPE = 'Regular Season' GROUP BY TEAM_ID""")


def regular_season(games: DataFrame) -> DataFrame:
    return games.where(F.col("SEASON_TYPE") == "Regular Season")


def team_averages_table(spark: SparkSession, root: str) -> DataFrame:
    """Each team's games played and means over all its regular-season games."""
    return team_averages(regular_season(load_games(spark, root)))


# The ingested current team-game table.
INGEST_TEAM_GAME_LOG_SQL = CURRENT_ROWS_SQL.replace(
    "SELECT * EXCLUDE (rn, SEASON_ID) FROM (",
    "SELECT GAME_ID, TEAM_ID, TEAM_ABBREVIATION, TEAM_NAME, GAME_DATE, MATCHUP, WL, SEASON,"
    " SEASON_TYPE, LEAGUE_ID, MIN, FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM, FTA, FT_PCT,"
    " OREB, DREB, REB, AST, STL, BLK, TOV, PF, PTS, PLUS_MINUS, ingested_at FROM (")
