"""Game-level reports: previews, team histories, season tags, baselines,
head-to-head records, unpaired ids and key counts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopframe.functions import (
    canonical_game_id, lookback_bounds, season_label, season_window_year,
)
from hoopframe.operators.cleaning import current_team_rows, distinct_player_rows
from hoopframe.operators.games import is_away, is_home, pair_sides, team_season_records
from hoopframe.plans.common import feed
from hoopframe.plans.games import GAMES_SQL_CTE, load_games, regular_season
from hoopframe.session import run_folder
from hoopframe.sources.sinks import path_exists

_CANON_SQL = "CASE WHEN length(GAME_ID) >= 10 THEN GAME_ID ELSE lpad(GAME_ID, 10, '0') END"


# --- earliest games -------------------------------------------------------

def earliest_games(games: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` games by (GAME_DATE, GAME_ID) with their 1-based position.

    Planned as a take-ordered (a top-n per partition, then a merge), so only
    ``n`` rows per partition ever move.
    """
    first = games.orderBy("GAME_DATE", "GAME_ID").limit(n)
    pos = F.row_number().over(Window.orderBy("GAME_DATE", "GAME_ID")).cast("int")
    return first.select(pos.alias("POS"), "GAME_ID", "GAME_DATE", "HOME_TEAM_ID",
                        "AWAY_TEAM_ID", "HOME_TEAM_WIN", "HOME_PTS", "AWAY_PTS")


def earliest_games_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Preview of the first ``n`` games in date order."""
    return earliest_games(load_games(spark, root), n)


# First five games in date order.
EARLIEST_GAMES_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY GAME_DATE, GAME_ID) AS INTEGER) AS POS, GAME_ID,
       GAME_DATE, HOME_TEAM_ID, AWAY_TEAM_ID, HOME_TEAM_WIN, HOME_PTS, AWAY_PTS
FROM games ORDER BY GAME_DATE, GAME_ID LIMIT 5"""


# --- team history ---------------------------------------------------------

def team_game_history(games: DataFrame, team: int, opponent: int | None = None) -> DataFrame:
    """All games of ``team`` (or of the pair ``team``/``opponent``) at either
    venue, in date order, with whether ``team`` won."""
    t = F.lit(team).cast("long")
    home = F.col("HOME_TEAM_ID") == t
    away = F.col("AWAY_TEAM_ID") == t
    if opponent is None:
        cond = home | away
    else:
        o = F.lit(opponent).cast("long")
        cond = (home & (F.col("AWAY_TEAM_ID") == o)) | (away & (F.col("HOME_TEAM_ID") == o))
    won = (home & (F.col("HOME_TEAM_WIN") == 1)) | (away & (F.col("HOME_TEAM_WIN") == 0))
    return (games.where(cond)
            .select("GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID", "HOME_TEAM_WIN",
                    "HOME_PTS", "AWAY_PTS", won.cast("int").alias("T_WIN"))
            .orderBy("GAME_DATE", "GAME_ID"))


HISTORY_COLUMNS = ["GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID", "HOME_TEAM_WIN", "HOME_PTS", "AWAY_PTS"]


def store_by_team(games: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store every game under both of its teams, files sorted by team and date.

    A file holds a narrow range of teams, or a stretch of a busy team's games, and says so
    in its Parquet statistics: reading with a filter on ``TEAM_ID`` opens just the parts
    that can hold the team. ``files`` defaults to the session's shuffle partitions.
    """
    both = games.select(F.explode(F.array("HOME_TEAM_ID", "AWAY_TEAM_ID")).alias("TEAM_ID"), *HISTORY_COLUMNS)
    order = ["TEAM_ID", "GAME_DATE", "GAME_ID"]
    dealt = both.repartitionByRange(*([files] if files else []), *order)
    dealt.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return games.sparkSession.read.schema(both.schema).parquet(path)


def busiest_team(by_team: DataFrame) -> int | None:
    """The team with the most games stored under it (ties to the smaller id); none without games."""
    row = by_team.groupBy("TEAM_ID").count().orderBy(F.desc("count"), F.asc("TEAM_ID")).first()
    return row["TEAM_ID"] if row else None


def team_game_history_job(spark: SparkSession, root: str, team: int | None = None,
                          opponent: int | None = None) -> DataFrame:
    """Games of one team (by default the busiest one), optionally against one opponent,
    read from a table sorted by team."""
    by_team = store_by_team(load_games(spark, root), run_folder(spark, "games_by_team"))
    team = busiest_team(by_team) if team is None else team
    return team_game_history(by_team.where(F.col("TEAM_ID") == team), team, opponent)


# Games of the busiest team.
TEAM_GAME_HISTORY_SQL = "WITH " + GAMES_SQL_CTE + """,
t AS (SELECT TEAM_ID FROM (SELECT HOME_TEAM_ID AS TEAM_ID FROM games UNION ALL
                           SELECT AWAY_TEAM_ID FROM games) s
      GROUP BY TEAM_ID ORDER BY count(*) DESC, TEAM_ID LIMIT 1)
SELECT GAME_ID, GAME_DATE, HOME_TEAM_ID, AWAY_TEAM_ID, HOME_TEAM_WIN, HOME_PTS, AWAY_PTS,
       CAST((HOME_TEAM_ID = t.TEAM_ID AND HOME_TEAM_WIN = 1)
            OR (AWAY_TEAM_ID = t.TEAM_ID AND HOME_TEAM_WIN = 0) AS INTEGER) AS T_WIN
FROM games, t WHERE HOME_TEAM_ID = t.TEAM_ID OR AWAY_TEAM_ID = t.TEAM_ID"""


# --- season windows -------------------------------------------------------

def box_season(date_col="GAME_DATE"):
    """Season of the box-score window: Oct 1 of y (included) to Aug 1 of y+1 (excluded)."""
    return season_window_year(date_col, 10, 1, 8, 1, True, False)


def rating_season(date_col="GAME_DATE"):
    """Season of the ratings window: Oct 1 of y to Jun 1 of y+1, both excluded."""
    return season_window_year(date_col, 10, 1, 6, 1, False, False)


def season_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each game's season start year under both season windows, and its label."""
    games = load_games(spark, root)
    b = box_season()
    return games.select("GAME_ID", "GAME_DATE", b.alias("BOX_SEASON"),
                        rating_season().alias("RATING_SEASON"),
                        season_label(b).alias("LABEL"))


# Season windows per game.
SEASON_ASSIGNMENT_SQL = "WITH " + GAMES_SQL_CTE + """,
y AS (SELECT GAME_ID, GAME_DATE,
             CASE WHEN month(GAME_DATE) >= 10 THEN year(GAME_DATE) ELSE year(GAME_DATE) - 1 END AS yy
      FROM games),
s AS (SELECT GAME_ID, GAME_DATE,
             CAST(CASE WHEN GAME_DATE >= make_date(yy, 10, 1) AND GAME_DATE < make_date(yy + 1, 8, 1)
                  THEN yy END AS INTEGER) AS BOX_SEASON,
             CAST(CASE WHEN GAME_DATE > make_date(yy, 10, 1) AND GAME_DATE < make_date(yy + 1, 6, 1)
                  THEN yy END AS INTEGER) AS RATING_SEASON
      FROM y)
SELECT GAME_ID, GAME_DATE, BOX_SEASON, RATING_SEASON,
       CAST(BOX_SEASON AS VARCHAR) || '-' || lpad(CAST((BOX_SEASON + 1) % 100 AS VARCHAR), 2, '0') AS LABEL
FROM s"""


# --- look-back window of the team log --------------------------------------

def game_log_window(current: DataFrame, as_of: datetime.date, years: int,
                    season_type: str, league: str = "00") -> DataFrame:
    """Current team rows of one season type and league within
    [as_of - 365 * years days, as_of], with the bounds as 'MM/DD/YYYY' text."""
    a = F.lit(as_of)
    start, end = lookback_bounds(a, years)
    return (current.where((F.col("GAME_DATE") >= F.date_sub(a, 365 * years))
                          & (F.col("GAME_DATE") <= a)
                          & (F.col("SEASON_TYPE") == season_type)
                          & (F.col("LEAGUE_ID") == league))
            .select("GAME_ID", "TEAM_ID", "GAME_DATE", "MATCHUP", "WL", "PTS",
                    start.alias("START"), end.alias("END")))


def game_log_window_job(spark: SparkSession, root: str,
                        as_of: datetime.date = datetime.date(2023, 4, 15), years: int = 10,
                        season_type: str = "Playoffs") -> DataFrame:
    """Playoff team-game rows of the main league in the ten years before 2023-04-15."""
    current = current_team_rows(feed(spark, root, "team_game_log"))
    return game_log_window(current, as_of, years, season_type)


# Team rows of the main league's playoffs from 2013-04-17 to 2023-04-15.
GAME_LOG_WINDOW_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY ingested_at DESC) AS rn
    FROM (SELECT * REPLACE (""" + _CANON_SQL + """ AS GAME_ID) FROM team_game_log) t) r
  WHERE rn = 1)
SELECT GAME_ID, TEAM_ID, GAME_DATE, MATCHUP, WL, PTS,
       strftime(DATE '2023-04-15' - INTERVAL 3650 DAY, '%m/%d/%Y') AS START,
       strftime(DATE '2023-04-15', '%m/%d/%Y') AS "END"
FROM cur
WHERE GAME_DATE BETWEEN CAST(DATE '2023-04-15' - INTERVAL 3650 DAY AS DATE) AND DATE '2023-04-15'
  AND SEASON_TYPE = 'Playoffs' AND LEAGUE_ID = '00'"""


# --- home-win baseline ------------------------------------------------------

def home_win_baseline(games: DataFrame) -> DataFrame:
    """Home-win share per season plus an all-seasons row (SEASON null)."""
    g = games.rollup("SEASON").agg(
        F.count(F.lit(1)).alias("GAMES"),
        F.count_if(F.col("HOME_TEAM_WIN") == 1).alias("HOME_WINS"))
    rate = F.col("HOME_WINS") / F.col("GAMES")
    return g.select("SEASON", "GAMES", "HOME_WINS", rate.alias("HOME_WIN_RATE"),
                    F.greatest(rate, 1 - rate).alias("MAJORITY_SCORE"))


def home_win_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of regular-season games won at home, per season and overall."""
    return home_win_baseline(regular_season(load_games(spark, root)))


# Home-win share per season and overall.
HOME_WIN_BASELINE_SQL = "WITH " + GAMES_SQL_CTE + """,
g AS (SELECT SEASON, count(*) AS GAMES, count(*) FILTER (WHERE HOME_TEAM_WIN = 1) AS HOME_WINS
      FROM games WHERE SEASON_TYPE = 'Regular Season' GROUP BY ROLLUP (SEASON))
SELECT SEASON, GAMES, HOME_WINS, HOME_WINS / GAMES AS HOME_WIN_RATE,
       greatest(HOME_WINS / GAMES, 1 - HOME_WINS / GAMES) AS MAJORITY_SCORE FROM g"""


# --- head to head -------------------------------------------------------------

def head_to_head(games: DataFrame) -> DataFrame:
    """Per ordered team pair: home and away games and wins, and the pooled win rate."""
    rows = games.select(F.inline(F.array(
        F.struct(F.col("HOME_TEAM_ID").alias("TEAM_ID"), F.col("AWAY_TEAM_ID").alias("OPPONENT_ID"),
                 F.lit(True).alias("HOME"), (F.col("HOME_TEAM_WIN") == 1).alias("WON")),
        F.struct(F.col("AWAY_TEAM_ID").alias("TEAM_ID"), F.col("HOME_TEAM_ID").alias("OPPONENT_ID"),
                 F.lit(False).alias("HOME"), (F.col("HOME_TEAM_WIN") == 0).alias("WON")))))
    g = rows.groupBy("TEAM_ID", "OPPONENT_ID").agg(
        F.count_if(F.col("HOME")).alias("HOME_GAMES"),
        F.count_if(F.col("HOME") & F.col("WON")).alias("HOME_WINS"),
        F.count_if(~F.col("HOME")).alias("AWAY_GAMES"),
        F.count_if(~F.col("HOME") & F.col("WON")).alias("AWAY_WINS"))
    return g.withColumn("WIN_RATE", (F.col("HOME_WINS") + F.col("AWAY_WINS"))
                        / (F.col("HOME_GAMES") + F.col("AWAY_GAMES")))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    """Wins and games at home and away for every team against every opponent met."""
    return head_to_head(load_games(spark, root))


# Head-to-head records.
HEAD_TO_HEAD_SQL = "WITH " + GAMES_SQL_CTE + """,
r AS (SELECT HOME_TEAM_ID AS TEAM_ID, AWAY_TEAM_ID AS OPPONENT_ID, true AS HOME,
             HOME_TEAM_WIN = 1 AS WON FROM games
      UNION ALL
      SELECT AWAY_TEAM_ID, HOME_TEAM_ID, false, HOME_TEAM_WIN = 0 FROM games),
g AS (SELECT TEAM_ID, OPPONENT_ID,
             count(*) FILTER (WHERE HOME) AS HOME_GAMES,
             count(*) FILTER (WHERE HOME AND WON) AS HOME_WINS,
             count(*) FILTER (WHERE NOT HOME) AS AWAY_GAMES,
             count(*) FILTER (WHERE NOT HOME AND WON) AS AWAY_WINS
      FROM r GROUP BY TEAM_ID, OPPONENT_ID)
SELECT *, (HOME_WINS + AWAY_WINS) / (HOME_GAMES + AWAY_GAMES) AS WIN_RATE FROM g"""


# --- team count check -----------------------------------------------------------

def check_team_count(games: DataFrame, expected: int, season: int) -> DataFrame:
    """One-row check that a season's games hold ``expected`` distinct teams."""
    g = games.where(F.col("SEASON") == season)
    teams = g.select(F.explode(F.array("HOME_TEAM_ID", "AWAY_TEAM_ID")).alias("T"))
    counts = g.agg(F.count(F.lit(1)).alias("GAMES")).join(
        teams.agg(F.count_distinct("T").alias("TEAMS")))
    return counts.select(
        F.lit(season).cast("int").alias("SEASON"), "GAMES", "TEAMS",
        F.lit(expected).cast("long").alias("EXPECTED"),
        ((F.col("TEAMS") == expected) & (F.col("GAMES") > 0)).alias("OK"))


def check_team_count_job(spark: SparkSession, root: str, expected: int = 30,
                         season: int = 2021) -> DataFrame:
    """Whether season 2021's games hold 30 distinct teams and at least one game."""
    return check_team_count(load_games(spark, root), expected, season)


# Team count check of season 2021 against 30 teams.
CHECK_TEAM_COUNT_SQL = "WITH " + GAMES_SQL_CTE + """,
g AS (SELECT * FROM games WHERE SEASON = 2021),
c AS (SELECT (SELECT count(*) FROM g) AS GAMES,
             (SELECT count(DISTINCT t) FROM (SELECT HOME_TEAM_ID AS t FROM g UNION ALL
                                             SELECT AWAY_TEAM_ID FROM g) u) AS TEAMS)
SELECT CAST(2021 AS INTEGER) AS SEASON, GAMES, TEAMS, CAST(30 AS BIGINT) AS EXPECTED,
       TEAMS = 30 AND GAMES > 0 AS OK FROM c"""


# --- unpaired ids -----------------------------------------------------------------

def unpaired_games(current: DataFrame, box: DataFrame) -> DataFrame:
    """Canonical ids that lack a home or an away current row, with the reason.

    Both feeds are reduced to one row per id before the (full outer) join, so
    the join moves one small row per id.
    """
    log = current.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("LOG_ROWS"),
        F.count_if(is_home()).alias("_home"),
        F.count_if(is_away()).alias("_away"),
        F.min("GAME_DATE").alias("GAME_DATE"))
    boxes = (distinct_player_rows(box, ["GAME_ID"], require_player=False)
             .groupBy("GAME_ID").agg(F.count(F.lit(1)).alias("BOX_ROWS")))
    j = log.join(boxes, "GAME_ID", "full")
    reason = (F.when(F.col("LOG_ROWS").isNull(), "NO_LOG")
              .when(F.col("_home") == 0, "NO_HOME")
              .when(F.col("_away") == 0, "NO_AWAY"))
    return (j.withColumn("REASON", reason).where(F.col("REASON").isNotNull())
            .select("GAME_ID", "REASON", F.coalesce("LOG_ROWS", F.lit(0)).alias("LOG_ROWS"),
                    F.coalesce("BOX_ROWS", F.lit(0)).alias("BOX_ROWS"), "GAME_DATE"))


def unpaired_games_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids from either feed that cannot become a game, and why."""
    current = current_team_rows(feed(spark, root, "team_game_log"))
    return unpaired_games(current, feed(spark, root, "player_box"))


# Ids lacking a home or an away row.
UNPAIRED_GAMES_SQL = "WITH " + GAMES_SQL_CTE + """,
l AS (SELECT GAME_ID, count(*) AS LOG_ROWS, count(*) FILTER (WHERE MATCHUP LIKE '%vs.%') AS h,
             count(*) FILTER (WHERE MATCHUP LIKE '%@%') AS a, min(GAME_DATE) AS GAME_DATE
      FROM cur GROUP BY GAME_ID),
b AS (SELECT GAME_ID, count(*) AS BOX_ROWS FROM (
        SELECT DISTINCT * REPLACE (""" + _CANON_SQL + """ AS GAME_ID) FROM player_box) d
      GROUP BY GAME_ID),
j AS (SELECT coalesce(l.GAME_ID, b.GAME_ID) AS GAME_ID, l.LOG_ROWS, l.h, l.a, l.GAME_DATE, b.BOX_ROWS
      FROM l FULL OUTER JOIN b ON l.GAME_ID = b.GAME_ID)
SELECT GAME_ID,
       CASE WHEN LOG_ROWS IS NULL THEN 'NO_LOG' WHEN h = 0 THEN 'NO_HOME' ELSE 'NO_AWAY' END AS REASON,
       coalesce(LOG_ROWS, 0) AS LOG_ROWS, coalesce(BOX_ROWS, 0) AS BOX_ROWS, GAME_DATE
FROM j WHERE LOG_ROWS IS NULL OR h = 0 OR a = 0"""


# --- key counts and id spellings ------------------------------------------------------

def count_keys(log: DataFrame, box: DataFrame) -> DataFrame:
    """Rows and exact distinct games, teams and players of both raw feeds."""
    a = log.agg(F.count(F.lit(1)).alias("ROWS"),
                F.count_distinct(canonical_game_id("GAME_ID")).alias("GAMES"),
                F.count_distinct("TEAM_ID").alias("TEAMS"),
                F.lit(None).cast("long").alias("PLAYERS"))
    b = box.agg(F.count(F.lit(1)).alias("ROWS"),
                F.count_distinct(canonical_game_id("GAME_ID")).alias("GAMES"),
                F.count_distinct("TEAM_ID").alias("TEAMS"),
                F.count_distinct("PLAYER_ID").alias("PLAYERS"))
    return (a.select(F.lit("team_game_log").alias("TABLE_NAME"), "*")
            .unionByName(b.select(F.lit("player_box").alias("TABLE_NAME"), "*")))


def count_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and exact distinct keys of the two box-score feeds."""
    return count_keys(feed(spark, root, "team_game_log"), feed(spark, root, "player_box"))


# Row and key counts of the raw feeds.
COUNT_KEYS_SQL = """
SELECT 'team_game_log' AS TABLE_NAME, count(*) AS ROWS,
       count(DISTINCT """ + _CANON_SQL + """) AS GAMES,
       count(DISTINCT TEAM_ID) AS TEAMS, CAST(NULL AS BIGINT) AS PLAYERS FROM team_game_log
UNION ALL
SELECT 'player_box', count(*), count(DISTINCT """ + _CANON_SQL + """),
       count(DISTINCT TEAM_ID), count(DISTINCT PLAYER_ID) FROM player_box"""


def canonical_game_ids(log: DataFrame, box: DataFrame) -> DataFrame:
    """Every raw id spelling of either feed with its canonical form."""
    ids = (log.select(F.col("GAME_ID").alias("RAW_ID"), F.lit(True).alias("L"), F.lit(False).alias("B"))
           .unionByName(box.select(F.col("GAME_ID").alias("RAW_ID"), F.lit(False).alias("L"),
                                   F.lit(True).alias("B"))))
    g = ids.groupBy("RAW_ID").agg(F.bool_or("L").alias("IN_TEAM_LOG"),
                                  F.bool_or("B").alias("IN_PLAYER_BOX"))
    return g.select("RAW_ID", canonical_game_id("RAW_ID").alias("CANONICAL"),
                    "IN_TEAM_LOG", "IN_PLAYER_BOX")


def canonical_game_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw game-id spellings of both feeds mapped to their canonical form."""
    return canonical_game_ids(feed(spark, root, "team_game_log"), feed(spark, root, "player_box"))


# Raw id spellings and their canonical forms.
CANONICAL_GAME_IDS_SQL = """
WITH r AS (SELECT GAME_ID AS RAW_ID, true AS L, false AS B FROM team_game_log
           UNION ALL SELECT GAME_ID, false, true FROM player_box)
SELECT RAW_ID, CASE WHEN length(RAW_ID) >= 10 THEN RAW_ID ELSE lpad(RAW_ID, 10, '0') END AS CANONICAL,
       bool_or(L) AS IN_TEAM_LOG, bool_or(B) AS IN_PLAYER_BOX
FROM r GROUP BY RAW_ID"""


# --- approximate monitoring counts ----------------------------------------------

def approx_count_keys(box: DataFrame) -> DataFrame:
    """Per season of the player box feed: exact rows and sketch-based distinct
    games, teams and players (theta sketches: exact up to some thousand
    distinct keys, a relative error of about 0.02 beyond).

    The season is read from the canonical id (characters 4-5 are the year).
    Sketches merge map-side, so the aggregation never moves raw keys.
    """
    gid = canonical_game_id("GAME_ID")
    season = (F.lit(2000) + F.substring(gid, 4, 2).try_cast("int")).cast("int")
    return (box.select(season.alias("SEASON"), gid.alias("GAME_ID"), "TEAM_ID", "PLAYER_ID")
            .groupBy("SEASON").agg(
                F.count(F.lit(1)).alias("ROWS"),
                F.theta_sketch_estimate(F.theta_sketch_agg("GAME_ID")).alias("GAMES"),
                F.theta_sketch_estimate(F.theta_sketch_agg("TEAM_ID")).alias("TEAMS"),
                F.theta_sketch_estimate(F.theta_sketch_agg("PLAYER_ID")).alias("PLAYERS")))


def approx_count_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct games, teams and players per season of the box feed."""
    return approx_count_keys(feed(spark, root, "player_box"))


#: Sketches hold about 16,000 keys exactly and are off by about 0.8 % beyond.
_SKETCH_SIZE = 14


def add_monthly_loads(spark: SparkSession, box: DataFrame, path: str) -> DataFrame:
    """Count the loads of the player feed that are not in the table at ``path`` yet.

    A row belongs to the month of its arrival. Stored is one row per load: its number of
    rows, and sketches of the games, teams and players received up to and with it. New
    loads are joined to the newest stored one, so no row of an earlier load is read
    again: the feed is filtered by arrival time in the scan. Loads must come in order;
    one that has been stored is complete. Returns all stored loads.
    """
    keys = {"GAMES": canonical_game_id("GAME_ID"), "TEAMS": F.col("TEAM_ID"), "PLAYERS": F.col("PLAYER_ID")}
    schema = "LOAD date, ROWS long, " + ", ".join(f"{k} binary" for k in keys)
    known = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    last = known.agg(F.max("LOAD")).first()[0]
    if last is not None:
        next_load = (last.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
        box = box.where(F.col("ingested_at") >= F.lit(next_load).cast("timestamp"))
    loads = (box.withColumn("LOAD", F.trunc("ingested_at", "month")).groupBy("LOAD")
             .agg(F.count(F.lit(1)).alias("ROWS"), *[F.theta_sketch_agg(c, F.lit(_SKETCH_SIZE)).alias(k) for k, c in keys.items()]))
    # A handful of rows, one a month: the newest stored one and the new ones.
    so_far = Window.orderBy("LOAD").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = known.where(F.col("LOAD") == F.lit(last)).unionByName(loads).select(
        "LOAD", "ROWS", *[F.theta_union_agg(k, F.lit(_SKETCH_SIZE)).over(so_far).alias(k) for k in keys])
    new = joined.where(F.col("LOAD") > F.lit(last)) if last is not None else joined
    new.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def key_counts_by_load(spark: SparkSession, root: str, first: datetime.date = datetime.date(2019, 1, 1)) -> DataFrame:
    """Games, teams and players received so far after each monthly load of the player feed.

    Loads before ``first`` are stored in one run and the later ones in a second, which
    reads only its own rows.
    """
    box, path = feed(spark, root, "player_box"), run_folder(spark, "load_counts")
    add_monthly_loads(spark, box.where(F.col("ingested_at") < F.lit(first).cast("timestamp")), path)
    stored = add_monthly_loads(spark, box, path)
    return stored.select("LOAD", "ROWS", *[F.theta_sketch_estimate(k).alias(k) for k in ("GAMES", "TEAMS", "PLAYERS")])


# --- season records -------------------------------------------------------

def team_season_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Win-loss records, home and away splits and point margins of every team
    in every season and season type."""
    games = pair_sides(current_team_rows(feed(spark, root, "team_game_log")))
    return team_season_records(games)


# Records per season, season type and team.
TEAM_SEASON_RECORDS_SQL = "WITH " + GAMES_SQL_CTE + """,
s AS (SELECT SEASON, SEASON_TYPE, HOME_TEAM_ID AS TEAM_ID, true AS IS_HOME, HOME_WL AS WL,
             HOME_PTS AS PTS, AWAY_PTS AS OPP_PTS FROM games
      UNION ALL
      SELECT SEASON, SEASON_TYPE, AWAY_TEAM_ID, false, AWAY_WL, AWAY_PTS, HOME_PTS FROM games)
SELECT SEASON, SEASON_TYPE, TEAM_ID, count(*) AS GAMES,
       count(*) FILTER (WHERE WL = 'W') AS WINS,
       count(*) FILTER (WHERE WL = 'L') AS LOSSES,
       CAST(count(*) FILTER (WHERE WL = 'W') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE WL IN ('W', 'L')), 0) AS WIN_PCT,
       count(*) FILTER (WHERE IS_HOME) AS HOME_GAMES,
       count(*) FILTER (WHERE IS_HOME AND WL = 'W') AS HOME_WINS,
       count(*) FILTER (WHERE NOT IS_HOME) AS AWAY_GAMES,
       count(*) FILTER (WHERE NOT IS_HOME AND WL = 'W') AS AWAY_WINS,
       avg(PTS) AS PTS_FOR, avg(OPP_PTS) AS PTS_AGAINST, avg(PTS - OPP_PTS) AS AVG_MARGIN
FROM s GROUP BY SEASON, SEASON_TYPE, TEAM_ID"""
