"""Jobs over player feeds: minutes, top players, specs, sides, rosters,
vocabularies, indicator positions and attribute correlations."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions import height_cm, parse_number
from hoopframe.operators import players as P
from hoopframe.operators.form import PLAYER_FORM, player_form
from hoopframe.operators.stats import correlation_matrix
from hoopframe.plans.common import feed, save_table
from hoopframe.plans.games import GAMES_SQL_CTE, load_games, regular_season
from hoopframe.sources.sinks import latest_per_key

_CANON = "CASE WHEN length(GAME_ID) >= 10 THEN GAME_ID ELSE lpad(GAME_ID, 10, '0') END"


PLAYER_FIGURES = ["TO" if c == "TOV" else c for c in PLAYER_FORM]


def _minutes_sql(c: str) -> str:
    return (f"CASE WHEN strpos({c}, ':') > 0 THEN TRY_CAST(split_part({c}, ':', 1) AS DOUBLE)"
            f" + TRY_CAST(substr({c}, strpos({c}, ':') + 1) AS DOUBLE) / 60 END")


def _height_sql(c: str) -> str:
    return (f"CASE WHEN strpos({c}, '-') > 0 THEN TRY_CAST(split_part({c}, '-', 1) AS DOUBLE) * 30.48"
            f" + TRY_CAST(substr({c}, strpos({c}, '-') + 1) AS DOUBLE) * 2.54 END")


# Distinct player rows with canonical ids, as a CTE.
_PLAYER_ROWS_CTE = f"""
pr AS (SELECT DISTINCT * REPLACE ({_CANON} AS GAME_ID) FROM player_box WHERE PLAYER_ID IS NOT NULL)"""


# The newest values per game and player, as a CTE; equally new rows give their greatest values.
_CURRENT_PLAYERS_CTE = f"""
cp AS (SELECT GAME_ID, PLAYER_ID, {", ".join(f'max("{c}") AS "{c}"' for c in ["TEAM_ID", *PLAYER_FIGURES])}
       FROM (SELECT *, rank() OVER (PARTITION BY GAME_ID, PLAYER_ID ORDER BY ingested_at DESC) AS rn
             FROM (SELECT * REPLACE ({_CANON} AS GAME_ID) FROM player_box WHERE PLAYER_ID IS NOT NULL) x) y
       WHERE rn = 1 GROUP BY GAME_ID, PLAYER_ID)"""


def player_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    """Player rows with clock minutes as decimals and whether the player took part."""
    return P.player_minutes(feed(spark, root, "player_box"))


# Parsed minutes per distinct player row.
PLAYER_MINUTES_SQL = "WITH " + _PLAYER_ROWS_CTE + f"""
SELECT GAME_ID, TEAM_ID, PLAYER_ID, MIN AS MIN_TEXT, {_minutes_sql('MIN')} AS MINUTES,
       COMMENT IS NULL OR trim(COMMENT) = '' AS DID_PLAY FROM pr"""


def top_k_players_job(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The eight players with most minutes for each game and team."""
    return P.top_k_players(feed(spark, root, "player_box"), k)


# Top eight players by minutes per game and team.
TOP_K_PLAYERS_SQL = "WITH " + _PLAYER_ROWS_CTE + f""",
m AS (SELECT GAME_ID, TEAM_ID, PLAYER_ID, {_minutes_sql('MIN')} AS MINUTES FROM pr),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY GAME_ID, TEAM_ID
                                        ORDER BY MINUTES DESC NULLS LAST, PLAYER_ID) AS INTEGER) AS RANK
      FROM m)
SELECT GAME_ID, TEAM_ID, PLAYER_ID, RANK, MINUTES FROM r WHERE RANK <= 8"""


def player_physicals(spark: SparkSession, root: str) -> DataFrame:
    """Each player's latest profile with height in cm, weight as a number and
    experience, plus how many distinct fetches the player has."""
    bio = feed(spark, root, "player_bio").dropDuplicates()
    fetches = bio.groupBy("PERSON_ID").agg(F.count(F.lit(1)).alias("FETCHES"))
    latest = latest_per_key(bio, ["PERSON_ID"], "fetched_at")
    return latest.join(fetches, "PERSON_ID").select(
        "PERSON_ID", height_cm("HEIGHT").alias("HEIGHT_CM"),
        parse_number("WEIGHT").alias("WEIGHT"), "SEASON_EXP", "COUNTRY", "POSITION",
        F.col("fetched_at").alias("FETCHED_AT"), "FETCHES")


# Latest profile per player.
PLAYER_PHYSICALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM player_bio),
r AS (SELECT *, row_number() OVER (PARTITION BY PERSON_ID ORDER BY fetched_at DESC) AS rn,
             count(*) OVER (PARTITION BY PERSON_ID) AS FETCHES FROM d)
SELECT PERSON_ID, {_height_sql('HEIGHT')} AS HEIGHT_CM, TRY_CAST(trim(WEIGHT) AS DOUBLE) AS WEIGHT,
       SEASON_EXP, COUNTRY, POSITION, fetched_at AS FETCHED_AT, FETCHES FROM r WHERE rn = 1"""


def recent_players(directory: DataFrame, year: int, n: int) -> DataFrame:
    """Directory rows whose last active season is later than ``year - n``."""
    to_year = F.trim("TO_YEAR").try_cast("int")
    return (directory.withColumn("_to", to_year).where(F.col("_to") > year - n)
            .select("PERSON_ID", F.col("_to").alias("TO_YEAR"), "DISPLAY_FIRST_LAST"))


def recent_players_job(spark: SparkSession, root: str, year: int = 2023, n: int = 10) -> DataFrame:
    """Players active in the ten seasons before 2023."""
    return recent_players(feed(spark, root, "player_directory"), year, n)


# Players whose last season is after 2013.
RECENT_PLAYERS_SQL = """
SELECT PERSON_ID, TRY_CAST(trim(TO_YEAR) AS INTEGER) AS TO_YEAR, DISPLAY_FIRST_LAST
FROM player_directory WHERE TRY_CAST(trim(TO_YEAR) AS INTEGER) > 2013"""


def ingest_player_specs(directory: DataFrame, career: DataFrame, bio: DataFrame, year: int,
                        n: int) -> DataFrame:
    """Season statistics of recently active players with their latest profile."""
    recent = recent_players(directory, year, n).select(F.col("PERSON_ID").alias("PLAYER_ID"))
    specs = P.season_specs(career.join(recent, "PLAYER_ID", "left_semi"), bio)
    return specs.select("PLAYER_ID", "SEASON_ID", "TEAM_ID", "PLAYER_AGE", "GP", "MIN", "FGM",
                        "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
                        "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
                        "HEIGHT_CM", "WEIGHT", "SEASON_EXP")


def ingest_player_specs_job(spark: SparkSession, root: str, year: int = 2023,
                            n: int = 10) -> DataFrame:
    """Season statistics and physical profile of players active after 2013."""
    return ingest_player_specs(feed(spark, root, "player_directory"),
                               feed(spark, root, "player_career"),
                               feed(spark, root, "player_bio"), year, n)


# Season spec rows joined to the latest profile, as a CTE.
_SPECS_CTE = f"""
c AS (SELECT DISTINCT * FROM player_career),
cr AS (SELECT *, row_number() OVER (PARTITION BY PLAYER_ID, SEASON_ID
                                    ORDER BY (TEAM_ID = 0) DESC, TEAM_ID DESC) AS rn FROM c),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PERSON_ID ORDER BY fetched_at DESC) AS rn
                     FROM player_bio) x WHERE rn = 1),
specs AS (SELECT cr.* EXCLUDE (rn), {_height_sql('b.HEIGHT')} AS HEIGHT_CM,
                 TRY_CAST(trim(b.WEIGHT) AS DOUBLE) AS WEIGHT, b.SEASON_EXP
          FROM cr JOIN b ON cr.PLAYER_ID = b.PERSON_ID WHERE cr.rn = 1)"""

# Specs of players active after 2013.
INGEST_PLAYER_SPECS_SQL = "WITH " + _SPECS_CTE + """
SELECT PLAYER_ID, SEASON_ID, TEAM_ID, PLAYER_AGE, GP, MIN, FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT,
       FTM, FTA, FT_PCT, OREB, DREB, REB, AST, STL, BLK, TOV, PF, PTS, HEIGHT_CM, WEIGHT, SEASON_EXP
FROM specs WHERE PLAYER_ID IN (SELECT PERSON_ID FROM player_directory
                               WHERE TRY_CAST(trim(TO_YEAR) AS INTEGER) > 2013)"""


def _top_players(spark: SparkSession, root: str, seasons: Sequence[int], k: int,
                 season_type: str = "Regular Season") -> DataFrame:
    specs = P.season_specs(feed(spark, root, "player_career"), feed(spark, root, "player_bio"))
    return P.season_top_players(load_games(spark, root), feed(spark, root, "player_box"), specs,
                                seasons, k, season_type)


def _top_stats(spark: SparkSession, root: str, season: int, k: int) -> DataFrame:
    return _top_players(spark, root, [season], k).drop("SEASON", "HOME_TEAM_WIN")


def top_player_stats_job(spark: SparkSession, root: str, season: int = 2021,
                         k: int = 8) -> DataFrame:
    """Season 2021 regular-season game sides' top-8 minute players with season attributes."""
    return _top_stats(spark, root, season, k)


def _top_stats_sql(season: int, k: int) -> str:
    label = f"{season}-{(season + 1) % 100:02d}"
    return ("WITH " + GAMES_SQL_CTE + "," + _CURRENT_PLAYERS_CTE + "," + _SPECS_CTE + f""",
m AS (SELECT GAME_ID, TEAM_ID, PLAYER_ID, {_minutes_sql('MIN')} AS MINUTES FROM cp),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY GAME_ID, TEAM_ID
                                        ORDER BY MINUTES DESC NULLS LAST, PLAYER_ID) AS INTEGER) AS RANK
      FROM m),
top AS (SELECT r.*, g.HOME_TEAM_ID FROM r JOIN games g ON r.GAME_ID = g.GAME_ID
        WHERE RANK <= {k} AND g.SEASON = {season} AND g.SEASON_TYPE = 'Regular Season')
SELECT top.GAME_ID, CASE WHEN top.TEAM_ID = top.HOME_TEAM_ID THEN 'HOME' ELSE 'AWAY' END AS SIDE,
       top.PLAYER_ID, RANK, MINUTES, s.PLAYER_AGE, s.MIN, s.FGM, s.FGA, s.FG_PCT, s.FG3M, s.FG3A,
       s.FG3_PCT, s.FTM, s.FTA, s.FT_PCT, s.OREB, s.DREB, s.REB, s.AST, s.STL, s.BLK, s.TOV, s.PF,
       s.PTS, s.HEIGHT_CM, s.WEIGHT, s.SEASON_EXP
FROM top JOIN specs s ON top.PLAYER_ID = s.PLAYER_ID AND s.SEASON_ID = '{label}'""")


# Top-8 players of season 2021 games with their season attributes.
TOP_PLAYER_STATS_SQL = _top_stats_sql(2021, 8)


def side_player_lists_job(spark: SparkSession, root: str, season: int = 2021,
                          k: int = 8) -> DataFrame:
    """Per game side of season 2021: aligned lists of top players' ids, points,
    minutes and heights."""
    return P.side_player_lists(_top_stats(spark, root, season, k))


# Aligned lists per game side.
SIDE_PLAYER_LISTS_SQL = ("WITH t AS (" + TOP_PLAYER_STATS_SQL + """)
SELECT GAME_ID, SIDE, list(PLAYER_ID ORDER BY PLAYER_ID) AS PLAYER_IDS,
       list(PTS ORDER BY PLAYER_ID) AS PTS, list(MIN ORDER BY PLAYER_ID) AS MIN,
       list(HEIGHT_CM ORDER BY PLAYER_ID) AS HEIGHT_CM
FROM t GROUP BY GAME_ID, SIDE""")


def feature_correlations(spark: SparkSession, root: str, season: int = 2021, k: int = 5) -> DataFrame:
    """Pearson correlations of top-5 players' season attributes and the home-win label."""
    rows = _top_players(spark, root, [season], k).withColumnRenamed("HOME_TEAM_WIN", "LABEL")
    return correlation_matrix(rows, [*P.PLAYER_ATTRIBUTES, "LABEL"])


def player_slot_dataset(spark: SparkSession, root: str, season: int = 2021, k: int = 8,
                        attributes: Sequence[str] = P.PLAYER_ATTRIBUTES,
                        season_type: str = "Regular Season") -> DataFrame:
    """One wide training row per game of a season: the home-win label and all
    attributes of both sides' eight players with most minutes."""
    return P.player_slots(_top_players(spark, root, [season], k, season_type), k, attributes)


def multi_season_dataset(spark: SparkSession, root: str, seasons: Sequence[int] = tuple(range(2013, 2023)),
                         k: int = 3, attributes: Sequence[str] = P.CORE_ATTRIBUTES,
                         season_type: str = "Regular Season") -> DataFrame:
    """One wide training row per game of ten seasons, with the core attributes
    of both sides' three players with most minutes, each from the game's season."""
    return P.player_slots(_top_players(spark, root, seasons, k, season_type), k, attributes)


def player_pregame_form(spark: SparkSession, root: str) -> DataFrame:
    """Every player listed in a regular-season game with the averages of their
    earlier games, free of hindsight."""
    return player_form(regular_season(load_games(spark, root)), feed(spark, root, "player_box"))


# Means over each player's earlier regular-season games.
PLAYER_PREGAME_FORM_SQL = "WITH " + GAMES_SQL_CTE + "," + _CURRENT_PLAYERS_CTE + f""",
r AS (SELECT cp.* REPLACE ({_minutes_sql('MIN')} AS MIN), g.GAME_DATE, g.HOME_TEAM_ID, g.HOME_TEAM_WIN
      FROM cp JOIN games g ON cp.GAME_ID = g.GAME_ID WHERE g.SEASON_TYPE = 'Regular Season')
SELECT GAME_ID, PLAYER_ID, TEAM_ID, CASE WHEN TEAM_ID = HOME_TEAM_ID THEN 'HOME' ELSE 'AWAY' END AS SIDE,
       GAME_DATE, HOME_TEAM_WIN, count(PTS) OVER w AS GAMES_PLAYED,
       {", ".join(f'coalesce(avg("{c}") OVER w, 0) AS {f}' for c, f in zip(PLAYER_FIGURES, PLAYER_FORM))}
FROM r WINDOW w AS (PARTITION BY PLAYER_ID ORDER BY GAME_DATE, GAME_ID
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def player_game_sides_job(spark: SparkSession, root: str) -> DataFrame:
    """Each player appearance with its game's date, side and home-win label."""
    return P.player_game_sides(load_games(spark, root), feed(spark, root, "player_box"))


# Player appearances with side and label.
PLAYER_GAME_SIDES_SQL = "WITH " + GAMES_SQL_CTE + "," + _PLAYER_ROWS_CTE + """
SELECT pr.GAME_ID, PLAYER_ID, TEAM_ID,
       CASE WHEN TEAM_ID = g.HOME_TEAM_ID THEN 'HOME' ELSE 'AWAY' END AS SIDE,
       g.GAME_DATE, g.HOME_TEAM_WIN, MIN
FROM pr JOIN games g ON pr.GAME_ID = g.GAME_ID"""


def game_rosters_job(spark: SparkSession, root: str) -> DataFrame:
    """For every game, the sorted player ids listed for each side."""
    return P.game_rosters(load_games(spark, root), feed(spark, root, "player_box"))


# Sorted rosters per game side.
GAME_ROSTERS_SQL = "WITH " + GAMES_SQL_CTE + "," + _PLAYER_ROWS_CTE + """
SELECT g.GAME_ID,
       coalesce(list_sort(list(DISTINCT PLAYER_ID) FILTER (WHERE TEAM_ID = g.HOME_TEAM_ID)), []) AS HOME_PLAYERS,
       coalesce(list_sort(list(DISTINCT PLAYER_ID) FILTER (WHERE TEAM_ID = g.AWAY_TEAM_ID)), []) AS AWAY_PLAYERS
FROM games g LEFT JOIN pr ON pr.GAME_ID = g.GAME_ID GROUP BY g.GAME_ID"""


def team_player_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Home-team, away-team and player vocabularies with 0-based positions."""
    return P.vocabularies(load_games(spark, root), feed(spark, root, "player_box"))


# Vocabularies with positions and row counts.
TEAM_PLAYER_VOCABULARY_SQL = "WITH " + GAMES_SQL_CTE + "," + _PLAYER_ROWS_CTE + """,
v AS (SELECT 'HOME_TEAM' AS KIND, HOME_TEAM_ID AS KEY_ID, count(*) AS ROWS FROM games GROUP BY 2
      UNION ALL SELECT 'AWAY_TEAM', AWAY_TEAM_ID, count(*) FROM games GROUP BY 2
      UNION ALL SELECT 'PLAYER', PLAYER_ID, count(*) FROM pr GROUP BY 2)
SELECT KIND, KEY_ID, CAST(row_number() OVER (PARTITION BY KIND ORDER BY KEY_ID) - 1 AS INTEGER) AS POSITION,
       ROWS FROM v"""


def one_hot_dataset(spark: SparkSession, root: str,
                    start: datetime.date = datetime.date(2021, 10, 19),
                    end: datetime.date = datetime.date(2022, 4, 10)) -> DataFrame:
    """Per game from 2021-10-19 to 2022-04-10: indicator positions of its home
    team, away team and listed players, with vocabularies from all games.

    The vocabulary is the encoder's fitted state: it is written once as a
    table, so the size lookup and the encoding join read it instead of
    rebuilding it from the feeds.
    """
    games = load_games(spark, root)
    box = feed(spark, root, "player_box")
    vocab = save_table(spark, P.vocabularies(games, box), "one_hot_vocabulary")
    return P.one_hot_positions(games, box, vocab, start, end)


# Indicator positions per game in the date range.
ONE_HOT_DATASET_SQL = "WITH " + GAMES_SQL_CTE + "," + _PLAYER_ROWS_CTE + """,
vh AS (SELECT HOME_TEAM_ID AS k, CAST(row_number() OVER (ORDER BY HOME_TEAM_ID) - 1 AS INTEGER) AS pos
       FROM (SELECT DISTINCT HOME_TEAM_ID FROM games) x),
va AS (SELECT AWAY_TEAM_ID AS k, CAST(row_number() OVER (ORDER BY AWAY_TEAM_ID) - 1 AS INTEGER) AS pos
       FROM (SELECT DISTINCT AWAY_TEAM_ID FROM games) x),
vp AS (SELECT PLAYER_ID AS k, CAST(row_number() OVER (ORDER BY PLAYER_ID) - 1 AS INTEGER) AS pos
       FROM (SELECT DISTINCT PLAYER_ID FROM pr) x),
g AS (SELECT * FROM games WHERE GAME_DATE BETWEEN DATE '2021-10-19' AND DATE '2022-04-10'),
l AS (SELECT g.GAME_ID, list_sort(list(DISTINCT vp.pos)) AS idx
      FROM g JOIN pr ON pr.GAME_ID = g.GAME_ID AND (pr.TEAM_ID = g.HOME_TEAM_ID OR pr.TEAM_ID = g.AWAY_TEAM_ID)
      JOIN vp ON vp.k = pr.PLAYER_ID GROUP BY g.GAME_ID)
SELECT g.GAME_ID, vh.pos AS HOME_INDEX, va.pos AS AWAY_INDEX, coalesce(l.idx, []) AS PLAYER_INDEX,
       CAST((SELECT count(*) FROM vh) AS INTEGER) AS N_HOME, CAST((SELECT count(*) FROM va) AS INTEGER) AS N_AWAY,
       CAST((SELECT count(*) FROM vp) AS INTEGER) AS N_PLAYERS, g.HOME_TEAM_WIN AS OUTCOME
FROM g JOIN vh ON vh.k = g.HOME_TEAM_ID JOIN va ON va.k = g.AWAY_TEAM_ID LEFT JOIN l ON l.GAME_ID = g.GAME_ID"""


def _correlation_sql() -> str:
    cols = P.CAREER_STATS + ["HEIGHT_CM", "WEIGHT", "SEASON_EXP", "LABEL"]
    parts = []
    for a in cols:
        for b in cols:
            r = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                 f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")
            parts.append(f"SELECT '{a}' AS COL_A, '{b}' AS COL_B, regr_count({b}, {a}) AS N, "
                         f"{r} AS R, abs({r}) AS ABS_R FROM t")
    inner = _top_stats_sql(2021, 5).replace("WITH ", "", 1)
    return ("WITH " + inner.split("\nSELECT top.GAME_ID", 1)[0] + ",\nts AS (SELECT top.GAME_ID"
            + inner.split("\nSELECT top.GAME_ID", 1)[1] + "),\nt AS MATERIALIZED (SELECT ts.*, g.HOME_TEAM_WIN AS LABEL "
            "FROM ts JOIN games g ON ts.GAME_ID = g.GAME_ID)\n" + "\nUNION ALL\n".join(parts))


# Pairwise correlations of top-5 player attributes of season 2021 and the label.
FEATURE_CORRELATIONS_SQL = _correlation_sql()
