"""Jobs behind playoff simulation: per-team distribution fits, histograms,
synthetic games, matchup scoring and series/round result tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.ml import models as M
from hoopframe.operators.fitting import best_fit
from hoopframe.operators import distributions as D
from hoopframe.operators import results as R
from hoopframe.plans.games import GAMES_SQL_CTE, load_games
from hoopframe.plans.models import SVM_FEATURES, svm_grid_search, svm_table
from hoopframe.schemas import SVM5

FIT_FROM = datetime.date(2022, 10, 2)


def recent_values(spark: SparkSession, root: str, since: datetime.date = FIT_FROM) -> DataFrame:
    games = load_games(spark, root).where(F.col("GAME_DATE") >= F.lit(since))
    return D.team_feature_values(games, SVM5)


def fit_normal_distributions(spark: SparkSession, root: str,
                             since: datetime.date = FIT_FROM) -> DataFrame:
    """Normal fit per team and feature over games from 2022-10-02 on."""
    return D.fit_normal(recent_values(spark, root, since))


def _values_sql(since: str) -> str:
    parts = []
    for side in ("HOME", "AWAY"):
        for f in SVM5:
            parts.append(f"SELECT {side}_TEAM_ID AS TEAM_ID, '{f}' AS FEATURE, "
                         f"CAST({side}_{f} AS DOUBLE) AS VALUE FROM games "
                         f"WHERE GAME_DATE >= DATE '{since}' AND {side}_{f} IS NOT NULL")
    return "v AS (" + "\nUNION ALL\n".join(parts) + ")"


_VALUES_CTE = _values_sql("2022-10-02")

# Normal fits per team and feature.
FIT_NORMAL_DISTRIBUTIONS_SQL = "WITH " + GAMES_SQL_CTE + "," + _VALUES_CTE + """
SELECT TEAM_ID, FEATURE, 'norm' AS FAMILY, count(*) AS N, avg(VALUE) AS LOC, stddev_pop(VALUE) AS SCALE
FROM v GROUP BY TEAM_ID, FEATURE"""


def feature_histograms(spark: SparkSession, root: str, since: datetime.date = FIT_FROM) -> DataFrame:
    """100-bin density histogram per team and feature over recent games."""
    return D.density_histogram(recent_values(spark, root, since))


# Density histograms per team and feature.
FEATURE_HISTOGRAMS_SQL = "WITH " + GAMES_SQL_CTE + "," + _VALUES_CTE + """,
s AS (SELECT TEAM_ID, FEATURE, min(VALUE) AS lo, max(VALUE) AS hi, count(*) AS n,
             (max(VALUE) - min(VALUE)) / 100.0 AS w
      FROM v GROUP BY TEAM_ID, FEATURE HAVING max(VALUE) > min(VALUE)),
c AS (SELECT v.TEAM_ID, v.FEATURE, CAST(least(floor((VALUE - lo) / w), 99) AS INTEGER) AS BIN, count(*) AS cnt
      FROM v JOIN s USING (TEAM_ID, FEATURE) GROUP BY 1, 2, 3),
g AS (SELECT s.*, CAST(b.BIN AS INTEGER) AS BIN FROM s, range(100) AS b(BIN))
SELECT g.TEAM_ID, g.FEATURE, g.BIN, lo + g.BIN * w AS LOW, lo + (g.BIN + 1) * w AS HIGH,
       coalesce(cnt, 0) AS COUNT, coalesce(cnt, 0) / (n * w) AS DENSITY
FROM g LEFT JOIN c ON c.TEAM_ID = g.TEAM_ID AND c.FEATURE = g.FEATURE AND c.BIN = g.BIN"""


def sample_team_games(spark: SparkSession, root: str, n: int = 1000, seed: int = 42,
                      since: datetime.date = FIT_FROM) -> DataFrame:
    """1,000 seeded synthetic games per team from its per-feature normal fits."""
    fits = fit_normal_distributions(spark, root, since)
    return D.sample_normal_rows(fits, SVM5, n, seed)


def series_table(spark: SparkSession, root: str) -> DataFrame:
    games = load_games(spark, root).where(F.col("SEASON_TYPE") == "Playoffs")
    return R.series_winners(games)


def series_winners(spark: SparkSession, root: str) -> DataFrame:
    """Winner of every best-of-seven playoff series."""
    return series_table(spark, root)


# Best-of-seven series and winners.
SERIES_SQL_CTE = """
pg AS (SELECT *, least(HOME_TEAM_ID, AWAY_TEAM_ID) AS lo, greatest(HOME_TEAM_ID, AWAY_TEAM_ID) AS hi,
              CASE WHEN HOME_TEAM_WIN = 1 THEN HOME_TEAM_ID ELSE AWAY_TEAM_ID END AS winner
       FROM games WHERE SEASON_TYPE = 'Playoffs'),
ps AS (SELECT *, CAST((row_number() OVER (PARTITION BY SEASON, lo, hi ORDER BY GAME_DATE, GAME_ID) - 1) / 7 AS INTEGER) AS SERIES
       FROM pg),
sr AS (SELECT SEASON, SERIES, lo, hi, arg_min(HOME_TEAM_ID, GAME_DATE::VARCHAR || GAME_ID) AS TEAM1,
              count(*) AS GAMES, count(*) FILTER (WHERE winner = lo) AS lw,
              count(*) FILTER (WHERE winner = hi) AS hw
       FROM ps GROUP BY SEASON, SERIES, lo, hi),
series AS (SELECT SEASON, SERIES, TEAM1, CASE WHEN TEAM1 = lo THEN hi ELSE lo END AS TEAM2, GAMES,
                  CASE WHEN TEAM1 = lo THEN lw ELSE hw END AS TEAM1_WINS FROM sr),
winners AS (SELECT *, CASE WHEN TEAM1_WINS >= 4 THEN TEAM1 ELSE TEAM2 END AS WINNER FROM series)
"""
SERIES_WINNERS_SQL = "WITH " + GAMES_SQL_CTE + "," + SERIES_SQL_CTE + " SELECT * FROM winners"


def round_win_counts(spark: SparkSession, root: str) -> DataFrame:
    """Series won per season and team, zeros included."""
    return R.round_win_counts(series_table(spark, root))


_COUNTS_CTE = """,
teams AS (SELECT DISTINCT SEASON, TEAM1 AS TEAM_ID FROM winners UNION SELECT DISTINCT SEASON, TEAM2 FROM winners),
counts AS (SELECT t.SEASON, t.TEAM_ID, CAST(count(w.WINNER) AS BIGINT) AS WINS
           FROM teams t LEFT JOIN winners w ON w.SEASON = t.SEASON AND w.WINNER = t.TEAM_ID
           GROUP BY t.SEASON, t.TEAM_ID)"""
ROUND_WIN_COUNTS_SQL = "WITH " + GAMES_SQL_CTE + "," + SERIES_SQL_CTE + _COUNTS_CTE + \
    " SELECT * FROM counts"


def round_win_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of its season's series wins."""
    return R.round_win_shares(R.round_win_counts(series_table(spark, root)))


ROUND_WIN_SHARES_SQL = "WITH " + GAMES_SQL_CTE + "," + SERIES_SQL_CTE + _COUNTS_CTE + """
SELECT SEASON, TEAM_ID, WINS, WINS / sum(WINS) OVER (PARTITION BY SEASON) AS SHARE FROM counts"""


def score_matchups(spark: SparkSession, root: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Classify synthetic games between each series' two teams, the first at
    home, with the penalty-searched linear SVM: per pair and draw, whether
    TEAM1 is predicted to win."""
    pairs = series_table(spark, root).select("TEAM1", "TEAM2").distinct()
    samples = sample_team_games(spark, root, n, seed)
    home = samples.select(F.col("TEAM_ID").alias("TEAM1"), "DRAW",
                          *[F.col(f).alias(f"HOME_{f}") for f in SVM5])
    away = samples.select(F.col("TEAM_ID").alias("TEAM2"), "DRAW",
                          *[F.col(f).alias(f"AWAY_{f}") for f in SVM5])
    rows = pairs.join(home, "TEAM1").join(away, ["TEAM2", "DRAW"])
    _, _, model = svm_grid_search(svm_table(spark, root, datetime.date(2023, 4, 10)))
    scored = model.transform(rows.withColumn("LABEL", F.lit(0.0)))
    return scored.select("TEAM1", "TEAM2", "DRAW",
                         F.col("prediction").cast("int").alias("TEAM1_WIN"))


def best_distribution_fit(spark: SparkSession, root: str, since: datetime.date = FIT_FROM) -> DataFrame:
    """Per team and feature over recent games: the best of thirteen
    distribution families by squared error against the density histogram."""
    return best_fit(recent_values(spark, root, since))
