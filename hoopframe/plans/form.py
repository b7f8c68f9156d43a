"""Jobs over pre-game form: the feature table, its variants and statistics."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.operators.form import FORM_OUTPUT, id_prefix_block, pregame_form
from hoopframe.operators.games import build_games
from hoopframe.operators.similar import similar_earlier
from hoopframe.operators.stats import (
    apply_zscore, column_moments, feature_gram, moments_of, zscore,
)
from hoopframe.plans.common import feed, save_table
from hoopframe.plans.games import GAMES_SQL_CTE, TEAM_ROWS_SQL_CTE, load_games, regular_season
from hoopframe.schemas import FORM19, FORM_FEATURES
from hoopframe.session import run_folder
from hoopframe.sources.sinks import load_seasons, path_exists, write_partitioned
from hoopframe.sources.tables import written_once


def _form_sql(order: str, partition: str, month_filter: bool) -> str:
    means = ",\n    ".join(
        [f"coalesce(avg({c}) OVER w, 0) AS {c}" for c in FORM19])
    home = ", ".join(f"h.{c} AS HOME_{c}" for c in FORM19)
    away = ", ".join(f"a.{c} AS AWAY_{c}" for c in FORM19)
    where = "WHERE month(h.GAME_DATE) BETWEEN 1 AND 8" if month_filter else ""
    return ("WITH " + GAMES_SQL_CTE + "," + TEAM_ROWS_SQL_CTE + f""",
form AS (
  SELECT GAME_ID, GAME_DATE, HOME_TEAM_WIN, TEAM_ID, IS_HOME,
    count(*) OVER w AS GAMES_PLAYED,
    {means}
  FROM team_rows WHERE SEASON_TYPE = 'Regular Season'
  WINDOW w AS (PARTITION BY {partition} ORDER BY {order}
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT h.GAME_ID, h.GAME_DATE, h.TEAM_ID AS HOME_TEAM_ID, a.TEAM_ID AS AWAY_TEAM_ID,
       h.HOME_TEAM_WIN, h.GAMES_PLAYED AS HOME_GAMES_PLAYED, a.GAMES_PLAYED AS AWAY_GAMES_PLAYED,
       {home}, {away}
FROM form h JOIN form a ON h.GAME_ID = a.GAME_ID AND h.IS_HOME AND NOT a.IS_HOME
{where}""")


# Pre-game form: means over each team's earlier regular-season games by date.
PREGAME_FORM_SQL = _form_sql("GAME_DATE, GAME_ID", "TEAM_ID", True)
# The same with "earlier" meaning a smaller game id.
PREGAME_FORM_BY_ID_SQL = _form_sql("GAME_ID", "TEAM_ID", True)
# The same with means restarting each season and every month kept.
PREGAME_FORM_SEASON_RESET_SQL = _form_sql("GAME_DATE, GAME_ID", "TEAM_ID, SEASON", False)


def form_features(spark: SparkSession, root: str) -> DataFrame:
    """The pre-game form table (not persisted)."""
    return pregame_form(regular_season(load_games(spark, root)))


def pregame_form_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per regular-season game from January to August: both teams' games
    played and means of 19 box values and ratios over all their earlier
    games, with the home-win label; written as the feature table."""
    return save_table(spark, form_features(spark, root), "pregame_form")


def pregame_form_by_id_order(spark: SparkSession, root: str) -> DataFrame:
    """Pre-game form where a team's earlier games are those with smaller game ids."""
    games = regular_season(load_games(spark, root))
    return pregame_form(games, order=("GAME_ID",), block=id_prefix_block("GAME_ID", 8))


def pregame_form_season_reset(spark: SparkSession, root: str) -> DataFrame:
    """Pre-game form whose running means restart every season, all months kept."""
    games = regular_season(load_games(spark, root))
    return pregame_form(games, reset_by_season=True, months=None)


# Moments of every feature column of the form table.
COLUMN_MOMENTS_SQL = ("WITH f AS (" + PREGAME_FORM_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS FEATURE, count({c}) AS N, avg({c}) AS MEAN, stddev_pop({c}) AS STD FROM f"
    for c in FORM_FEATURES))


def column_moments_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and population deviation of each pre-game form feature."""
    return column_moments(form_features(spark, root), FORM_FEATURES)


def zscore_features(spark: SparkSession, root: str) -> DataFrame:
    """Each form feature standardized by the table's own mean and deviation."""
    form = form_features(spark, root).select("GAME_ID", "HOME_TEAM_WIN", *FORM_FEATURES)
    return zscore(save_table(spark, form, "form"), FORM_FEATURES)


def refresh_form(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Bring the form table stored at ``path`` up to date with ``log``; returns what changed.

    One row per game that was added, removed or has other values: GAME_ID, GAME_DATE,
    CHANGE and COLUMNS_CHANGED. A correction also moves later games of its team. Figures
    count as equal within 1e-9. Only seasons with changes are written again, so a second
    run changes nothing.
    """
    new = written_once(pregame_form(regular_season(build_games(log)), keep_season=True), "form")
    columns = [c for c in FORM_OUTPUT if c != "GAME_ID"]
    if not path_exists(spark, path):
        write_partitioned(new.limit(0), path, ["SEASON"])
    old = spark.read.schema(new.schema).parquet(path)
    both = old.withColumn("_old", F.lit(True)).alias("o").join(new.withColumn("_new", F.lit(True)).alias("n"), "GAME_ID", "full")

    def differs(c: str) -> Column:
        o, n = F.col(f"o.{c}"), F.col(f"n.{c}")
        if new.schema[c].dataType.typeName() == "double":
            return ~(o.eqNullSafe(n) | F.coalesce(F.abs(o - n) <= 1e-9, F.lit(False)))
        return ~o.eqNullSafe(n)

    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    changed = both.select(
        "GAME_ID", F.coalesce("n.GAME_DATE", "o.GAME_DATE").alias("GAME_DATE"), change.alias("CHANGE"),
        F.array("o.SEASON", "n.SEASON").alias("SEASONS"), sum((differs(c).cast("int") for c in columns), F.lit(0)).alias("COLUMNS_CHANGED"))
    changed = written_once(changed.where(F.col("COLUMNS_CHANGED") > 0), "form_changes")
    years = [r[0] for r in changed.select(F.explode("SEASONS")).where("col is not null").distinct().collect()]
    if years:
        load_seasons(spark, new, path, years)
    counted = F.when(F.col("CHANGE") == "changed", F.col("COLUMNS_CHANGED"))
    return changed.select("GAME_ID", "GAME_DATE", "CHANGE", counted.alias("COLUMNS_CHANGED"))


CORRECTED_SINCE = datetime.datetime(2021, 1, 1)


def refresh_corrected_form(spark: SparkSession, root: str, loaded: datetime.datetime = CORRECTED_SINCE) -> DataFrame:
    """Store the form table as it was at the load time ``loaded``, refresh it from all rows
    received since, and list the games played before then whose form or label changed."""
    log, path = feed(spark, root, "team_game_log"), run_folder(spark, "stored_form")
    refresh_form(spark, log.where(F.col("ingested_at") < F.lit(loaded).cast("timestamp")), path)
    return refresh_form(spark, log, path).where(F.col("GAME_DATE") < F.lit(loaded.date()))


def _refresh_sql() -> str:
    then = PREGAME_FORM_SQL.replace("FROM team_game_log)", f"FROM team_game_log WHERE ingested_at < TIMESTAMP '{CORRECTED_SINCE}')")
    differ = " + ".join(
        f"CAST(NOT (o.{c} IS NOT DISTINCT FROM n.{c}{' OR coalesce(abs(o.' + c + ' - n.' + c + ') <= 1e-9, false)' if c in FORM_FEATURES else ''}) AS INTEGER)"
        for c in FORM_OUTPUT if c != "GAME_ID")
    return f"""
WITH o AS ({then}), n AS ({PREGAME_FORM_SQL}),
d AS (SELECT coalesce(n.GAME_ID, o.GAME_ID) AS GAME_ID, coalesce(n.GAME_DATE, o.GAME_DATE) AS GAME_DATE,
             CASE WHEN o.GAME_ID IS NULL THEN 'added' WHEN n.GAME_ID IS NULL THEN 'removed' ELSE 'changed' END AS CHANGE,
             {differ} AS N FROM o FULL JOIN n ON o.GAME_ID = n.GAME_ID)
SELECT GAME_ID, GAME_DATE, CHANGE, CASE WHEN CHANGE = 'changed' THEN CAST(N AS INTEGER) END AS COLUMNS_CHANGED
FROM d WHERE N > 0 AND GAME_DATE < DATE '{CORRECTED_SINCE.date()}'"""


# Past games whose form or label changed after the stored table was loaded.
REFRESH_CORRECTED_FORM_SQL = _refresh_sql()


def similar_past_games(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every game the ``k`` earlier games whose teams came in with the most similar
    form, and who won them.

    Similarity is the cosine between the standardized form features of both games, over
    all earlier dates, teams and seasons.
    """
    form = form_features(spark, root).select("GAME_ID", "GAME_DATE", "HOME_TEAM_WIN", *FORM_FEATURES)
    scaled = save_table(spark, zscore(save_table(spark, form, "form"), FORM_FEATURES), "scaled_form")
    past = scaled.select(F.col("GAME_ID").alias("SIMILAR_ID"), F.col("GAME_DATE").alias("SIMILAR_DATE"),
                         F.col("HOME_TEAM_WIN").alias("SIMILAR_HOME_WIN"))
    return similar_earlier(scaled, "GAME_ID", "GAME_DATE", FORM_FEATURES, k).join(past, "SIMILAR_ID").select(
        "GAME_ID", "RANK", "SIMILAR_ID", "SIMILAR_DATE", "SIMILARITY", "SIMILAR_HOME_WIN")


def fit_apply_scaler_job(spark: SparkSession, root: str, first_test_season: int = 2021) -> DataFrame:
    """Moments learned on seasons before ``first_test_season``, applied to all rows."""
    games = regular_season(load_games(spark, root))
    form = pregame_form(games, keep_season=True)
    form = save_table(spark, form.withColumn("IS_TRAIN", F.col("SEASON") < first_test_season), "form")
    moments = moments_of(form.where("IS_TRAIN"), FORM_FEATURES)
    return apply_zscore(form, moments).select(
        "GAME_ID", "SEASON", "IS_TRAIN", "HOME_TEAM_WIN", *FORM_FEATURES)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Form features packed into one array per game (nulls as 0) beside the label."""
    form = form_features(spark, root)
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FORM_FEATURES])
    return form.select("GAME_ID", feats.alias("FEATURES"),
                       F.col("HOME_TEAM_WIN").cast("double").alias("LABEL"))


def feature_gram_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature-by-feature products of the form table divided by the column count."""
    return feature_gram(form_features(spark, root), FORM_FEATURES)


def _gram_sql() -> str:
    parts = [f"SELECT '{a}' AS COL_A, '{b}' AS COL_B, "
             f"sum(coalesce({a}, 0) * coalesce({b}, 0)) / 38.0 AS VALUE FROM f"
             for a in FORM_FEATURES for b in FORM_FEATURES]
    return "WITH f AS MATERIALIZED (" + PREGAME_FORM_SQL + ")\n" + "\nUNION ALL\n".join(parts)


# Feature-by-feature products of the form table over the column count.
FEATURE_GRAM_SQL = _gram_sql()


def _zscore_sql(train_filter: str | None) -> str:
    src = "f" if train_filter is None else f"(SELECT * FROM f WHERE {train_filter}) t"
    moms = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FORM_FEATURES)
    zs = ", ".join(f"({c} - m_{c}) / NULLIF(s_{c}, 0) AS {c}" for c in FORM_FEATURES)
    return moms, zs, src


def _zscore_features_sql() -> str:
    moms, zs, src = _zscore_sql(None)
    return ("WITH f AS (" + PREGAME_FORM_SQL + f"),\nm AS (SELECT {moms} FROM {src})\n"
            f"SELECT GAME_ID, HOME_TEAM_WIN, {zs} FROM f, m")


# Form features standardized by the table's own moments.
ZSCORE_FEATURES_SQL = _zscore_features_sql()


def _fit_apply_scaler_sql(first_test_season: int = 2021) -> str:
    moms, zs, src = _zscore_sql(f"SEASON < {first_test_season}")
    form = PREGAME_FORM_SQL.replace("SELECT h.GAME_ID, h.GAME_DATE, h.TEAM_ID AS HOME_TEAM_ID",
                                    "SELECT h.GAME_ID, h.GAME_DATE, g.SEASON, h.TEAM_ID AS HOME_TEAM_ID", 1)
    form = form.replace("FROM form h JOIN form a ON h.GAME_ID = a.GAME_ID AND h.IS_HOME AND NOT a.IS_HOME",
                        "FROM form h JOIN form a ON h.GAME_ID = a.GAME_ID AND h.IS_HOME AND NOT a.IS_HOME"
                        " JOIN games g ON g.GAME_ID = h.GAME_ID", 1)
    return ("WITH f AS (" + form + f"),\nm AS (SELECT {moms} FROM {src})\n"
            f"SELECT GAME_ID, SEASON, SEASON < {first_test_season} AS IS_TRAIN, HOME_TEAM_WIN, {zs} FROM f, m")


# Form features standardized by moments of seasons before 2021.
FIT_APPLY_SCALER_SQL = _fit_apply_scaler_sql()

# Form features packed as one array per game.
ASSEMBLE_FEATURES_SQL = ("WITH f AS (" + PREGAME_FORM_SQL + ")\nSELECT GAME_ID, list_value("
                         + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c in FORM_FEATURES)
                         + ") AS FEATURES, CAST(HOME_TEAM_WIN AS DOUBLE) AS LABEL FROM f")


def _similar_past_games_sql() -> str:
    square = " + ".join(f"coalesce({c}, 0) * coalesce({c}, 0)" for c in FORM_FEATURES)
    dot = " + ".join(f"coalesce(a.{c}, 0) * coalesce(b.{c}, 0)" for c in FORM_FEATURES)
    dated = ZSCORE_FEATURES_SQL.replace("SELECT GAME_ID, HOME_TEAM_WIN,", "SELECT GAME_ID, GAME_DATE, HOME_TEAM_WIN,")
    return f"""
WITH z AS MATERIALIZED (SELECT *, sqrt({square}) AS LEN FROM ({dated}) t),
p AS (SELECT a.GAME_ID, b.GAME_ID AS SIMILAR_ID, b.GAME_DATE AS SIMILAR_DATE,
             round(coalesce(({dot}) / nullif(a.LEN * b.LEN, 0), 0), 6) AS SIMILARITY, b.HOME_TEAM_WIN AS SIMILAR_HOME_WIN
      FROM z a JOIN z b ON b.GAME_DATE < a.GAME_DATE)
SELECT GAME_ID, CAST(row_number() OVER w AS INTEGER) AS RANK, SIMILAR_ID, SIMILAR_DATE, SIMILARITY, SIMILAR_HOME_WIN
FROM p WINDOW w AS (PARTITION BY GAME_ID ORDER BY SIMILARITY DESC, SIMILAR_ID) QUALIFY row_number() OVER w <= 10"""


# The ten most similar earlier games of every game, by all pairs.
SIMILAR_PAST_GAMES_SQL = _similar_past_games_sql()
