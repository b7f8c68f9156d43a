"""Player-level operators: minutes, top-minute players, season specs,
sides, rosters and vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopframe.functions import (
    canonical_game_id, clock_minutes, height_cm, parse_number, season_label,
)
from hoopframe.operators.cleaning import distinct_player_rows
from hoopframe.operators.ranking import positions
from hoopframe.sources.sinks import latest_per_key, newest_values
from hoopframe.sources.tables import written_once

CAREER_STATS = ["PLAYER_AGE", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM",
                "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS"]
PLAYER_ATTRIBUTES = [*CAREER_STATS, "HEIGHT_CM", "WEIGHT", "SEASON_EXP"]
# Attributes without age, experience and the totals that others add up to.
CORE_ATTRIBUTES = ["MIN", "FGA", "FG_PCT", "FG3A", "FG3_PCT", "FTA", "FT_PCT", "OREB", "DREB", "AST",
                   "STL", "BLK", "TOV", "PF", "PTS", "HEIGHT_CM", "WEIGHT"]


def player_minutes(box: DataFrame) -> DataFrame:
    """Distinct player rows with clock minutes as a decimal and a took-part flag."""
    rows = distinct_player_rows(box, ["GAME_ID", "TEAM_ID", "PLAYER_ID", "MIN", "COMMENT"])
    did_play = F.col("COMMENT").isNull() | (F.trim("COMMENT") == "")
    return rows.select("GAME_ID", "TEAM_ID", "PLAYER_ID", F.col("MIN").alias("MIN_TEXT"),
                       clock_minutes("MIN").alias("MINUTES"), did_play.alias("DID_PLAY"))


def most_minutes(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` of the ``k`` players with most ``MINUTES`` per game and team, with their ``RANK``.

    Null minutes sort last but stay eligible; ties go to the lower player id.
    The rank filter is planned as a per-group limit before the final window,
    so each (game, team) group keeps at most ``k`` rows early.
    """
    w = Window.partitionBy("GAME_ID", "TEAM_ID").orderBy(
        F.desc_nulls_last("MINUTES"), F.asc("PLAYER_ID"))
    return rows.withColumn("RANK", F.row_number().over(w).cast("int")).where(F.col("RANK") <= k)


def top_k_players(box: DataFrame, k: int) -> DataFrame:
    """The ``k`` players with most minutes per game and team."""
    rows = distinct_player_rows(box, ["GAME_ID", "TEAM_ID", "PLAYER_ID", "MIN"]).withColumn("MINUTES", clock_minutes("MIN"))
    return most_minutes(rows, k).select("GAME_ID", "TEAM_ID", "PLAYER_ID", "RANK", "MINUTES")


def latest_bio(bio: DataFrame) -> DataFrame:
    """Each player's latest profile, with height in cm and weight as a number."""
    latest = latest_per_key(bio, ["PERSON_ID"], "fetched_at")
    return latest.withColumns({"HEIGHT_CM": height_cm("HEIGHT"),
                               "WEIGHT_NUM": parse_number("WEIGHT")})


def season_specs(career: DataFrame, bio: DataFrame) -> DataFrame:
    """One row per player and season: the season-total row of a traded player
    (TEAM_ID 0) or the single team row, joined to the latest profile."""
    rows = career.dropDuplicates()
    pick = latest_per_key(rows.withColumn("_tot", F.col("TEAM_ID") == 0),
                          ["PLAYER_ID", "SEASON_ID"], "_tot").drop("_tot")
    b = latest_bio(bio).select(F.col("PERSON_ID").alias("PLAYER_ID"), "HEIGHT_CM",
                               F.col("WEIGHT_NUM").alias("WEIGHT"), "SEASON_EXP")
    return pick.join(b, "PLAYER_ID")


def season_top_players(games: DataFrame, box: DataFrame, specs: DataFrame, seasons: Sequence[int],
                       k: int, season_type: str = "Regular Season") -> DataFrame:
    """Each game side's top-``k`` minute players of ``seasons`` with their
    attributes of that season, and the game's season and home-win label.

    Player rows meet the wanted games before versions are resolved and players
    ranked, so other seasons' rows go no further. Ranking happens before the
    spec join, so a player without specs leaves a gap instead of being replaced.
    """
    g = (games.where(F.col("SEASON").isin(list(seasons)) & (F.col("SEASON_TYPE") == season_type))
         .select("GAME_ID", "SEASON", "HOME_TEAM_ID", "HOME_TEAM_WIN"))
    listed = (box.where(F.col("PLAYER_ID").isNotNull())
              .withColumn("GAME_ID", canonical_game_id("GAME_ID"))
              .select("GAME_ID", "PLAYER_ID", "TEAM_ID", F.col("MIN").alias("MINUTES"), "ingested_at")
              .join(g, "GAME_ID"))
    current = newest_values(listed, [*g.columns, "PLAYER_ID"], "ingested_at")
    top = most_minutes(current.withColumn("MINUTES", clock_minutes("MINUTES")), k)
    s = specs.where(F.col("SEASON_ID").isin([season_label(F.lit(y)) for y in seasons])).drop("TEAM_ID")
    side = F.when(F.col("TEAM_ID") == F.col("HOME_TEAM_ID"), "HOME").otherwise("AWAY")
    return top.withColumn("SEASON_ID", season_label("SEASON")).join(s, ["PLAYER_ID", "SEASON_ID"]).select(
        "GAME_ID", "SEASON", "HOME_TEAM_WIN", side.alias("SIDE"), "PLAYER_ID", "RANK", "MINUTES",
        *PLAYER_ATTRIBUTES)


def top_player_stats(games: DataFrame, box: DataFrame, specs: DataFrame, season: int,
                     k: int) -> DataFrame:
    """Long table of each regular-season game side's top-``k`` minute players
    of ``season`` with their season attributes."""
    return season_top_players(games, box, specs, [season], k).drop("SEASON", "HOME_TEAM_WIN")


def player_slots(top: DataFrame, k: int, attributes: Sequence[str], order: str = "PLAYER_ID") -> DataFrame:
    """One wide row per game: the label and, for each side, exactly ``k`` slots
    of player attributes named ``{attribute}_{side}_{slot}``, slots from 0.

    A side's players take its slots by ``order``; missing values and slots
    without a player are 0. Games where a side has no player at all are left
    out. Lists travel through the shuffle and are only widened at the end.
    """
    def players(side: str):
        player = F.struct(F.col(order).alias("_order"), *[F.col(a).cast("double").alias(a) for a in attributes])
        return F.array_sort(F.collect_list(F.when(F.col("SIDE") == side, player))).alias(side)

    sides = (top.groupBy("GAME_ID", "HOME_TEAM_WIN").agg(players("HOME"), players("AWAY"))
             .where((F.size("HOME") > 0) & (F.size("AWAY") > 0)))
    return sides.select("GAME_ID", "HOME_TEAM_WIN", *[
        F.coalesce(F.get(side, F.lit(i))[a], F.lit(0.0)).alias(f"{a}_{side}_{i}")
        for side in ("HOME", "AWAY") for a in attributes for i in range(k)])


def side_player_lists(top_stats: DataFrame) -> DataFrame:
    """Per game side, aligned lists of player ids and attributes.

    One ``collect_list`` of structs keeps each player's values together (so
    null values keep their place), then the list is sorted by player id.
    Groups are a side's top players, so their size is bounded by ``k``.
    """
    packed = F.array_sort(F.collect_list(F.struct("PLAYER_ID", "PTS", "MIN", "HEIGHT_CM")))
    g = top_stats.groupBy("GAME_ID", "SIDE").agg(packed.alias("_p"))
    return g.select("GAME_ID", "SIDE", F.col("_p.PLAYER_ID").alias("PLAYER_IDS"),
                    F.col("_p.PTS").alias("PTS"), F.col("_p.MIN").alias("MIN"),
                    F.col("_p.HEIGHT_CM").alias("HEIGHT_CM"))


def player_game_sides(games: DataFrame, box: DataFrame) -> DataFrame:
    """Each player appearance with its game's date, side and home-win label.

    Any team other than the home team, a missing one included, counts as away.
    """
    rows = distinct_player_rows(box, ["GAME_ID", "TEAM_ID", "PLAYER_ID", "MIN"])
    g = games.select("GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "HOME_TEAM_WIN")
    side = F.when(F.col("TEAM_ID") == F.col("HOME_TEAM_ID"), "HOME").otherwise("AWAY")
    return rows.join(g, "GAME_ID").select("GAME_ID", "PLAYER_ID", "TEAM_ID", side.alias("SIDE"),
                                          "GAME_DATE", "HOME_TEAM_WIN", "MIN")


def game_rosters(games: DataFrame, box: DataFrame) -> DataFrame:
    """Sorted distinct player ids listed for each side of every game.

    One join of games to player rows on the game id and one aggregation on
    the same key; a game without rows keeps empty lists.
    """
    rows = (box.where(F.col("PLAYER_ID").isNotNull())
            .select(F.col("GAME_ID"), "TEAM_ID", "PLAYER_ID")
            .withColumn("GAME_ID", canonical_game_id("GAME_ID")))
    g = games.select("GAME_ID", "HOME_TEAM_ID", "AWAY_TEAM_ID")
    j = g.join(rows, "GAME_ID", "left")
    home = F.when(F.col("TEAM_ID") == F.col("HOME_TEAM_ID"), F.col("PLAYER_ID"))
    away = F.when(F.col("TEAM_ID") == F.col("AWAY_TEAM_ID"), F.col("PLAYER_ID"))
    return j.groupBy("GAME_ID").agg(
        F.sort_array(F.collect_set(home)).alias("HOME_PLAYERS"),
        F.sort_array(F.collect_set(away)).alias("AWAY_PLAYERS"))


def vocabularies(games: DataFrame, box: DataFrame) -> DataFrame:
    """Home-team, away-team and player vocabularies with 0-based positions.

    Positions are ranks of the ids within each kind, computed slice by
    slice (see ``positions``) so no single task sorts a whole vocabulary.
    Both team vocabularies come from one pass over the games.
    """
    sides = games.select(F.inline(F.array(
        F.struct(F.lit("HOME_TEAM").alias("KIND"), F.col("HOME_TEAM_ID").alias("KEY_ID")),
        F.struct(F.lit("AWAY_TEAM").alias("KIND"), F.col("AWAY_TEAM_ID").alias("KEY_ID")))))
    teams = sides.groupBy("KIND", "KEY_ID").agg(F.count(F.lit(1)).alias("ROWS"))
    players = (distinct_player_rows(box, ["PLAYER_ID"]).groupBy(F.col("PLAYER_ID").alias("KEY_ID"))
               .agg(F.count(F.lit(1)).alias("ROWS")).withColumn("KIND", F.lit("PLAYER")))
    # Positions need several passes over the counts, which are few beside the rows behind them.
    allk = written_once(teams.unionByName(players), "vocabulary_counts")
    return positions(allk, ["KIND"], "KEY_ID").select(
        "KIND", "KEY_ID", F.col("POSITION").cast("int").alias("POSITION"), "ROWS")


def one_hot_positions(games: DataFrame, box: DataFrame, vocab: DataFrame, start, end) -> DataFrame:
    """Per game in [start, end]: vocabulary positions of its home team, away
    team and every listed player, plus the vocabulary sizes and outcome."""
    g = games.where((F.col("GAME_DATE") >= F.lit(start)) & (F.col("GAME_DATE") <= F.lit(end)))
    v_home = vocab.where("KIND = 'HOME_TEAM'").select(
        F.col("KEY_ID").alias("HOME_TEAM_ID"), F.col("POSITION").alias("HOME_INDEX"))
    v_away = vocab.where("KIND = 'AWAY_TEAM'").select(
        F.col("KEY_ID").alias("AWAY_TEAM_ID"), F.col("POSITION").alias("AWAY_INDEX"))
    v_player = vocab.where("KIND = 'PLAYER'").select(
        F.col("KEY_ID").alias("PLAYER_ID"), F.col("POSITION").alias("_pos"))
    sizes = {r["KIND"]: r["n"] for r in vocab.groupBy("KIND").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    rows = (box.where(F.col("PLAYER_ID").isNotNull())
            .select(canonical_game_id("GAME_ID").alias("GAME_ID"), "TEAM_ID", "PLAYER_ID"))
    listed = (g.select("GAME_ID", "HOME_TEAM_ID", "AWAY_TEAM_ID").join(rows, "GAME_ID")
              .join(v_player, "PLAYER_ID")
              .where((F.col("TEAM_ID") == F.col("HOME_TEAM_ID"))
                     | (F.col("TEAM_ID") == F.col("AWAY_TEAM_ID")))
              .groupBy("GAME_ID").agg(F.array_sort(F.collect_set("_pos")).alias("PLAYER_INDEX")))
    out = (g.join(v_home, "HOME_TEAM_ID").join(v_away, "AWAY_TEAM_ID")
           .join(listed, "GAME_ID", "left"))
    return out.select("GAME_ID", "HOME_INDEX", "AWAY_INDEX",
                      F.coalesce("PLAYER_INDEX", F.array().cast("array<int>")).alias("PLAYER_INDEX"),
                      F.lit(sizes.get("HOME_TEAM", 0)).cast("int").alias("N_HOME"),
                      F.lit(sizes.get("AWAY_TEAM", 0)).cast("int").alias("N_AWAY"),
                      F.lit(sizes.get("PLAYER", 0)).cast("int").alias("N_PLAYERS"),
                      F.col("HOME_TEAM_WIN").alias("OUTCOME"))
