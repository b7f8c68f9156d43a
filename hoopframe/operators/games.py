"""Games: pair each game's home and away team rows, and stack them back.

``build_games`` is the backbone of every game-level table. It makes one pass
over the current team rows, clustered by canonical game id, and pairs the
home row (MATCHUP contains 'vs.') with the away row (MATCHUP contains '@').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions import (
    ast_pct, ast_to, dreb_pct, efg_pct, oreb_pct, ts_pct, win_flag,
)
from hoopframe.operators.cleaning import current_team_rows
from hoopframe.schemas import BOX18, RATIO6

SIDE_COLUMNS = ["TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME"] + BOX18 + ["WL"]

GAME_COLUMNS = (
    ["GAME_ID", "GAME_DATE", "SEASON", "SEASON_TYPE", "LEAGUE_ID",
     "HOME_TEAM_ID", "AWAY_TEAM_ID", "HOME_TEAM_ABBREVIATION", "AWAY_TEAM_ABBREVIATION",
     "HOME_TEAM_NAME", "AWAY_TEAM_NAME", "HOME_TEAM_WIN"]
    + [f"HOME_{c}" for c in BOX18] + [f"AWAY_{c}" for c in BOX18]
)


def is_home(matchup="MATCHUP"):
    return F.col(matchup).contains("vs.")


def is_away(matchup="MATCHUP"):
    return F.col(matchup).contains("@")


def pair_sides(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Pair current team rows into games, with the home row's ``extra`` columns.

    A game is a canonical id with exactly one current home row and exactly
    one current away row; other ids are left out (``unpaired_games`` lists
    them). One grouped aggregation per id counts the home and away rows and
    takes each side's values from its row, so the rows are shuffled once by
    game id, with partial aggregation before the shuffle and no self-join.
    """
    home, away = is_home(), is_away()
    game_cols = ["GAME_DATE", "SEASON", "SEASON_TYPE", "LEAGUE_ID", *extra]
    aggs = ([F.count_if(home).alias("_n_home"), F.count_if(away).alias("_n_away")]
            + [F.max(F.when(home, F.col(c))).alias(c) for c in game_cols]
            + [F.max(F.when(home, F.col(c))).alias(f"HOME_{c}") for c in SIDE_COLUMNS]
            + [F.max(F.when(away, F.col(c))).alias(f"AWAY_{c}") for c in SIDE_COLUMNS])
    paired = (current.groupBy("GAME_ID").agg(*aggs)
              .where((F.col("_n_home") == 1) & (F.col("_n_away") == 1))
              .withColumn("HOME_TEAM_WIN", win_flag("HOME_WL")))
    return paired.select(*GAME_COLUMNS, "HOME_WL", "AWAY_WL", *extra)


def build_games(log: DataFrame) -> DataFrame:
    """Raw team game log to one wide row per game with the home-win label."""
    return pair_sides(current_team_rows(log)).select(*GAME_COLUMNS)


def _side_struct(side: str, other: str, is_home_side: bool, cols=()):
    s, o = side, other
    fields = [
        F.col(f"{s}_TEAM_ID").alias("TEAM_ID"),
        F.col(f"{o}_TEAM_ID").alias("OPPONENT_ID"),
        F.lit(is_home_side).alias("IS_HOME"),
    ]
    fields += [F.col(f"{s}_{c}").alias(c) for c in BOX18]
    fields += [F.col(f"{o}_OREB").alias("OPP_OREB"), F.col(f"{o}_DREB").alias("OPP_DREB")]
    if f"{s}_WL" in cols:
        fields.append(F.col(f"{s}_WL").alias("WL"))
    return F.struct(*fields)


def stack_sides(games: DataFrame, keep=("GAME_ID", "GAME_DATE", "SEASON", "SEASON_TYPE",
                                        "HOME_TEAM_WIN")) -> DataFrame:
    """One game row to two side-neutral team rows, in a single scan.

    Each team row carries its own box values plus the opponent's rebounds
    (``OPP_OREB``, ``OPP_DREB``) needed by the rebound ratios.
    """
    keep = [c for c in keep if c in games.columns]
    cols = set(games.columns)
    sides = F.array(_side_struct("HOME", "AWAY", True, cols),
                    _side_struct("AWAY", "HOME", False, cols))
    return games.select(*keep, F.inline(sides))


def with_ratios(team_rows: DataFrame) -> DataFrame:
    """Add the six per-game ratios to side-neutral team rows."""
    return team_rows.withColumns({
        "AST_PCT": ast_pct("AST", "FGM"),
        "AST_TO": ast_to("AST", "TOV"),
        "OREB_PCT": oreb_pct("OREB", "OPP_DREB"),
        "DREB_PCT": dreb_pct("DREB", "OPP_OREB"),
        "EFG_PCT": efg_pct("FGM", "FG3M", "FGA"),
        "TS_PCT": ts_pct("PTS", "FGA", "FTA"),
    })


def team_game_rows(games: DataFrame) -> DataFrame:
    """Two side-neutral rows per game with opponent, venue, own result and ratios.

    ``games`` must come from ``pair_sides`` so that each side's result text
    is present; ``WIN`` is 1 when the side's own result is 'W'.
    """
    rows = with_ratios(stack_sides(games, keep=("GAME_ID", "GAME_DATE", "SEASON")))
    return rows.select(
        "GAME_ID", "TEAM_ID", "OPPONENT_ID", "IS_HOME", "GAME_DATE", "SEASON",
        win_flag("WL").alias("WIN"), *BOX18, *RATIO6)



def team_season_records(games: DataFrame) -> DataFrame:
    """Per season, season type and team: games, wins and losses (overall, at
    home and away), the win share of decided games and mean points scored,
    conceded and margin.

    ``games`` must come from ``pair_sides`` so that each side's own result
    text is present; a game without a result counts as played but neither
    won nor lost. Each game becomes two side rows in one scan and a grouped
    aggregation combines them, partially before the shuffle, so a team that
    plays a large share of all games costs no more than any other key.
    """
    def side(team, wl, pts, opp_pts, home):
        return F.struct(F.col(team).alias("TEAM_ID"), F.lit(home).alias("IS_HOME"),
                        F.col(wl).alias("WL"), F.col(pts).alias("PTS"),
                        F.col(opp_pts).alias("OPP_PTS"))

    sides = F.array(side("HOME_TEAM_ID", "HOME_WL", "HOME_PTS", "AWAY_PTS", True),
                    side("AWAY_TEAM_ID", "AWAY_WL", "AWAY_PTS", "HOME_PTS", False))
    rows = games.select("SEASON", "SEASON_TYPE", F.inline(sides))
    win, loss, home = F.col("WL") == "W", F.col("WL") == "L", F.col("IS_HOME")
    rec = rows.groupBy("SEASON", "SEASON_TYPE", "TEAM_ID").agg(
        F.count(F.lit(1)).alias("GAMES"),
        F.count_if(win).alias("WINS"),
        F.count_if(loss).alias("LOSSES"),
        F.count_if(home).alias("HOME_GAMES"),
        F.count_if(home & win).alias("HOME_WINS"),
        F.count_if(~home).alias("AWAY_GAMES"),
        F.count_if(~home & win).alias("AWAY_WINS"),
        F.avg("PTS").alias("PTS_FOR"),
        F.avg("OPP_PTS").alias("PTS_AGAINST"),
        F.avg(F.col("PTS") - F.col("OPP_PTS")).alias("AVG_MARGIN"))
    win_pct = F.try_divide(F.col("WINS").cast("double"), F.col("WINS") + F.col("LOSSES"))
    return rec.select("SEASON", "SEASON_TYPE", "TEAM_ID", "GAMES", "WINS", "LOSSES",
                      win_pct.alias("WIN_PCT"), "HOME_GAMES", "HOME_WINS", "AWAY_GAMES",
                      "AWAY_WINS", "PTS_FOR", "PTS_AGAINST", "AVG_MARGIN")
