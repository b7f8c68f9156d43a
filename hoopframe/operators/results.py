"""Result tables of best-of-seven series: winners, round tallies and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def series_winners(games: DataFrame, games_per_series: int = 7, wins_needed: int = 4) -> DataFrame:
    """Cut each season's games between two teams into consecutive series.

    Per season and unordered pair, games in (GAME_DATE, GAME_ID) order are
    numbered and cut into groups of ``games_per_series``. TEAM1 is the home
    team of a group's first game; it wins the series with at least
    ``wins_needed`` wins, else TEAM2 does. The window runs per season and
    pair, a handful of games each.
    """
    lo = F.least("HOME_TEAM_ID", "AWAY_TEAM_ID")
    hi = F.greatest("HOME_TEAM_ID", "AWAY_TEAM_ID")
    g = games.select("SEASON", "GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID",
                     lo.alias("_lo"), hi.alias("_hi"),
                     F.when(F.col("HOME_TEAM_WIN") == 1, F.col("HOME_TEAM_ID"))
                     .otherwise(F.col("AWAY_TEAM_ID")).alias("_winner"))
    w = Window.partitionBy("SEASON", "_lo", "_hi").orderBy("GAME_DATE", "GAME_ID")
    g = g.withColumn("SERIES", F.floor((F.row_number().over(w) - 1) / games_per_series).cast("int"))
    s = g.groupBy("SEASON", "_lo", "_hi", "SERIES").agg(
        F.min_by("HOME_TEAM_ID", F.struct("GAME_DATE", "GAME_ID")).alias("TEAM1"),
        F.count(F.lit(1)).alias("GAMES"),
        F.count_if(F.col("_winner") == F.col("_lo")).alias("_lo_wins"),
        F.count_if(F.col("_winner") == F.col("_hi")).alias("_hi_wins"))
    team2 = F.when(F.col("TEAM1") == F.col("_lo"), F.col("_hi")).otherwise(F.col("_lo"))
    t1w = F.when(F.col("TEAM1") == F.col("_lo"), F.col("_lo_wins")).otherwise(F.col("_hi_wins"))
    s = s.select("SEASON", "SERIES", "TEAM1", team2.alias("TEAM2"), "GAMES",
                 t1w.alias("TEAM1_WINS"))
    return s.withColumn("WINNER", F.when(F.col("TEAM1_WINS") >= wins_needed, F.col("TEAM1"))
                        .otherwise(F.col("TEAM2")))


def round_win_counts(series: DataFrame) -> DataFrame:
    """Series won per round (season) and team, 0 for teams that won none."""
    teams = series.select("SEASON", F.explode(F.array("TEAM1", "TEAM2")).alias("TEAM_ID")).distinct()
    wins = series.groupBy("SEASON", F.col("WINNER").alias("TEAM_ID")).agg(
        F.count(F.lit(1)).alias("WINS"))
    return (teams.join(wins, ["SEASON", "TEAM_ID"], "left")
            .select("SEASON", "TEAM_ID", F.coalesce("WINS", F.lit(0)).cast("long").alias("WINS")))


def round_win_shares(counts: DataFrame) -> DataFrame:
    """Each team's share of a round's series wins; shares sum to 1 per round.

    The per-round total is a grouped sum joined back, not a window over the
    round, so no task holds a whole round's rows.
    """
    totals = counts.groupBy("SEASON").agg(F.sum("WINS").alias("_total"))
    return (counts.join(totals, "SEASON")
            .select("SEASON", "TEAM_ID", "WINS", (F.col("WINS") / F.col("_total")).alias("SHARE")))


def series_changes(games: DataFrame, sign: str) -> DataFrame:
    """Per bracket and pair of teams: games and both teams' wins, added up with each
    game's ``sign`` (1 or -1). TEAM_ID is the pair's smaller id, OPPONENT_ID the other."""
    home_won, home_first = F.col("HOME_WL") == "W", F.col("HOME_TEAM_ID") <= F.col("AWAY_TEAM_ID")
    return games.groupBy("BRACKET_ID", F.least("HOME_TEAM_ID", "AWAY_TEAM_ID").alias("TEAM_ID"),
                         F.greatest("HOME_TEAM_ID", "AWAY_TEAM_ID").alias("OPPONENT_ID")).agg(
        F.sum(sign).alias("GAMES"),
        F.sum(F.when(home_won == home_first, F.col(sign)).otherwise(0)).alias("WINS"),
        F.sum(F.when(home_won != home_first, F.col(sign)).otherwise(0)).alias("OPPONENT_WINS"))


def series_standings(changes: DataFrame, bracket: DataFrame, wins_needed: int = 4) -> DataFrame:
    """Two rows per series, one for each team, from the summed changes of its tally.

    Winners of neighbouring slots meet, so two teams can only meet in the round in which
    their slots, halved once a round, become equal; ROUND counts from 0 and is null for a
    team outside the bracket. ROUND_SHARE is WON over all series won in that bracket and
    round, null while there are none.
    """
    series = (changes.groupBy("BRACKET_ID", "TEAM_ID", "OPPONENT_ID")
              .agg(*[F.sum(c).alias(c) for c in ("GAMES", "WINS", "OPPONENT_WINS")]).where(F.col("GAMES") > 0))
    slots = (bracket.select("BRACKET_ID", "SLOT", F.explode(F.array("TEAM1_ID", "TEAM2_ID")).alias("TEAM_ID"))
             .groupBy("BRACKET_ID", "TEAM_ID").agg(F.min("SLOT").alias("SLOT")))
    placed = (series.join(slots, ["BRACKET_ID", "TEAM_ID"], "left")
              .join(slots.select("BRACKET_ID", F.col("TEAM_ID").alias("OPPONENT_ID"), F.col("SLOT").alias("OPPONENT_SLOT")),
                    ["BRACKET_ID", "OPPONENT_ID"], "left"))
    apart = F.col("SLOT").bitwiseXOR(F.col("OPPONENT_SLOT"))
    placed = placed.withColumn("ROUND", F.when(apart == 0, 0).otherwise(F.length(F.bin(apart))))

    def side(team: str, opponent: str, wins: str):
        return F.struct(F.col(team).alias("TEAM_ID"), F.col(opponent).alias("OPPONENT_ID"), F.col("GAMES"),
                        F.col(wins).alias("WINS"), (F.col(wins) >= wins_needed).cast("int").alias("WON"))

    rows = placed.select("BRACKET_ID", "ROUND", F.inline(F.array(side("TEAM_ID", "OPPONENT_ID", "WINS"),
                                                                 side("OPPONENT_ID", "TEAM_ID", "OPPONENT_WINS"))))
    won = F.sum("WON").over(Window.partitionBy("BRACKET_ID", "ROUND"))
    return rows.withColumn("ROUND_SHARE", F.try_divide(F.col("WON"), won))
