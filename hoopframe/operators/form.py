"""Pre-game form: each team's running means over its strictly earlier games.

The running mean is a window over a team's games. A window partitioned by
team alone would put a team's whole history in one task, and one touring
team may hold a large share of all rows. ``prior_means`` therefore splits each
team's history into ordered blocks (months, or id prefixes): per-block sums
and counts are aggregated map-side, turned into "everything before this
block" totals by a window over the small block table, and added to a window
that runs only inside each (team, block). The result equals a single
unbounded-preceding window but no task holds more than one block of a team.
Totals and rows both come from one written table of game sides, so the games behind
them are built once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopframe.functions import canonical_game_id, clock_minutes
from hoopframe.operators.games import stack_sides, with_ratios
from hoopframe.schemas import FORM19
from hoopframe.sources.sinks import newest_values
from hoopframe.sources.tables import written_once

_BLOCK = "_block"


def month_block(date_col: str = "GAME_DATE") -> Column:
    """Calendar month number, a block key that follows date order."""
    d = F.col(date_col)
    return F.year(d) * 12 + F.month(d)


def id_prefix_block(id_col: str = "GAME_ID", length: int = 8) -> Column:
    """Leading characters of the id, a block key that follows text order."""
    return F.substring(F.col(id_col), 1, length)


def block_totals(rows: DataFrame, part: Sequence[str], cols: Sequence[str],
                 counted: str | None = None, sign: str | None = None) -> DataFrame:
    """Per ``part``: the number of rows and each column's sum and non-null count.

    With ``counted`` only rows count where that column isn't null. With ``sign`` rows
    are added (1) or taken back (-1), so that totals of changes can be added to
    earlier totals.
    """
    w = F.lit(1).cast("long") if sign is None else F.col(sign).cast("long")

    def number(col: str | None) -> Column:
        return F.coalesce(F.sum(w if col is None else F.when(F.col(col).isNotNull(), w)), F.lit(0).cast("long"))

    return rows.groupBy(*part).agg(
        number(counted).alias("_bn"),
        *[F.sum(F.col(c).cast("double") * w).alias(f"_bs_{i}") for i, c in enumerate(cols)],
        *[number(c).alias(f"_bc_{i}") for i, c in enumerate(cols)])


def merged_totals(totals: DataFrame, part: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Totals of ``block_totals`` from several loads added up; what adds up to no rows is left out."""
    names = [f"_b{kind}_{i}" for kind in "sc" for i in range(len(cols))]
    return (totals.groupBy(*part).agg(*[F.sum(c).alias(c) for c in ["_bn", *names]])
            .where(F.col("_bn") > 0))


def prior_means(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str], block: Column | None = None,
                count_name: str = "GAMES_PLAYED", counted: str | None = None,
                totals: DataFrame | None = None) -> DataFrame:
    """Add, per row, the count of strictly earlier rows of its key and the
    mean of each column's non-null values over them (0 when there are none).
    With ``counted`` only rows count where that column isn't null.

    ``order`` must order a key's rows totally. ``block`` must never decrease
    along ``order``; it bounds how many rows one window task holds. With no
    block a single window per key is used. ``rows`` is read twice, so it should be a
    stored table. Where ``totals`` (``block_totals`` by the keys and the column that is
    ``block``) are kept anyway, ``rows`` need only hold the blocks that are asked for.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    one = F.lit(1) if counted is None else F.col(counted)
    if block is None:
        w = (Window.partitionBy(*keys).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
        return rows.withColumns(
            {count_name: F.count(one).over(w)}
            | {c: F.coalesce(F.avg(c).over(w), F.lit(0.0)) for c in cols})

    r = rows.withColumn(_BLOCK, block)
    part = keys + [_BLOCK]
    totals = block_totals(r, part, cols, counted) if totals is None else totals
    wb = (Window.partitionBy(*keys).orderBy(_BLOCK)
          .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.select(
        *part,
        F.sum("_bn").over(wb).alias("_pn"),
        *[F.sum(f"_bs_{i}").over(wb).alias(f"_ps_{i}") for i in range(len(cols))],
        *[F.sum(f"_bc_{i}").over(wb).alias(f"_pc_{i}") for i in range(len(cols))])

    wi = (Window.partitionBy(*part).orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, -1))
    within = r.withColumns(
        {"_wn": F.count(one).over(wi)}
        | {f"_ws_{i}": F.sum(F.col(c).cast("double")).over(wi) for i, c in enumerate(cols)}
        | {f"_wc_{i}": F.count(c).over(wi) for i, c in enumerate(cols)})

    z = F.lit(0)
    out = within.join(before, part, "left")
    means = {
        c: F.coalesce(
            F.try_divide(F.coalesce(F.col(f"_ps_{i}"), z.cast("double"))
                         + F.coalesce(F.col(f"_ws_{i}"), z.cast("double")),
                         (F.coalesce(F.col(f"_pc_{i}"), z) + F.col(f"_wc_{i}")).cast("double")),
            F.lit(0.0))
        for i, c in enumerate(cols)
    }
    means[count_name] = F.coalesce(F.col("_pn"), z.cast("long")) + F.col("_wn")
    helper = [c for c in out.columns if c.startswith("_")]
    return out.withColumns(means).drop(*helper)


def team_form_rows(games: DataFrame, order: Sequence[str] = ("GAME_DATE", "GAME_ID"),
                   block: Column | None = None, reset_by_season: bool = False) -> DataFrame:
    """Per game and side: the team's games played and 19 pre-game means.

    Home and away games are pooled. With ``reset_by_season`` the means
    restart at every season. The games are gone through once, when this is called:
    their sides are written to the work folder, from where totals and rows are read.
    """
    rows = with_ratios(stack_sides(games, keep=("GAME_ID", "GAME_DATE", "SEASON",
                                                "HOME_TEAM_WIN")))
    rows = rows.select("GAME_ID", "GAME_DATE", "SEASON", "HOME_TEAM_WIN", "TEAM_ID",
                       "OPPONENT_ID", "IS_HOME", *FORM19)
    rows = written_once(rows, "game_sides")
    keys = ["TEAM_ID", "SEASON"] if reset_by_season else ["TEAM_ID"]
    if block is None:
        block = month_block("GAME_DATE")
    return prior_means(rows, keys, order, FORM19, block=block)


FORM_OUTPUT = (
    ["GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID", "HOME_TEAM_WIN",
     "HOME_GAMES_PLAYED", "AWAY_GAMES_PLAYED"]
    + [f"HOME_{c}" for c in FORM19] + [f"AWAY_{c}" for c in FORM19]
)


def regroup_sides(form_rows: DataFrame, keep_season: bool = False) -> DataFrame:
    """Two side rows per game back to one game row with HOME_ and AWAY_ blocks."""
    home, away = F.col("IS_HOME"), ~F.col("IS_HOME")

    def pick(cond, c):
        return F.max(F.when(cond, F.col(c)))

    aggs = [pick(home, "TEAM_ID").alias("HOME_TEAM_ID"),
            pick(away, "TEAM_ID").alias("AWAY_TEAM_ID"),
            pick(home, "GAMES_PLAYED").alias("HOME_GAMES_PLAYED"),
            pick(away, "GAMES_PLAYED").alias("AWAY_GAMES_PLAYED")]
    aggs += [pick(home, c).alias(f"HOME_{c}") for c in FORM19]
    aggs += [pick(away, c).alias(f"AWAY_{c}") for c in FORM19]
    out = FORM_OUTPUT[:2] + (["SEASON"] if keep_season else []) + FORM_OUTPUT[2:]
    return (form_rows.groupBy("GAME_ID", "GAME_DATE", "SEASON", "HOME_TEAM_WIN").agg(*aggs)
            .select(*out))


def pregame_form(games: DataFrame, order: Sequence[str] = ("GAME_DATE", "GAME_ID"),
                 block: Column | None = None, reset_by_season: bool = False,
                 months: Sequence[int] | None = tuple(range(1, 9)),
                 keep_season: bool = False) -> DataFrame:
    """Pre-game form table: per game, both teams' means over earlier games.

    Games outside ``months`` still feed later means; they are removed only
    after the running means are computed.
    """
    rows = team_form_rows(games, order, block, reset_by_season)
    if months is not None:
        rows = rows.where(F.month("GAME_DATE").isin(list(months)))
    return regroup_sides(rows, keep_season)


def team_averages(games: DataFrame) -> DataFrame:
    """Each team's games played and means of the 19 per-game values."""
    rows = with_ratios(stack_sides(games, keep=("GAME_ID",)))
    return rows.groupBy("TEAM_ID").agg(
        F.count(F.lit(1)).alias("GAMES_PLAYED"), *[F.avg(c).alias(c) for c in FORM19])


PLAYER_FORM = ["MIN", "FGA", "FG_PCT", "FG3A", "FG3_PCT", "FTA", "FT_PCT", "OREB", "DREB", "AST",
               "STL", "BLK", "TOV", "PF", "PTS"]


def player_sides(games: DataFrame, box: DataFrame) -> DataFrame:
    """The newest row of every player listed in ``games``, with side, date and label.

    Player rows are moved once, to their game, and versions are resolved there.
    """
    g = games.select("GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "HOME_TEAM_WIN")
    figures = [c if c != "TOV" else "TO" for c in PLAYER_FORM]
    rows = (box.where(F.col("PLAYER_ID").isNotNull())
            .withColumn("GAME_ID", canonical_game_id("GAME_ID"))
            .select("GAME_ID", "PLAYER_ID", "TEAM_ID", *figures, "ingested_at")
            .join(g.hint("shuffle_hash"), "GAME_ID"))
    return (newest_values(rows, [*g.columns, "PLAYER_ID"], "ingested_at")
            .withColumnRenamed("TO", "TOV").withColumn("MIN", clock_minutes("MIN"))
            .withColumn("SIDE", F.when(F.col("TEAM_ID") == F.col("HOME_TEAM_ID"), "HOME").otherwise("AWAY")))


def player_form(games: DataFrame, box: DataFrame) -> DataFrame:
    """For every player listed in ``games``: games played and 15 means over
    their strictly earlier games, for any team and season.

    Games in which a player has no points on record (they didn't play) don't
    count as played. ``MIN`` is in decimal minutes. The rows are resolved once and
    written to the work folder when this is called.
    """
    rows = written_once(player_sides(games, box), "player_sides")
    form = prior_means(rows, ["PLAYER_ID"], ["GAME_DATE", "GAME_ID"], PLAYER_FORM,
                       block=month_block("GAME_DATE"), counted="PTS")
    return form.select("GAME_ID", "PLAYER_ID", "TEAM_ID", "SIDE", "GAME_DATE", "HOME_TEAM_WIN",
                       "GAMES_PLAYED", *PLAYER_FORM)
