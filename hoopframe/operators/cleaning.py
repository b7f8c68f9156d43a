"""Repairs applied to raw feeds before any feature is built.

Feeds arrive with stripped game ids, exact repeats and restated rows. These
operators give every row its canonical id and keep the current version of
each record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from hoopframe.functions import canonical_game_id, season_from_id
from hoopframe.sources.sinks import newest_values

# Columns of the current team-game table, in output order.
CURRENT_TEAM_COLUMNS = [
    "GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_DATE", "MATCHUP", "WL",
    "SEASON", "SEASON_TYPE", "LEAGUE_ID", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A",
    "FG3_PCT", "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV",
    "PF", "PTS", "PLUS_MINUS", "ingested_at",
]


def with_canonical_id(df: DataFrame, col: str = "GAME_ID") -> DataFrame:
    """Replace a game-id column by its canonical ten-character form."""
    return df.withColumn(col, canonical_game_id(col))


def current_team_rows(log: DataFrame) -> DataFrame:
    """One row per canonical game id and team: the latest restatement.

    Exact repeats collapse, and of several versions the one with the latest
    ``ingested_at`` wins (remaining ties are broken by the row's values, so
    the choice never depends on row order). ``SEASON`` is the start year from
    ``SEASON_ID``. Versions are resolved where the rows lie before any are moved, so a
    record repeated very often reaches its game's task only once from each reader, and
    columns that a query doesn't use are never read.
    """
    rows = (log.withColumn("GAME_ID", canonical_game_id("GAME_ID"))
            .withColumn("SEASON", season_from_id("SEASON_ID"))
            .select(*CURRENT_TEAM_COLUMNS))
    return newest_values(rows, ["GAME_ID", "TEAM_ID"], "ingested_at")


def row_digest(df: DataFrame) -> Column:
    """16 bytes that are equal for rows of ``df`` that are equal in every column, nulls included."""
    def text(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        elif isinstance(field.dataType, TimestampType):
            value = F.unix_micros(value)
        value = value.cast("string")
        # Lengths keep apart what would read the same when joined.
        return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.md5(F.concat(*[text(field) for field in df.schema]).cast("binary")))


def distinct_player_rows(box: DataFrame, cols: Sequence[str], require_player: bool = True) -> DataFrame:
    """The columns ``cols`` of player box rows with canonical ids, exact repeats once.

    Rows that differ in any other column stay apart. They are told apart by a digest, so
    only ``cols`` and 16 bytes of each row are shuffled. With ``require_player`` rows
    without a ``PLAYER_ID`` are dropped.
    """
    rows = box.withColumn("GAME_ID", canonical_game_id("GAME_ID"))
    if require_player:
        rows = rows.where(F.col("PLAYER_ID").isNotNull())
    return rows.select(*cols, row_digest(rows).alias("_digest")).dropDuplicates().select(*cols)


def extra_copies(df: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Rows equal to an earlier row: of ``k`` equal rows, ``k - 1`` are returned.

    Equal rows are counted with a grouped count, which combines map-side, so
    a row repeated a huge number of times collapses to one count before the
    shuffle. The ``k - 1`` copies are then regenerated from the count: groups
    with at most ``chunk_rows`` copies expand in place; larger groups are
    first cut into chunks of ``chunk_rows`` copies, the chunks are spread over
    partitions, and only then expanded, so no single task produces a hot
    group's copies.
    """
    cols = df.columns
    ref = [F.col(f"`{c}`") for c in cols]
    counted = (df.groupBy(*ref).agg(F.count(F.lit(1)).alias("_k"))
               .withColumn("_extra", F.col("_k") - 1)
               .where(F.col("_extra") > 0))
    small = counted.where(F.col("_extra") <= chunk_rows).withColumn("_n", F.col("_extra"))
    size = F.lit(chunk_rows).cast("long")
    big = (counted.where(F.col("_extra") > chunk_rows)
           .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"),
                                                  F.floor((F.col("_extra") - 1) / size))))
           .withColumn("_n", F.least(size, F.col("_extra") - F.col("_c") * size))
           .repartition(*ref, F.col("_c"))
           .drop("_c"))
    pieces = small.unionByName(big)
    return (pieces.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .select(*ref))
