"""What each micro-batch of team-log rows changes in the games.

Nothing stored is ever rewritten. A batch adds its rows to a table of versions, one
folder per batch, and looks up the earlier versions of just the games it mentions.
The games as they were before are then taken back (``SIGN`` -1) and as they are now
added (1). Sums kept from such changes follow every correction, also where a game is
withdrawn or moves to another kind of season, and a batch costs what it changes.

Every reader looks only at earlier batches, and a batch that is run again writes the
same folders again, so restarts neither lose nor double anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions import canonical_game_id, season_from_id
from hoopframe.operators.cleaning import CURRENT_TEAM_COLUMNS
from hoopframe.operators.games import pair_sides
from hoopframe.sources.sinks import newest_values, write_partitioned

BATCH = "BATCH"
SIGN = "SIGN"
_GROUP = "ID_GROUP"


def add_batch(rows: DataFrame, path: str, epoch: int, by: Sequence[str] = ()) -> DataFrame:
    """Store ``rows`` as batch ``epoch`` of the table at ``path``; returns all batches up to it."""
    folder = f"{path}/{BATCH}={epoch}"
    if by:
        write_partitioned(rows, folder, by, replace_only_present=False)
    else:
        rows.write.mode("overwrite").parquet(folder)
    return batches(rows.sparkSession, path, rows.schema).where(F.col(BATCH) <= epoch)


def batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All stored batches, each row with its ``BATCH``."""
    return spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}, {BATCH} int").parquet(path)


def canonical_rows(batch: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw team-log rows with canonical ids and the season's start year."""
    return (batch.withColumn("GAME_ID", canonical_game_id("GAME_ID"))
            .withColumn("SEASON", season_from_id("SEASON_ID"))
            .select(*CURRENT_TEAM_COLUMNS, *extra))


def changed_games(batch: DataFrame, versions_path: str, epoch: int, extra: Sequence[str] = ()) -> DataFrame:
    """Games that raw team-log rows change: as they were (``SIGN`` -1) and as they are (1).

    Rows sent again and versions older than the known ones change nothing. A game's
    versions lie together by the first characters of its id (kind and year of the
    season), so live batches read only what is stored of the current season.
    """
    keys = ["GAME_ID", "TEAM_ID"]
    rows = newest_values(canonical_rows(batch, extra), keys, "ingested_at")
    group = F.concat(F.lit("g"), F.substring("GAME_ID", 1, 5))
    stored = add_batch(rows.withColumn(_GROUP, group), versions_path, epoch, [_GROUP])
    arrived = stored.where(F.col(BATCH) == epoch)
    groups = [r[0] for r in arrived.select(_GROUP).distinct().collect()]
    versions = (stored.where(F.col(_GROUP).isin(groups))
                .join(arrived.select("GAME_ID").distinct(), "GAME_ID", "left_semi"))

    def games(known: DataFrame, sign: int) -> DataFrame:
        current = newest_values(known.select(*rows.columns), keys, "ingested_at")
        return pair_sides(current, extra).withColumn(SIGN, F.lit(sign))

    both = games(versions.where(F.col(BATCH) < epoch), -1).unionByName(games(versions, 1))
    figures = [c for c in both.columns if c != SIGN]
    return both.groupBy(*figures).agg(F.sum(SIGN).cast("int").alias(SIGN)).where(F.col(SIGN) != 0)


def current_state(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows in force after all batches of a table of signed rows: per key those
    added last, none where the last change took them back."""
    rest = [c for c in stored.columns if c not in (*keys, BATCH, SIGN)]
    last = stored.groupBy(*keys).agg(F.max(F.struct(BATCH, SIGN, *rest)).alias("last"))
    return last.where(F.col(f"last.{SIGN}") > 0).select(*keys, *[f"last.{c}" for c in rest])
