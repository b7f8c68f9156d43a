"""Data checks on the raw feeds: rule counts with quarantined rows, and a
missing-value audit. The raw input is never modified; flagged rows are
written with their rule to a quarantine table for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopframe.functions import canonical_game_id, clock_minutes
from hoopframe.operators.cleaning import extra_copies
from hoopframe.operators.games import is_away, is_home
from hoopframe.operators.stats import null_audit
from hoopframe.plans.common import feed, save_table
from hoopframe.sources.sinks import latest_per_key

TEAM_LOG_RULES = ["repeat", "superseded", "short_id", "missing_result", "unpaired", "bad_counts"]
PLAYER_BOX_RULES = ["repeat", "no_player", "bad_minutes", "no_minutes", "orphan", "bad_counts"]


def _bad_counts(tov: str = "TOV"):
    c = F.col
    return ((c("FGM") > c("FGA")) | (c("FG3M") > c("FG3A")) | (c("FTM") > c("FTA"))
            | (c("FG3M") > c("FGM")))


def _rule_counts(flagged: DataFrame, rules: list[str]) -> DataFrame:
    spark = flagged.sparkSession
    names = spark.createDataFrame([(r, i) for i, r in enumerate(rules)], "rule string, _o int")
    counts = flagged.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
    return (names.join(counts, "rule", "left")
            .select("rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def _tag_rows(df: DataFrame, tagged: list, cols: list[str]) -> DataFrame:
    """Rows of ``df`` once per rule they fail, as (rule, row columns...).

    All rules are evaluated in one pass: each row gets an array of the names
    of the rules it fails, and the array is exploded.
    """
    names = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in tagged])
    return df.select(F.explode(F.filter(names, lambda r: r.isNotNull())).alias("rule"), *cols)


def flag_team_game_log(log: DataFrame) -> DataFrame:
    """Raw team-log rows flagged by each rule, as (rule, row columns...).

    Raw-row rules are tagged in one scan; exact repeats come from a grouped
    count; the rules on current rows are tagged in one pass over them.
    """
    cols = log.columns
    canon = log.withColumn("GAME_ID", canonical_game_id("GAME_ID"))
    versions = canon.dropDuplicates()
    current = latest_per_key(versions, ["GAME_ID", "TEAM_ID"], "ingested_at")
    # Null-safe set difference on whole rows: hashed on every column, so a
    # restated key with many versions is not gathered into one task.
    superseded = versions.subtract(current)
    # After restatements collapse a game holds at most one row per team.
    by_game = Window.partitionBy("GAME_ID")
    paired = (current.withColumn("_h", F.count_if(is_home()).over(by_game))
              .withColumn("_a", F.count_if(is_away()).over(by_game)))
    on_current = _tag_rows(paired, [
        ("missing_result", F.col("WL").isNull()),
        ("unpaired", (F.col("_h") != 1) | (F.col("_a") != 1)),
        ("bad_counts", _bad_counts()),
    ], cols)
    parts = [
        extra_copies(log).select(F.lit("repeat").alias("rule"), *cols),
        superseded.select(F.lit("superseded").alias("rule"), *cols),
        log.where(F.length("GAME_ID") < 10).select(F.lit("short_id").alias("rule"), *cols),
        on_current,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate_team_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw team log failing each check; flagged rows are written
    with their rule to a quarantine table and counted from it."""
    quarantine = save_table(spark, flag_team_game_log(feed(spark, root, "team_game_log")),
                            "team_game_log_quarantine", ["rule"])
    return _rule_counts(quarantine, TEAM_LOG_RULES)


def flag_player_box(box: DataFrame, log: DataFrame) -> DataFrame:
    """Raw player box rows flagged by each rule, as (rule, row columns...).

    The feed is read twice: once for the grouped count behind exact repeats,
    and once for every other rule, with the orphan test a left join to the
    log's distinct ids in the same pass.
    """
    cols = box.columns
    c = F.col
    log_ids = (log.select(canonical_game_id("GAME_ID").alias("_gid")).distinct()
               .withColumn("_in_log", F.lit(True)))
    with_log = box.withColumn("_gid", canonical_game_id("GAME_ID")).join(log_ids, "_gid", "left")
    per_row = _tag_rows(with_log, [
        ("no_player", c("PLAYER_ID").isNull()),
        ("bad_minutes", c("MIN").isNotNull() & clock_minutes("MIN").isNull()),
        ("no_minutes", c("MIN").isNull() & c("PTS").isNotNull()),
        ("orphan", c("_in_log").isNull()),
        ("bad_counts", _bad_counts()),
    ], cols)
    return extra_copies(box).select(F.lit("repeat").alias("rule"), *cols).unionByName(per_row)


def validate_player_box(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw player box feed failing each check, quarantined and counted."""
    flagged = flag_player_box(feed(spark, root, "player_box"), feed(spark, root, "team_game_log"))
    quarantine = save_table(spark, flagged, "player_box_quarantine", ["rule"])
    return _rule_counts(quarantine, PLAYER_BOX_RULES)


def null_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (null or NaN) per column of both raw box-score feeds."""
    return (null_audit(feed(spark, root, "team_game_log"), "team_game_log")
            .unionByName(null_audit(feed(spark, root, "player_box"), "player_box")))


_CANON = "CASE WHEN length(GAME_ID) >= 10 THEN GAME_ID ELSE lpad(GAME_ID, 10, '0') END"

# Rule counts of the team-log checks.
VALIDATE_TEAM_GAME_LOG_SQL = """
WITH canon AS (SELECT * REPLACE (""" + _CANON + """ AS GAME_ID) FROM team_game_log),
versions AS (SELECT DISTINCT * FROM canon),
ranked AS (SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY ingested_at DESC) AS rk
           FROM versions),
cur AS (SELECT * FROM ranked WHERE rk = 1),
paired AS (SELECT *, count(*) FILTER (WHERE MATCHUP LIKE '%vs.%') OVER (PARTITION BY GAME_ID) AS h,
                  count(*) FILTER (WHERE MATCHUP LIKE '%@%') OVER (PARTITION BY GAME_ID) AS a FROM cur),
counts AS (
  SELECT 'repeat' AS rule, (SELECT count(*) FROM team_game_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM team_game_log) d) AS n
  UNION ALL SELECT 'superseded', count(*) FROM ranked WHERE rk > 1
  UNION ALL SELECT 'short_id', count(*) FROM team_game_log WHERE length(GAME_ID) < 10
  UNION ALL SELECT 'missing_result', count(*) FROM cur WHERE WL IS NULL
  UNION ALL SELECT 'unpaired', count(*) FROM paired WHERE h <> 1 OR a <> 1
  UNION ALL SELECT 'bad_counts', count(*) FROM cur
            WHERE FGM > FGA OR FG3M > FG3A OR FTM > FTA OR FG3M > FGM)
SELECT rule, CAST(n AS BIGINT) AS rows FROM counts"""

# Rule counts of the player box checks.
VALIDATE_PLAYER_BOX_SQL = """
WITH ids AS (SELECT DISTINCT """ + _CANON + """ AS gid FROM team_game_log),
counts AS (
  SELECT 'repeat' AS rule, (SELECT count(*) FROM player_box) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_box) d) AS n
  UNION ALL SELECT 'no_player', count(*) FROM player_box WHERE PLAYER_ID IS NULL
  UNION ALL SELECT 'bad_minutes', count(*) FROM player_box
            WHERE MIN IS NOT NULL AND (strpos(MIN, ':') = 0
              OR TRY_CAST(split_part(MIN, ':', 1) AS DOUBLE) IS NULL
              OR TRY_CAST(substr(MIN, strpos(MIN, ':') + 1) AS DOUBLE) IS NULL)
  UNION ALL SELECT 'no_minutes', count(*) FROM player_box WHERE MIN IS NULL AND PTS IS NOT NULL
  UNION ALL SELECT 'orphan', count(*) FROM player_box
            WHERE """ + _CANON + """ NOT IN (SELECT gid FROM ids)
  UNION ALL SELECT 'bad_counts', count(*) FROM player_box
            WHERE FGM > FGA OR FG3M > FG3A OR FTM > FTA OR FG3M > FGM)
SELECT rule, CAST(n AS BIGINT) AS rows FROM counts"""


def _audit_sql(table: str) -> str:
    from hoopframe.schemas import RAW_SCHEMAS
    from pyspark.sql import types as T
    parts = []
    for f in RAW_SCHEMAS[table].fields:
        miss = f'"{f.name}" IS NULL'
        if isinstance(f.dataType, T.DoubleType):
            miss += f' OR isnan("{f.name}")'
        parts.append(f"SELECT '{table}' AS TABLE_NAME, '{f.name}' AS COLUMN_NAME, count(*) AS ROWS, "
                     f"count(*) FILTER (WHERE {miss}) AS MISSING, "
                     f"count(*) FILTER (WHERE {miss}) > 0 AS ANY_MISSING FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Missing cells per column of both box-score feeds.
NULL_AUDIT_SQL = _audit_sql("team_game_log") + "\nUNION ALL\n" + _audit_sql("player_box")
