"""Table sinks: partitioned overwrite and merge of newer row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopframe.sources.tables import written_once


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      replace_only_present: bool = True) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    With ``replace_only_present`` the write uses dynamic partition overwrite:
    only the partitions that ``df`` holds are replaced, all other folders
    stay untouched. Rows are first rebalanced by the partition columns: small
    partitions are written by one task each, large ones are split by size.
    """
    mode = "dynamic" if replace_only_present else "static"
    (df.hint("rebalance", *map(F.col, partition_cols)).write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy(*partition_cols).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}__staged"


_GONE = "_gone"


def _stored_folder(spark: SparkSession, path: str, values: Row) -> str:
    """The folder of one partition."""
    def escaped(text: str) -> str:
        return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(text)
    names = {c: "__HIVE_DEFAULT_PARTITION__" if v is None else escaped(str(v)) for c, v in values.asDict().items()}
    return "/".join([path.rstrip("/"), *[f"{escaped(c)}={v}" for c, v in names.items()]])


def _publish(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> None:
    staged = spark.read.parquet(_staging(path))
    rows = staged.where(~F.col(_GONE)).drop(_GONE)
    if partition_cols:
        write_partitioned(rows, path, partition_cols)
        parts = list(partition_cols)
        left = staged.groupBy(*parts).agg(F.bool_and(_GONE).alias(_GONE)).where(_GONE).select(*parts)
        # Partitions that keep no row. There are as many as folders at most.
        for values in left.collect():
            folder = _stored_folder(spark, path, values)
            if path_exists(spark, folder):
                spark.createDataFrame([], rows.drop(*parts).schema).write.mode("overwrite").parquet(folder)
    else:
        rows.write.mode("overwrite").parquet(path)
    # An empty staging table says that nothing is left to publish.
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(_staging(path))


def replace_staged(spark: SparkSession, rows: DataFrame, path: str, partition_cols: Sequence[str] = (),
                   replaced: DataFrame | None = None) -> None:
    """Replace the partitions of ``path`` that ``rows`` holds, or the whole table.

    Partitions listed in ``replaced`` (a table of ``partition_cols``) are replaced, too:
    those without a row in ``rows`` end up empty. ``rows`` may be read from ``path``
    itself. They are complete in a staging table beside it before any stored file goes,
    so a job that dies in between loses nothing: ``finish_replacement`` publishes them again.
    """
    staged = rows.withColumn(_GONE, F.lit(False))
    if replaced is not None:
        gone = replaced.select(*partition_cols).distinct().withColumn(_GONE, F.lit(True))
        staged = staged.unionByName(gone, allowMissingColumns=True)
    staged.write.mode("overwrite").parquet(_staging(path))
    _publish(spark, path, partition_cols)


def finish_replacement(spark: SparkSession, path: str, partition_cols: Sequence[str] = ()) -> bool:
    """Complete a replacement that a crash cut short; returns whether there was one.

    A staging table that was itself cut short is ignored: until it is complete,
    the stored table is untouched.
    """
    staged = _staging(path)
    if not path_exists(spark, f"{staged}/_SUCCESS") or spark.read.parquet(staged).isEmpty():
        return False
    _publish(spark, path, partition_cols)
    return True


def load_seasons(spark: SparkSession, rows: DataFrame, path: str, years: Sequence[int],
                 by: Sequence[str] = ("SEASON",)) -> DataFrame:
    """Load ``rows`` of the seasons ``years`` into a table partitioned ``by`` season and more.

    They become the only rows of these seasons, so loading again after a correction
    leaves nothing behind; a season that now has no rows is emptied. All other seasons
    stay as they are. Returns the loaded seasons, read back.
    """
    finish_replacement(spark, path, by)
    asked = F.col("SEASON").isin([int(y) for y in years])
    stored = spark.read.schema(rows.schema).parquet(path).where(asked).select(*by) if path_exists(spark, path) else None
    replace_staged(spark, rows.where(asked), path, by, stored)
    return read_seasons(spark, path, rows.schema, years).select(*rows.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Implemented as one grouped ``max`` over a struct led by the version, so
    partial aggregation runs before the shuffle and ties on the version are
    broken by the remaining columns, deterministically.
    """
    rest = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.struct(*([F.col(version_col)] + [F.col(c) for c in rest])).alias("_v")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [version_col] + rest])
            .select(*df.columns))


def newest_values(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Per key, the column values of the row with the greatest ``version_col``.

    Should distinct rows share that version, each column takes its greatest
    non-null value among them. Merging part by part, repeatedly or in any order
    therefore gives the same rows. Every column is an aggregate of its own, so
    columns that a query doesn't use are never read.
    """
    rest = [c for c in df.columns if c not in keys and c != version_col]
    newest = [F.max(F.struct(F.col(version_col), F.col(c)))[c].alias(c) for c in rest]
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col), *newest).select(*df.columns)


def read_seasons(spark: SparkSession, path: str, schema: StructType, years: Sequence[int]) -> DataFrame:
    """Rows of the given seasons from a table stored by ``SEASON``.

    Only the folders of these seasons are read; a season that isn't stored adds
    no rows.
    """
    return spark.read.schema(schema).parquet(path).where(F.col("SEASON").isin([int(y) for y in years]))


def merge_latest(spark: SparkSession, table_path: str, batch: DataFrame,
                 keys: Sequence[str], version_col: str,
                 partition_cols: Sequence[str] = ()) -> DataFrame:
    """Merge a batch into a stored Parquet table, newest version per key winning.

    Stored rows whose key does not occur in the batch are kept as they are;
    for keys in the batch the newest of stored and batch versions wins, so a
    batch row older than the stored one never replaces it and merging the same
    batch twice changes nothing. With ``partition_cols`` only the partitions
    that hold rows of the batch or its keys are rewritten, and one that loses its last
    row to another is emptied. ``batch`` has the
    table's columns; the table may still be empty. Rows are gathered by the first of
    ``keys``, which should have many values. A merge that an earlier job
    left unfinished is completed first. Returns the merged table, read back.
    """
    finish_replacement(spark, table_path, partition_cols)
    # Resolved first and written, as it is read several times and mostly far smaller than the table.
    batch = written_once(newest_values(batch, keys, version_col), "merge_batch")
    stored, touched = spark.read.schema(batch.schema).parquet(table_path).select(*batch.columns), None
    affected = stored
    if partition_cols:
        moved = stored.join(batch.select(*keys), list(keys), "left_semi").select(*partition_cols)
        # One row per partition at most.
        touched = written_once(batch.select(*partition_cols).unionByName(moved).distinct(), "merge_partitions")
        affected = stored.join(F.broadcast(touched), list(partition_cols), "left_semi")
    # Both sides hold a key once, so rows move as they are, without a version beside every
    # value. Those that share the first key stay side by side, which packs them well.
    merged = newest_values(affected.unionByName(batch).repartition(keys[0]), keys, version_col)
    replace_staged(spark, merged, table_path, partition_cols, touched)
    return spark.read.schema(batch.schema).parquet(table_path).select(*batch.columns)
