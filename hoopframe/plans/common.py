"""Shared plumbing for jobs: feed loading and table persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopframe.session import run_folder
from hoopframe.sources.sinks import write_partitioned
from hoopframe.sources.tables import read_table


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw feed, scanned with its declared schema."""
    return read_table(spark, root, name)


def save_table(spark: SparkSession, df: DataFrame, name: str,
               partition_cols: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (under the shared work folder unless a
    path is given) and return it read back with its own column order and
    types. Writing cuts the lineage, so later stages restart from the table."""
    path = path or run_folder(spark, name)
    if partition_cols:
        write_partitioned(df, path, partition_cols)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
