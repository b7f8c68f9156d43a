"""Declared-schema scans of the raw feeds.

Each feed is a Parquet file or folder ``{root}/{name}.parquet``. The declared
schema is passed to the reader, so types are never inferred and Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.schemas import RAW_SCHEMAS
from hoopframe.session import run_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed now, written to the shared work folder and read back.

    For a table that later steps read more than once: they start from the written
    files instead of computing it again, also after an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
