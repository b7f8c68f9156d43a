"""Keyed replacement of rows in a Parquet table split into hash buckets.

Only the buckets holding touched keys are rewritten; every other bucket folder
is left as it is. Large buckets are written by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.sources.sinks import replace_staged, write_partitioned

BUCKETS = 64
BUCKET = "_bucket"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and any(s.getPath().getName().startswith(f"{BUCKET}=")
                                 for s in fs.listStatus(hpath)))


def bucket_of(cols: Sequence[str], buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, key_cols: Sequence[str],
                 bucket_cols: Sequence[str] | None = None) -> None:
    """Make ``rows`` the only rows of their keys in the table at ``path``.

    Stored rows whose key appears in ``rows`` are dropped, all other stored
    rows of the touched buckets are kept. ``bucket_cols`` (default the keys)
    must be a subset of the keys so that a key never spans buckets.
    """
    bucket_cols = list(bucket_cols or key_cols)
    new = rows.withColumn(BUCKET, bucket_of(bucket_cols))
    if not table_exists(spark, path):
        write_partitioned(new, path, [BUCKET])
        return
    stored = spark.read.schema(new.schema).parquet(path)
    touched = new.select(BUCKET).distinct()
    keys = new.select(*key_cols).distinct()
    kept = stored.join(touched, BUCKET, "left_semi").join(keys, list(key_cols), "left_anti")
    replace_staged(spark, kept.unionByName(new), path, [BUCKET])
