"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.session import run_folder


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``{root}/{name}.parquet`` with the schema it was written with."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later stages restart from the written files, so a lost executor costs no
    more than the tasks it ran since.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have Python functions see at most ``rows`` rows at a time.

    Texts are long: Spark's usual ten thousand of them, with what is made of
    them, would fill a worker's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def bounded_sample(ids: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``ids``, chosen by the hash of ``key``: the same
    rows on every run, whatever the order or partitioning of the table."""
    return ids.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)


def whole_text(column: str = "text") -> Column:
    """The text, an absent one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
