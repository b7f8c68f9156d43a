"""Headered CSV in and out, always by declared schema.

CSV loses types: ids such as '0022100001' come back as numbers without their
zeros, and some writers add an unnamed leading row-index column. Writing never
adds an index; reading takes every field as text, matches columns by name,
ignores an unnamed index column, then casts each column to its declared type
and re-pads game ids.

A null is an empty field, an empty text a quoted one. Line breaks within a text
are written as ``\\n`` and ``\\r`` (and a backslash as two), so that a row is
always one line and large files can be read in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.functions import canonical_game_id


_LAYOUT = {"header": True, "escape": '"'}
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def _escaped(text: Column) -> Column:
    for plain, written in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    # Between doubled backslashes, every other one starts an escaped line break.
    parts = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV; nulls are written as empty fields."""
    texts = {f.name: _escaped(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    (df.withColumns(texts).write.mode("overwrite").options(**_LAYOUT)
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             id_columns=("GAME_ID",), escapes: bool = True) -> DataFrame:
    """Read headered CSV by a declared schema, with no type inference.

    The file is read as text using its header (so column order does not
    matter and an unnamed leading index column is simply not selected); each
    declared column is cast with ``try_cast`` and game-id columns are padded.
    Turn ``escapes`` off for files of other programs whose texts hold backslashes.
    """
    # Unquoted empty fields take the null value; any text but the empty one will do.
    raw = (spark.read.options(**_LAYOUT).option("inferSchema", False)
           .option("enforceSchema", False).option("nullValue", "\0")
           .option("dateFormat", "yyyy-MM-dd").csv(path))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        if field.name in id_columns:
            cols.append(canonical_game_id(text).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append((_unescaped(text) if escapes else text).alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
