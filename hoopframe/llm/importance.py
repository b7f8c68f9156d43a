"""Resampling a corpus towards a target text collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket is worth
more the more often the target fills it compared with the corpus, and a document's
weight is the mean worth of its features. Adding noise of the right shape (Gumbel)
to the weights and keeping the highest sums draws documents without replacement,
with chances that follow their weights.

Texts are cut into words once. What later steps need, the buckets of each document,
is stored packed, so the corpus counts and the weights both come from that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from hoopframe.llm.tables import corpus_table, short_batches, stored, whole_text

#: Digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 2

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def feature_buckets(split: Split, text: str, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[int, bytes]:
    """Number of words, and the packed 16-bit bucket of every run of 1 to ``longest`` of them."""
    words = [word.encode("utf-8") for word, _ in split.pre_tokenize_str(text.translate(_LOWER))]
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    # A run is what lies between the start of its first word and the end of its last.
    found = [crc32(joined[a:b]) for k in range(longest) for a, b in zip(starts, ends[k:])]
    return len(words), (np.array(found, "u8") % buckets).astype("<u2").tobytes()


def with_feature_buckets(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, buckets`` of every document; an absent text has no words."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    short_batches(docs.sparkSession)

    @F.arrow_udf("struct<n_words: long, buckets: binary>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = Split(Regex(WORD), behavior="removed", invert=True)
        for texts in batches:
            found = [feature_buckets(split, text, buckets, longest) for text in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([b for _, b in found], pa.binary())], ["n_words", "buckets"])

    found = docs.select("doc_id", features.asNondeterministic()(whole_text()).alias("found"))
    return found.select("doc_id", "found.n_words", "found.buckets")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many features of all documents fall into each bucket that has any.

    Each task adds up its own documents first and passes on at most one row a bucket.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), "<u2"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counted = features.select("buckets").mapInPandas(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, gain`` of every bucket, in thousandths of the log ratio of its shares
    in the target and in the corpus; both shares are smoothed by one feature a bucket."""
    spark = corpus.sparkSession
    counts = (spark.range(buckets).withColumnRenamed("id", "bucket")
              .join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
              .join(target.withColumnRenamed("n", "t"), "bucket", "left").na.fill(0, ["s", "t"]))
    total = counts.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))

    def smoothed(count: str, by: int):
        return F.col(count).cast("double") + F.lit(float(by))

    ratio = smoothed("t", 1) * smoothed("all_s", buckets) / (smoothed("s", 1) * smoothed("all_t", buckets))
    return counts.crossJoin(F.broadcast(total)).select("bucket", F.floor(F.ln(ratio) * 1000).alias("gain"))


def weighted(features: DataFrame, gains: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's features,
    rounded down; 0 without features. The gains, one number a bucket, are broadcast."""
    table = np.zeros(buckets, "i8")
    for row in gains.collect():
        table[row.bucket] = row.gain
    worth = features.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        each = [worth.value[np.frombuffer(b, "<u2")] for b in packed]
        return pd.Series([int(gain.sum()) // len(gain) if len(gain) else 0 for gain in each], dtype="int64")

    return features.select("doc_id", "n_words", (F.octet_length("buckets") / 2).cast("long").alias("n_features"),
                           weight("buckets").alias("weight"))


def noisy_score(weight: str, doc_id: str, seed: int):
    """The weight plus Gumbel noise in thousandths, the same for an id on every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.col(weight) + F.floor(F.ln(-F.ln((h + 0.5) / 4294967296.0)) * -1000)


def drawn(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` with ``rank`` (1, 2, ...) on the highest-scored ``percent`` % of the
    documents of at least ``least_words`` words, null elsewhere; of equal scores the
    smaller id comes first, a row without an id last.

    Scores are whole numbers within some tens of thousands, and noise spreads even equal
    texts over them. So the documents are ranked score by score, each group starting
    where those above it end, and no task sorts them all.
    """
    long_enough = F.col("n_words") >= least_words
    groups = scored.where(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = groups.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("start"),
                           F.floor(F.sum("n").over(whole) * percent / 100).alias("places"))
    inside = Window.partitionBy("score", "long_enough").orderBy(F.asc_nulls_last("doc_id"))
    place = F.col("start") + F.row_number().over(inside)
    ranked = (scored.withColumn("long_enough", long_enough).join(starts, "score", "left")
              .withColumn("rank", F.when(F.col("long_enough"), place)))
    return ranked.withColumn("rank", F.when(F.col("rank") <= F.col("places"), F.col("rank"))).select(*scored.columns, "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document with its weight towards ``target``, and the rank of those drawn.

    Both tables need ``text``, ``docs`` also ``doc_id``. Returns ``doc_id, n_words,
    n_features, weight, score, rank``. An absent text has no features and weight 0;
    without any target text all buckets differ only by how full the corpus leaves them.
    Repeated rows count each for itself, and rows that share an id share its noise.
    """
    spark = docs.sparkSession
    features = stored(spark, with_feature_buckets(docs), "feature-buckets")
    wanted = with_feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))
    scored = weighted(features, gains).withColumn("score", noisy_score("weight", "doc_id", seed))
    return drawn(stored(spark, scored, "importance-scores"), percent, least_words)


def importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn towards the texts of the benchmark, with the
    weights and scores of all."""
    found = resampled(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
