"""From raw documents to training tokens, in five stages.

Each stage takes what the one before has kept and returns the columns of
``documents`` again; the last returns token ids. ``run`` stores every stage's
result, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.bpe import encoded_documents, token_count
from hoopframe.llm.mixing import mixed
from hoopframe.llm.near_copies import one_of_each
from hoopframe.llm.quality import quality_scores, train_quality
from hoopframe.llm.secrets import without_secrets
from hoopframe.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = train_quality(docs, corpus_table(spark, sf_dir, "labels"))
    scored = docs.withColumn("_quality", quality_scores(spark, model))
    return scored.where(F.col("_quality.score") >= 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials replaced by their kind."""
    return without_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of rarer languages more than once."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, and whether they decode to its text."""
    coded = encoded_documents(docs, keep=["text"])
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "ids", token_count("ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_near_copies),
    ("secret redaction", redact_secrets),
    ("language mixing", mix_languages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
