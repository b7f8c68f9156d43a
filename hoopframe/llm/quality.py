"""Quality scores from two views of a document, trained together.

One classifier sees what a text says (repetition, capitals, punctuation, word
shapes), the other what is known about its page (source, language, stored
length). Each is fitted on labelled documents, then both label the unlabelled
ones over several rounds: what one view is sure of becomes a training row of
the other. At the end both views are calibrated on labelled rows that neither
was trained on, and combined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.linear import fit_logistic, margin, sigmoid
from hoopframe.llm.tables import bounded_sample, corpus_table, short_batches

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SHOUTS = b"!?"
MARKS = b"|<>{}[]=*#~_\\/"
STOPS = b".,;:"
SOURCE_SLOTS = 64


def text_view(text: str) -> list[float]:
    """What the whole text looks like; an empty text has only zeros but for its length."""
    raw, words, lines = text.encode("utf-8"), text.split(), text.split("\n")
    size, n = max(1, len(raw)), max(1, len(words))
    share = lambda chars: 1.0 - len(raw.translate(None, chars)) / size if raw else 0.0
    distinct, pairs = len(set(words)), len(set(zip(words, words[1:])))
    return [
        np.log1p(len(words)), share(UPPER), share(DIGITS), share(MARKS), share(STOPS),
        min(1.0, 10 * share(SHOUTS)), min(1.0, 10 * share(MARKS)), float(share(UPPER) > 0.3),
        distinct / n, pairs / n, 1.0 - pairs / max(1, len(words) - 1) if len(words) > 1 else 0.0,
        1.0 - len(set(lines)) / len(lines), np.log1p(size / n), np.log1p(n / len(lines)),
        max(map(len, words), default=0) / size, float(len(words) < 20),
    ]


def page_view(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """What is known about the page: hashed source and language, and its stored length."""
    slots = [0.0] * (SOURCE_SLOTS + 16)
    slots[zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1.0
    slots[SOURCE_SLOTS + zlib.crc32((lang or "").encode()) % 16] = 1.0
    length = np.log1p(max(0.0, n_chars)) if n_chars is not None and n_chars == n_chars else 0.0
    return [*slots, length, length * length / 10.0]


@dataclass
class QualityModel:
    """Weights of both views, of their calibrations and of the combination."""

    scale: tuple[np.ndarray, np.ndarray]
    text: np.ndarray
    page: np.ndarray
    text_fit: np.ndarray
    page_fit: np.ndarray
    both: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probability of good quality by text, by page and by both."""
        a = margin(margin((text - self.scale[0]) / self.scale[1], self.text)[:, None], self.text_fit)
        b = margin(margin(page, self.page)[:, None], self.page_fit)
        return sigmoid(a), sigmoid(b), sigmoid(margin(np.column_stack([a, b]), self.both))


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 4,
             sure: float = 0.97) -> QualityModel:
    """Fit the two views on rows whose ``label`` is 1, 0 or, where unknown, NaN.

    Each round, either view labels the unlabelled rows it gives a probability
    beyond ``sure`` (or below ``1 - sure``), and the other view learns from them
    too. Every third labelled row of either class is left out of this and serves to calibrate
    and combine the views.
    """
    middle, spread = text.mean(0), text.std(0) + 1e-6
    scaled = (text - middle) / spread
    known = np.flatnonzero(~np.isnan(label))
    apart = np.sort(np.concatenate([known[label[known] == k][::3] for k in (0, 1)]))
    train = np.setdiff1d(known, apart)
    pool = np.flatnonzero(np.isnan(label))
    views, given = (scaled, page), [np.full(len(label), np.nan) for _ in range(2)]
    for own in given:
        own[train] = label[train]
    weights = [np.zeros(0), np.zeros(0)]
    for _ in range(rounds):
        for k in (0, 1):
            rows = ~np.isnan(given[k])
            weights[k] = fit_logistic(views[k][rows], given[k][rows])
        for k in (0, 1):
            p = sigmoid(margin(views[k][pool], weights[k]))
            certain = np.maximum(p, 1 - p) >= sure
            given[1 - k][pool[certain]] = p[certain] >= 0.5
    a, b = (margin(views[k][apart], weights[k])[:, None] for k in (0, 1))
    fits = [fit_logistic(x, label[apart], ridge=0.1) for x in (a, b)]
    joined = np.column_stack([margin(a, fits[0]), margin(b, fits[1])])
    return QualityModel((middle, spread), *weights, *fits, fit_logistic(joined, label[apart], ridge=0.1))


def _views(texts: pd.Series, sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    some = lambda value: value if isinstance(value, str) else None
    return (np.array([text_view(some(t) or "") for t in texts], dtype=float).reshape(len(texts), -1),
            np.array([page_view(some(s), some(g), n) for s, g, n in zip(sources, langs, sizes)],
                     dtype=float).reshape(len(texts), -1))


PAGE_COLUMNS = ["source", "lang", "n_chars"]


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled documents and as many
    further ones whose label, if any, is not looked at.

    Both samples are chosen by the hash of the id. Only their features reach the
    driver. A document with several labels counts with their mean, rounded.
    """
    short_batches(docs.sparkSession)
    seen = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
            .agg(F.round(F.avg("quality")).alias("quality")))
    chosen = bounded_sample(seen, "doc_id", sample_rows)
    others = bounded_sample(docs.select("doc_id").distinct(), "doc_id", sample_rows)
    ids = (chosen.unionByName(others.withColumn("quality", F.lit(None).cast("double")))
           .groupBy("doc_id").agg(F.max("quality").alias("quality")))

    @F.pandas_udf("struct<text:array<double>,page:array<double>>")
    def views(texts: pd.Series, sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        text, page = _views(texts, sources, langs, sizes)
        return pd.DataFrame({"text": list(text), "page": list(page)})

    # At most twice sample_rows ids: small enough to send to every task.
    rows = (docs.select("doc_id", "text", *PAGE_COLUMNS).join(F.broadcast(ids), "doc_id")
            .select("doc_id", "quality", views("text", *PAGE_COLUMNS).alias("views"))
            .select("doc_id", "quality", "views.*").toPandas().sort_values("doc_id", kind="stable"))
    if rows.empty:
        width = len(text_view("")), len(page_view(None, None, None))
        return co_train(np.zeros((2, width[0])), np.zeros((2, width[1])), np.array([1.0, 1.0]))
    return co_train(np.stack(rows["text"]), np.stack(rows["page"]), rows["quality"].to_numpy(dtype=float))


def quality_scores(spark: SparkSession, model: QualityModel) -> Column:
    """Struct ``by_text, by_page, score`` of probabilities, over ``text`` and the page columns."""
    short_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<by_text:double,by_page:double,score:double>")
    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(dict(zip(("by_text", "by_page", "score"), shared.value.score(*_views(*batch)))))

    return scores.asNondeterministic()("text", *PAGE_COLUMNS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, by text, by page and combined; ``keep`` from 0.5.

    Absent texts count as empty, absent page columns as one more value.
    """
    docs = corpus_table(spark, root, "documents")
    model = train_quality(docs, corpus_table(spark, root, "labels"))
    return (docs.select("doc_id", quality_scores(spark, model).alias("quality"))
            .select("doc_id", "quality.*", (F.col("quality.score") >= 0.5).alias("keep")))
