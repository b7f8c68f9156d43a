"""Near copies of documents by Order MinHash, verified by banded alignment.

A text is read as its sequence of five-word shingles, each labelled with how
often it occurred before. For each of several hash functions, the shingles of
least hash are taken together in the order in which the text has them: texts
agree on such a sketch only if they share these shingles and their order, so
agreement follows edit similarity rather than the mere set of words.

Short texts have too few shingles for that: one changed word touches most
selections. They meet by single shingles instead. With all shingles in one fixed
order, two similar texts must share one among the first few of each, so none of
their pairs is missed. Widespread shingles come last in that order.

Texts that agree on a sketch are compared with the most central of them, the
text that agrees with most others. The comparison aligns both shingle sequences
within a diagonal band. Most texts of a sketch pass. The others may still be near copies of any text
they share the sketch with, or share no more than a passage that half the corpus
quotes: blocks of them meet the blocks of all others, shared shingles are counted
for whole blocks at a time, and only pairs that can reach the similarity are
aligned. Exact copies are counted as one text from the start, so a group of
copies costs no more than one of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.llm.components import groups_of
from hoopframe.llm.tables import corpus_table, short_batches, stored, whole_text

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 56
SKETCH_SHINGLES = 8
#: Texts of up to so many shingles meet all their near copies by single shingles.
SHORT_SHINGLES = 32
#: The longest text that can be a near copy of a short one.
NEAR_SHORT = int(SHORT_SHINGLES / SIMILARITY + 1e-9)

_SPACES = bytes(32 if c < 33 else c for c in range(256))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]), 1 << 14)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Hashes of the occurrence-labelled word shingles, in text order.

    Case and punctuation don't count. A text of fewer words than a shingle has
    is one shingle; a text without words has none.
    """
    raw = text.lower().encode("utf-8").translate(_SPACES, _PUNCTUATION)
    chars = np.frombuffer(b" " + raw + b" ", np.uint8)
    blank = chars == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(chars))
    # With sums of char * base^place, a word's hash is a difference, freed of its place.
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars.astype(np.uint64) * up[:len(chars)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * down[starts])
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    joined = np.zeros(count, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + words[k:k + count]
    joined = _mixed(joined)
    order = np.argsort(joined, kind="stable")
    ranked = joined[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if fresh.all():
        return joined
    place = np.arange(count)
    earlier = np.zeros(count, np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return _mixed(joined + earlier * np.uint64(_INVERSE))


def sketches(labelled: np.ndarray) -> np.ndarray:
    """One hash for each sketch: the shingles of least hash, taken in text order. Short texts have none."""
    n, take = len(labelled), SKETCH_SHINGLES
    if n <= SHORT_SHINGLES:
        return np.zeros(0, np.int64)
    out = np.empty(SKETCHES, np.uint64)
    block = max(1, min(SKETCHES, (1 << 20) // n))
    for k in range(0, SKETCHES, block):
        seeds = _SEEDS[k:k + block, None]
        hashes = (labelled ^ seeds) * (seeds | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
        least = np.argpartition(hashes, take - 1, axis=1)[:, :take]
        picked = labelled[np.sort(least, axis=1)]
        joined = seeds[:, 0].copy()
        for column in range(take):
            joined = joined * np.uint64(_BASE) + picked[:, column]
        out[k:k + block] = _mixed(joined)
    return out.view(np.int64)


def leading(labelled: np.ndarray, widespread: np.ndarray) -> np.ndarray:
    """The shingles of which any near copy shares one: the first by value, ``widespread`` ones last.

    A near copy lacks at most a fifth of a text's shingles, so one more than that is enough.
    """
    n = len(labelled)
    if not n:
        return labelled
    order = np.lexsort((labelled, np.isin(labelled, widespread)))
    return labelled[order[:n - ceil(SIMILARITY * n - 1e-9) + 1]]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in common order over all shingles of both texts, or 0 if below ``least``.

    Labelled shingles are unique within a text, so the best alignment is the
    longest chain of matches that rises in both texts. A pair as similar as
    ``least`` has few unmatched shingles, which bounds how far its matches can
    stray from the diagonal; others are left out of the band.
    """
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = total * (1 - least) / (1 + least) + 1
    order = np.argsort(b, kind="stable")
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    there = order[at]
    near = there[(b[there] == a) & (np.abs(there - np.arange(len(a))) <= band)]
    if len(near) < least * total / (1 + least) - 1e-9:
        return 0.0
    if np.all(near[1:] > near[:-1]):
        chain = len(near)
    else:
        ends: list[int] = []
        for place in near.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        chain = len(ends)
    similarity = chain / (total - chain)
    return similarity if similarity >= least - 1e-9 else 0.0


@F.pandas_udf(T.StructType().add("shingles", T.BinaryType()).add("sketches", T.ArrayType(T.LongType()))
              .add("short", T.ArrayType(T.LongType())))
def _sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        # For the alignment within a pair, half of each hash tells shingles apart.
        found = [shingles(text or "") for text in texts]
        yield pd.DataFrame({"shingles": [(x >> np.uint64(32)).astype("<u4").tobytes() for x in found],
                            "sketches": [sketches(x) for x in found],
                            "short": [x[:len(x) if len(x) <= NEAR_SHORT else 0].view(np.int64) for x in found]})


@F.pandas_udf(T.DoubleType())
def _similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for left, right in batches:
        yield pd.Series([aligned_similarity(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"))
                         for a, b in zip(left, right)], dtype=float)


def shared_counts(texts: list[np.ndarray]) -> np.ndarray:
    """For all pairs of some texts, how many shingles they share."""
    n, sizes = len(texts), list(map(len, texts))
    values, which = np.unique(np.concatenate(texts), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    often = np.bincount(which, minlength=len(values)) > 1
    column = np.cumsum(often) - 1
    which, owner = column[which[often[which]]], owner[often[which]]
    order = np.argsort(which, kind="stable")
    which, owner = which[order], owner[order]
    counts, width = np.zeros((n, n), np.float32), 4096
    for low in range(0, int(often.sum()), width):
        part = slice(*np.searchsorted(which, [low, low + width]))
        has = np.zeros((n, width), np.float32)
        has[owner[part], which[part] - low] = 1.0
        counts += has @ has.T
    return counts


def _links_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the near copies within two blocks of texts.

    Texts that passed the comparison with their centre are connected already; a
    pair is aligned only if nothing found so far connects it.
    """
    rows = rows.drop_duplicates("id")
    ids, passed = rows["id"].tolist(), rows["passed"].to_numpy()
    texts = [np.frombuffer(x, "<u4") for x in rows["shingles"]]
    sizes = np.array(list(map(len, texts)))
    able = shared_counts(texts) >= SIMILARITY / (1 + SIMILARITY) * (sizes[:, None] + sizes) - 1e-3
    able &= ~(passed[:, None] & passed)
    parent = list(range(len(ids)))
    first = int(np.argmax(passed)) if passed.any() else -1

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in np.flatnonzero(passed):
        parent[i] = first
    links = []
    for i, k in zip(*np.nonzero(np.triu(able, 1))):
        if root(i) != root(k) and aligned_similarity(texts[i], texts[k]):
            parent[root(i)] = root(k)
            links.append((ids[i], ids[k]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _widespread(texts: DataFrame, most: int = 10_000, least: int = 100) -> np.ndarray:
    """The shingles that are in more than ``least`` short texts and make up more than one in ``most`` of all their shingles.

    There are fewer than ``most`` of them, however large the corpus.
    """
    total = texts.agg(F.sum(F.size("short"))).first()[0] or 0
    each = texts.select(F.explode("short").alias("shingle")).groupBy("shingle").count()
    found = each.where(F.col("count") > max(least, total / most)).select("shingle").collect()
    return np.array(sorted(r["shingle"] for r in found), np.int64)


def _meeting_points(widespread: np.ndarray) -> Callable[[Column | str], Column]:
    """The leading shingles of a short text, as a column function."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def points(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([leading(np.asarray(x, np.int64), widespread) for x in texts], dtype=object)

    return points


def _with_centre(met: DataFrame) -> DataFrame:
    """Rows ``sketch, id`` with the most central text of each sketch.

    Central is who meets most others over all sketches; of equals, the smaller id.
    """
    sizes = met.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    met = met.join(sizes, "sketch")
    weight = met.groupBy("id").agg(F.sum("size").alias("weight"))
    centre = (met.join(weight, "id").groupBy("sketch")
              .agg(F.max(F.struct("weight", (-F.col("id")).alias("least"))).alias("top"))
              .select("sketch", (-F.col("top.least")).alias("centre")))
    return met.select("sketch", "id").join(centre, "sketch")


def _links_of_others(met: DataFrame, compared: DataFrame, sequences: DataFrame, block: int = 128) -> DataFrame:
    """Links of the texts that are no near copies of their sketch's centre, within each sketch."""
    rows = (met.where(F.col("id") != F.col("centre")).join(compared, ["id", "centre"])
            .select("sketch", "id", (F.col("similarity") > 0).alias("passed")))
    blocks = lambda passed: F.ceil(F.count_if(passed) / block).cast("int")
    sizes = (rows.groupBy("sketch")
             .agg(blocks(~F.col("passed")).alias("others"), blocks(F.col("passed")).alias("near"), F.count(F.lit(1)).alias("texts"))
             .where((F.col("others") > 0) & (F.col("texts") > 1)).drop("texts"))
    pick = lambda count: F.pmod(F.xxhash64("id"), F.greatest(count, F.lit(1))).cast("int")
    dealt = (rows.join(sizes, "sketch")
             .withColumn("own", F.when(F.col("passed"), F.col("others") + pick(F.col("near"))).otherwise(pick(F.col("others"))))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(F.col("passed"), 0).otherwise(F.col("near")))))
             .select("sketch", "id", "passed", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")))
    return (dealt.join(sequences, "id").groupBy("sketch", "low", "high")
            .applyInPandas(_links_in_blocks, T.StructType().add("a", T.LongType()).add("b", T.LongType())))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, group, copies_text`` of every document.

    ``group`` is the smallest id among the documents that a document is linked
    with, directly or through others: exact copies, and texts whose five-word
    shingles align to 0.8 or more. A document without near copies is its own
    group. ``copies_text`` is the smallest id with exactly the same text. Absent
    texts count as empty, empty texts as copies of each other. Rows without an
    id take no part; repeated rows count once.
    """
    spark = docs.sparkSession
    short_batches(spark)
    texts = (docs.where(F.col("doc_id").isNotNull())
             .select(F.col("doc_id").cast("long").alias("id"), whole_text().alias("text"))
             .select("id", F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("g"),
                     _sketched("text").alias("of")).select("id", "h", "g", "of.*"))
    texts = stored(spark, texts, "shingles")
    first = texts.groupBy("h", "g").agg(F.min("id").alias("first"))
    members = stored(spark, texts.select("id", "h", "g").join(first, ["h", "g"]).select("id", "first").distinct(), "copies")
    ones = first.select(F.col("first").alias("id"))

    points = _meeting_points(_widespread(texts))
    one_each = texts.select("id", "sketches", "short").join(ones, "id", "left_semi").dropDuplicates(["id"])
    met = one_each.select("id", F.concat("sketches", points("short")).alias("all")).select("id", F.explode("all").alias("sketch"))
    met = stored(spark, met, "sketches")
    met = stored(spark, _with_centre(met), "meetings")
    # Most texts meet nobody, and only the others' shingles are needed from here on.
    sequences = texts.select("id", "shingles").join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sequences = stored(spark, sequences, "sequences")
    compared = (met.where(F.col("id") != F.col("centre")).select("id", "centre").distinct().join(sequences, "id")
                .join(sequences.select(F.col("id").alias("centre"), F.col("shingles").alias("other")), "centre")
                .select("id", "centre", _similarity("shingles", "other").alias("similarity")))
    compared = stored(spark, compared, "compared")
    links = (compared.where("similarity > 0").select(F.col("id").alias("a"), F.col("centre").alias("b"))
             .unionByName(_links_of_others(met, compared, sequences)))
    groups = groups_of(links).withColumnRenamed("id", "first")
    return members.join(groups, "first", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("group", "first").alias("group"), F.col("first").alias("copies_text"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one of least id.

    Rows without an id stay as they are.
    """
    kept = near_copies(docs).where(F.col("doc_id") == F.col("group")).select("doc_id")
    numbered = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return numbered.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(corpus_table(spark, root, "documents"))
