"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. Most
pre-tokens are themselves in the vocabulary: a minimal perfect hash finds their
id with one probe and one comparison. The others are merged from single bytes:
the bytes form a linked list, a heap yields the adjacent pair of lowest rank,
and each merge offers at most two new pairs, so even a pre-token of a million
bytes takes n log n steps.

Ids travel between operators as packed little-endian unsigned 32-bit integers
(``binary``); ``unpack_ids`` gives them as an array.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.tables import corpus_table, short_batches, whole_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_MASK = (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash of ``n`` distinct byte strings onto ``0 .. n - 1``.

    Keys fall into ``n`` buckets. For a bucket of several keys, largest first, a
    multiplier is searched that sends all of them to free places; a bucket of
    one key then takes any place left and notes it directly (as a negative
    number).
    """

    def __init__(self, keys: Sequence[bytes]):
        n = self.size = len(keys)
        buckets: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % n, []).append((h, i))
        self.steps = [0] * n
        #: For each place, the index of its key.
        self.order = [-1] * n
        by_size = sorted(buckets.items(), key=lambda item: -len(item[1]))
        single = len(by_size)
        for k, (bucket, members) in enumerate(by_size):
            if len(members) == 1:
                single = k
                break
            step = 0
            while True:
                places = {self._place(h, step) for h, _ in members}
                if len(places) == len(members) and all(self.order[p] < 0 for p in places):
                    break
                step += 1
            self.steps[bucket] = step
            for h, i in members:
                self.order[self._place(h, step)] = i
        free = (p for p in range(n) if self.order[p] < 0)
        for (bucket, members), place in zip(by_size[single:], free):
            self.steps[bucket] = -place - 1
            self.order[place] = members[0][1]

    def _place(self, h: int, step: int) -> int:
        return ((h * (2 * step + 3) & _MASK) >> 24) % self.size

    def place(self, key: bytes) -> int:
        """The place of ``key``; for a string that is no key, the place of some other key."""
        h = xxhash.xxh3_64_intdigest(key)
        step = self.steps[h % self.size]
        return -step - 1 if step < 0 else self._place(h, step)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by id."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in ranked))
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Vocabulary(dict):
    """Packed ids by pre-token, filled as pre-tokens are met.

    ``remember`` bounds the number of pre-tokens held; beyond it the memory
    starts afresh, which changes the speed and never the ids.
    """

    def __init__(self, tokens: Sequence[bytes], remember: int = 300_000):
        super().__init__()
        self.tokens = list(tokens)
        self.ranks = {token: i for i, token in enumerate(self.tokens) if token}
        known = list(self.ranks)
        self.places = PerfectHash(known)
        self.by_place = [(known[i], self.ranks[known[i]]) for i in self.places.order]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.remember = remember
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, pre_token: str) -> bytes:
        raw = pre_token.encode("utf-8")
        token, rank = self.by_place[self.places.place(raw)]
        ids = self.packed[rank] if token == raw else self.merged(raw)
        if len(self) >= self.remember:
            self.clear()
        self[pre_token] = ids
        return ids

    def merged(self, raw: bytes) -> bytes:
        """Packed ids of a byte string by merging its pairs in order of rank."""
        n, rank_of = len(raw), self.ranks.get
        # The part that begins at byte i ends before after[i]; before[i] begins the one before it.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(raw[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue  # one of the two parts has since been merged
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                r = rank_of(raw[i:after[end]])
                if r is not None:
                    heappush(heap, (r, i, after[end]))
            left = before[i]
            if left >= 0:
                r = rank_of(raw[left:end])
                if r is not None:
                    heappush(heap, (r, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.packed[self.ranks[raw[i:after[i]]]])
            i = after[i]
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: The vocabulary this Python worker used last, by the digest of its tokens, so
#: that the pre-tokens it has met serve the tasks that follow.
_held: dict[str, Vocabulary] = {}


def _vocabulary(digest: str, tokens: Sequence[bytes]) -> Vocabulary:
    if digest not in _held:
        _held.clear()
        _held[digest] = Vocabulary(tokens)
    return _held[digest]


def codec(spark: SparkSession, vocabulary_path: str):
    """Column functions ``(encode, decode)`` for the rank file at ``vocabulary_path``.

    The file is read once, by the driver, and its tokens (under a megabyte) are
    broadcast, so executors need no copy of it. ``encode`` gives packed ids of a
    text, of an absent one those of the empty text; ``decode`` gives the bytes.
    """
    short_batches(spark)
    read = read_ranks(vocabulary_path)
    digest = xxhash.xxh3_128_hexdigest(b"\n".join(map(base64.b64encode, read)))
    tokens = spark.sparkContext.broadcast(read)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(digest, tokens.value)
        for texts in batches:
            yield pd.Series([vocabulary.encode(text or "") for text in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = tokens.value
        for packed in batches:
            yield pd.Series([b"".join(map(known.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                             for ids in packed], dtype=object)

    # Non-deterministic, so that the planner never runs one of them twice for a row.
    return encode.asNondeterministic(), decode.asNondeterministic()


def token_count(ids: str | Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


def unpack_ids(df: DataFrame, ids: str = "ids") -> DataFrame:
    """``df`` with packed ids turned into an array of integers."""
    digits = F.hex(F.col(ids))

    def value(i: Column) -> Column:
        low_first = [F.substring(digits, i * 8 + F.lit(2 * k + 1), F.lit(2)) for k in range(4)]
        return F.conv(F.concat(*reversed(low_first)), 16, 10).cast("int")

    whole = F.transform(F.sequence(F.lit(0), token_count(ids).cast("int") - 1), value)
    return df.withColumn(ids, F.when(F.octet_length(ids) > 0, whole).otherwise(F.array().cast("array<int>")))


def encoded_documents(docs: DataFrame, vocabulary_path: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, ids, decoded`` of every document: packed ids and the bytes they decode to.

    An absent text counts as empty and has no ids. Repeated rows are encoded
    each for itself; of the further columns only those in ``keep`` stay. ``vocabulary_path``
    defaults to the 50k byte-level rank file in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encode, decode = codec(docs.sparkSession, path)
    return (docs.select("doc_id", *keep, encode(whole_text()).alias("ids"))
            .select("doc_id", *keep, "ids", decode("ids").alias("decoded")))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    Two runs with equal digests have produced the same ids, and
    ``decoded_sha256`` equals the digest of the text itself.
    """
    coded = encoded_documents(corpus_table(spark, root, "documents"))
    return coded.select("doc_id", token_count("ids").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
