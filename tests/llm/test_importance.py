"""Importance weights, scores and ranks against a plain version in one loop."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from hoopframe.llm import importance

WORDS = ["Kaban", "lodel", "mifir", "tugom", "rehut", "sojas", "é́t", "7up", "x"]


def text(seed, n, words=WORDS):
    draw = random.Random(seed)
    return "".join(draw.choice(words) + draw.choice([" ", ", ", "_", "\n"]) for _ in range(n))


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(importance.WORD, lower)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target, percent=25):
    found = [(i, *features(t)) for i, t in docs]
    s = Counter(b for *_, buckets in found for b in buckets)
    t = Counter(b for text in target for b in features(text)[1])
    total = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, words, buckets in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1]))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(long[:percent * len(long) // 100]):
        row[5] = rank + 1
    return sorted(rows, key=str)


def test_weights_scores_and_ranks_equal_a_plain_version(spark, documents):
    docs = [*((i, text(i, 5 + i % 60)) for i in range(300)), *((i, text(0, 40)) for i in range(300, 400)),
            (1000, None), (1001, ""), (1002, "--- ..."), (1003, "a" * 50_000), (1004, text(4, 20_000)), (5, text(5, 10)), (None, text(9, 30))]
    target = [text(i, 50, WORDS[:3]) for i in range(20)] + [None, ""]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = [list(r) for r in importance.resampled(documents(docs), wanted).collect()]
    assert sorted(found, key=str) == plain(docs, target)


def test_documents_like_the_target_are_drawn_more_often(spark, documents):
    docs = [(i, text(i, 60, WORDS[:4] if i % 4 == 0 else WORDS[4:])) for i in range(1000)]
    target = spark.createDataFrame([(text(-i - 1, 60, WORDS[:4]),) for i in range(50)], "text string")
    ranked = importance.resampled(documents(docs), target).where("rank is not null").collect()
    assert len(ranked) == 250 and sum(r.doc_id % 4 == 0 for r in ranked) > 200


def test_tables_without_rows(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert importance.resampled(documents([]), none).count() == 0
    assert importance.resampled(documents([(1, text(1, 30))]), none).first()["rank"] is None
