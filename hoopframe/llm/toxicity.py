"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the subsequences of three characters that they share,
gaps allowed at a discount, so ``id.iot``, ``idi0t`` and an insult with a new
ending still resemble the known form. A sentence is the sum of its words. The
kernel is reduced to a few landmark words (Nyström): a sentence becomes a short
vector, and the machine is linear in it, so each distinct word has one number
and a sentence's margin is the sum of its words'. A text is as toxic as its
worst sentence.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.llm.linear import fit_logistic, fit_svm, sigmoid
from hoopframe.llm.tables import bounded_sample, corpus_table, short_batches, whole_text

SENTENCE_END = re.compile(r"[.!?;:]*\s*\n\s*|[.!?]+\s+")
_INSERTED = str.maketrans("", "", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_BETWEEN = re.compile(r"[!-/:-@\[-`{-~]+")
#: Characters of the longest run that is one word, and of the windows that longer ones are cut into.
LONGEST_WORD = 40
WINDOW = 12
WINDOW_STEP = 3
GAP_DISCOUNT = 0.6
#: Offsets of the second and third character of a subsequence, and its weight.
SHAPES = [(j, k, GAP_DISCOUNT ** (k - 2)) for k in range(2, 4) for j in range(1, k)]
SLOTS = 1 << 14
#: Standard deviations beyond which a word is taken for an insult at first.
CERTAIN = 4.5


def _windows(run: str) -> list[list[str]]:
    """Overlapping windows of a long run, each a sentence of its own."""
    cut = dict.fromkeys(run[i:i + WINDOW] for i in range(0, len(run) - WINDOW + WINDOW_STEP, WINDOW_STEP))
    return [[part] for part in cut]


def sentences(text: str) -> list[list[str]]:
    """The distinct words of each sentence, without punctuation; letters written apart are also joined to a word.

    Runs of over ``LONGEST_WORD`` characters are cut up. Their windows are sentences of
    their own, so that an insult counts wherever it stands and a long run adds up to nothing.
    """
    found = []
    for part in SENTENCE_END.split(text.lower()):
        words = part.translate(_INSERTED).split()
        if words and max(map(len, words)) > LONGEST_WORD:
            # What punctuation joins to a long run are words; elsewhere it is taken for a disguise.
            pieces = [p for run in part.split() for p in (
                [run] if len(run.translate(_INSERTED)) <= LONGEST_WORD else _BETWEEN.split(run))]
            plain = [p for p in (p.translate(_INSERTED) for p in pieces) if p]
            words = [p for p in plain if len(p) <= LONGEST_WORD]
            found += [window for p in plain if len(p) > LONGEST_WORD for window in _windows(p)]
        if len(words) > 2:
            run: list[str] = []
            for word in [*words, "  "]:
                if len(word) == 1:
                    run.append(word)
                elif run:
                    if len(run) > LONGEST_WORD:
                        found += _windows("".join(run))
                    elif len(run) > 2:
                        words.append("".join(run))
                    run = []
        if words:
            found.append(list(dict.fromkeys(words)))
    return found


def subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of every word's character subsequences, one row for each word."""
    width = min(LONGEST_WORD, max(map(len, words), default=0)) + 2
    codes = np.zeros((len(words), width + 4), np.int64)
    for i, word in enumerate(words):
        chars = ("^" + word[:width - 2] + "$").encode("utf-32-le")
        codes[i, :len(chars) // 4] = np.frombuffer(chars, "<u4")
    slots, weights = [], []
    for j, k, weight in SHAPES:
        a, b, c = codes[:, :width], codes[:, j:j + width], codes[:, k:k + width]
        slots.append((a * 40503 + b * 9973 + c * 613) % SLOTS)
        weights.append(np.where((b > 0) & (c > 0), weight, 0.0))
    return np.hstack(slots), np.hstack(weights)


def resemblance(words: Sequence[str], landmarks: np.ndarray, block: int = 1024) -> np.ndarray:
    """Kernel of words (rows) with landmarks, the columns of the matrix ``landmarks`` of slots."""
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    by_length = np.argsort([len(w) for w in words], kind="stable")
    for low in range(0, len(words), block):
        here = by_length[low:low + block]
        slots, weights = subsequences([words[i] for i in here])
        size = np.sqrt((weights ** 2).sum(1)) + 1e-9
        total = np.zeros((len(slots), landmarks.shape[1]), np.float32)
        for column in np.flatnonzero(weights.any(0)):
            total += landmarks[slots[:, column]] * weights[:, column, None].astype(np.float32)
        out[here] = np.minimum(1.0, total / size[:, None]) ** 2
    return out


def landmark_matrix(words: Sequence[str]) -> np.ndarray:
    slots, weights = subsequences(words)
    matrix = np.zeros((SLOTS, len(words)), np.float32)
    np.add.at(matrix, (slots, np.arange(len(words))[:, None]), weights)
    return matrix / (np.sqrt((matrix ** 2).sum(0)) + 1e-9)


def unlike(words: Sequence[str], most: int, alike: float = 0.6) -> list[str]:
    """The first ``most`` words that don't resemble an earlier one more than ``alike``."""
    chosen: list[int] = []
    kernel = resemblance(words, landmark_matrix(words)) if words else np.zeros((0, 0))
    for i in range(len(words)):
        if len(chosen) < most and (not chosen or kernel[i, chosen].max() <= alike):
            chosen.append(i)
    return [words[i] for i in chosen]


@dataclass
class ToxicityModel:
    """Landmarks, the weight of each and the calibration of a text's largest margin."""

    landmarks: np.ndarray
    weights: np.ndarray
    constant: float
    fit: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def learn_words(self, words: set[str], remember: int = 500_000) -> None:
        if len(self.known) > remember:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, (resemblance(new, self.landmarks) @ self.weights).tolist()))

    def margins(self, texts: Sequence[str]) -> np.ndarray:
        """Of each text, the largest margin of its sentences; of an empty one, that of no words."""
        parts = [sentences(t) for t in texts]
        self.learn_words({w for text in parts for words in text for w in words})
        value = self.known.__getitem__
        return np.array([max((sum(map(value, words)) for words in text), default=0.0) for text in parts]) + self.constant

    def score(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.margins(texts) * self.fit[0] + self.fit[1])


def train(texts: Sequence[str], toxic: np.ndarray, landmarks: int = 64, rounds: int = 3) -> ToxicityModel:
    """Fit the machine on labelled texts.

    A text's label says that some sentence of it is toxic, not which one. The
    first guess is the sentence with the word most typical of toxic texts; the
    machine then picks for itself, over ``rounds`` fits. Clean texts give the
    sentences that come closest to being mistaken.
    """
    parts = [sentences(t) for t in texts]
    toxic = np.asarray(toxic, dtype=float)
    held = [{w for words in text for w in words if len(w) > 2} for text in parts]
    among = [Counter(w for words, t in zip(held, toxic) if t == k for w in words) for k in (0, 1)]
    sizes = [max(1.0, float((toxic == k).sum())) for k in (0, 1)]
    share = sizes[1] / sum(sizes)
    # Standard deviations by which a word is in more toxic texts than chance would have it.
    typical = {w: (n - (n + among[0][w]) * share) / np.sqrt((n + among[0][w]) * share * (1 - share)) for w, n in among[1].items() if n > 2}
    ranked = sorted((w for w in typical if typical[w] > CERTAIN), key=lambda w: (-typical[w], w))[:8 * landmarks]
    common = [w for w, _ in sorted(among[0].items(), key=lambda item: (-item[1], item[0]))[:landmarks // 4]]
    insults = unlike(ranked, landmarks)
    chosen = (insults + common) or ["the"]
    matrix = landmark_matrix(chosen)
    own = resemblance(chosen, matrix)
    values, vectors = np.linalg.eigh((own + own.T) / 2 + 1e-3 * np.eye(len(own)))
    white = vectors / np.sqrt(np.maximum(values, 1e-3))
    vocabulary = sorted({w for text in parts for words in text for w in words})
    place = {w: i for i, w in enumerate(vocabulary)}
    features = resemblance(vocabulary, matrix) @ white
    # An insult alone is a toxic sentence, also with a character put in.
    bent = [w[:k] + "x" + w[k:] for w in insults for k in range(2, len(w) - 1)]
    bent = resemblance([*insults, *bent], matrix) @ white
    margin_of = np.array([max(0.0, typical.get(w, 0.0) - CERTAIN) for w in vocabulary])
    rows = [[[place[w] for w in words] for words in text] for text in parts]
    picked: dict[tuple[int, int], float] = {}
    weights, constant = np.zeros(features.shape[1]), -1.0
    for _ in range(rounds):
        for i, text in enumerate(rows):
            sums = [float(margin_of[words].sum()) for words in text]
            if sums and (toxic[i] == 0 or max(sums) > 0):
                picked[i, int(np.argmax(sums))] = toxic[i]
        if not picked:
            break
        x = np.array([features[rows[i][k]].sum(0) for i, k in picked])
        # A sentence without any words is clean.
        silent = np.zeros((10, features.shape[1]))
        fitted = fit_svm(np.vstack([x, bent, silent]), np.array([*picked.values(), *[1.0] * len(bent), *[0.0] * len(silent)]))
        weights, constant = fitted[:-1], float(fitted[-1])
        margin_of = features @ weights
    model = ToxicityModel(matrix, white @ weights, constant, np.array([1.0, 0.0]))
    if len(texts):
        model.fit = fit_logistic(model.margins(texts)[:, None], toxic, ridge=0.01)
    model.known.clear()
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 1500) -> ToxicityModel:
    """Fit on at most ``sample_rows`` toxic and as many clean labelled documents, chosen by the hash of their ids.

    Absent texts count as empty, absent labels not at all; a document labelled more than
    once is toxic if any label says so, and of a repeated one each row is learned.
    """
    seen = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = bounded_sample(seen.where("toxic = 1"), "doc_id", sample_rows).unionByName(
        bounded_sample(seen.where("toxic = 0"), "doc_id", sample_rows))
    # Twice sample_rows ids at most: small enough to send to every task.
    rows = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(ids), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"], kind="stable")
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


#: The model this Python worker used last, by its digest, with the words it has met.
_held: dict[str, ToxicityModel] = {}


def toxicity(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic; an absent one counts as empty."""
    short_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    key = xxhash.xxh3_128_hexdigest(pickle.dumps(model))

    @F.pandas_udf(T.DoubleType())
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _held:
            _held.clear()
            _held[key] = shared.value
        for texts in batches:
            known = [t or "" for t in texts]
            found = [_held[key].score(known[low:low + 256]) for low in range(0, len(known), 256)]
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return scores.asNondeterministic()(whole_text(text))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic.

    A fifth of the documents, by the checksum of their id, is held out: their
    labels are never learned, so ``held_out`` rows show how good the scores are.
    """
    docs = corpus_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, corpus_table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, model).alias("score"))
            .select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
