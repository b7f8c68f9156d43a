"""Exact token counts of every prefix of a text.

A subword vocabulary merges characters into pieces in a fixed order, so the last
piece of a prefix is decided by what comes just before it: a piece may end the
prefix if merging it together with the last piece of the shorter prefix leaves
both as they are. Going through a text once from the left therefore gives the
number of tokens of each of its prefixes: one more than that of the prefix before
the last piece. What is stored answers later questions about truncation and
budgets by a lookup, without encoding again.

Counts can fall from one prefix to the next (``wor`` may be two tokens and ``word``
one), so "the longest prefix within a budget" looks at all prefixes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.tables import corpus_table, short_batches, whole_text

VOCABULARY_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

_SPACE = "▁"


def read_pieces(path: str) -> dict[str, float]:
    """Score by piece of a vocabulary with byte fallback and unaltered text.

    Only pieces that merging can produce are returned: no control, unknown or byte
    pieces. Other kinds of vocabularies (normalised text, no bytes for unknown
    characters) are an error, since their counts would be wrong.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    if sum(map(model.is_byte, ids)) != 256 or model.normalize(" ﬁ  x ") != f"{_SPACE * 2}ﬁ{_SPACE * 2}x{_SPACE}":
        raise ValueError(f"{path}: only vocabularies with byte fallback and unaltered text are supported")
    return {model.id_to_piece(i): model.get_score(i) for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PrefixCounter:
    """Token counts of prefixes, by a vocabulary of scored pieces.

    Words are counted once and remembered, up to ``remember`` of them; beyond it
    the memory starts afresh, which changes the speed and never a count.
    """

    def __init__(self, pieces: dict[str, float], remember: int = 400_000):
        self.pieces, self.remember = pieces, remember
        finder = ahocorasick.Automaton()
        for piece in pieces:
            finder.add_word(piece, (piece, len(piece)))
        finder.make_automaton()
        self.found_in = finder.iter if pieces else lambda word: ()
        self.words: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        # No piece goes on past white space, so words don't influence one another.
        separate = not any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces)
        self.split = re.compile(f"{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+|\n+" if separate else "(?s).+").findall

    def merged(self, text: str) -> list[str]:
        """A short text's pieces: the best-scored pair merges first, the leftmost of equals."""
        parts, score = list(text), self.pieces.get
        while True:
            found = [(s, -i) for i in range(len(parts) - 1) if (s := score(parts[i] + parts[i + 1])) is not None]
            if not found:
                return parts
            i = -max(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or begin a word if that is empty."""
        if len(self.apart) >= 2 * self.remember:
            self.apart.clear()
        found = self.apart[before, piece] = self.merged(before + piece) == [p for p in (before, piece) if p]
        return found

    def steps(self, word: str) -> bytes:
        """By how much each character of ``word`` changes the count, as packed 32-bit integers."""
        last, total, apart = [""], [0], self.apart

        def add_unknown() -> None:
            """The next character is in no piece: it is given byte by byte."""
            letter = word[len(last) - 1]
            total.append(total[-1] + len(letter.encode("utf-8")))
            last.append(letter)

        # All pieces that end at a character come one after another.
        for end, (piece, size) in self.found_in(word):
            if len(last) > end + 1:
                continue
            while len(last) <= end:
                add_unknown()
            start = end + 1 - size
            fits = apart.get((last[start], piece))
            if fits or fits is None and self.stay_apart(last[start], piece):
                last.append(piece)
                total.append(total[start] + 1)
        while len(last) <= len(word):
            add_unknown()
        return array("i", map(sub, total[1:], total)).tobytes()

    def counts(self, text: str) -> np.ndarray:
        """``n + 1`` counts for a text of ``n`` characters: those of its first 0, 1, ... n."""
        if not text:
            return np.zeros(1, "i4")
        known, steps = self.words, []
        for word in self.split(_SPACE + text.replace(" ", _SPACE)):
            found = known.get(word)
            if found is None:
                if len(known) >= self.remember:
                    known.clear()
                found = self.steps(word)
                if len(word) <= 64:
                    known[word] = found
            steps.append(found)
        counts = np.frombuffer(b"".join(steps), "i4").cumsum(dtype="i4")
        counts[0] = 0  # the space put before every text belongs to its first character
        return counts


#: The counter this Python worker used last, by the hash of its vocabulary.
_held: dict[int, PrefixCounter] = {}


def prefix_tokens(spark: SparkSession, vocabulary_path: str):
    """A column function: text to the token counts of all its prefixes (``array<int>``).

    The vocabulary is read once, by the driver, and broadcast (under a megabyte). An
    absent text counts as empty: its only prefix, the empty one, has no tokens.
    """
    short_batches(spark, 200)
    read = read_pieces(vocabulary_path)
    key = hash(tuple(read.items()))
    pieces = spark.sparkContext.broadcast(read)

    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _held:
            _held.clear()
            _held[key] = PrefixCounter(pieces.value)
        counter = _held[key]
        for texts in batches:
            found = [counter.counts(text or "") for text in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype="i4")
            yield pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, "i4"))

    return count.asNondeterministic()


def tokens_of_first(prefixes: str, characters: Column | int) -> Column:
    """Tokens of a text's first ``characters`` characters; of the whole text if it is shorter."""
    counts = F.col(prefixes)
    return F.get(counts, F.least(F.lit(characters), F.array_size(counts) - 1).cast("int"))


def longest_within(prefixes: str, budget: Column | int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = F.transform(F.col(prefixes), lambda tokens, i: F.when(tokens <= F.lit(budget), i))
    return F.array_max(fits).cast("long")


def with_prefix_tokens(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text",
                       out: str = "prefix_tokens") -> DataFrame:
    """``docs`` with the column ``out``: token counts of all prefixes of ``text``.

    Element ``k`` (from 0) is the count of the first ``k`` characters, the last one
    that of the whole text. Repeated rows are counted each for itself; an existing
    column called ``out`` is replaced. ``vocabulary_path`` defaults to the 32k piece
    model in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return docs.withColumn(out, prefix_tokens(docs.sparkSession, path)(whole_text(text)))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    counted = with_prefix_tokens(docs).select(
        "doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        F.element_at("prefix_tokens", -1).cast("long").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
