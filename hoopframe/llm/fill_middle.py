"""Texts rearranged for learning to fill in a missing middle part.

A text is cut at two of its unit boundaries into prefix, middle and suffix, and
the parts are put in an order in which the middle comes last. Where units of
varying length begin is kept as a compressed set of byte positions, cut into
blocks of 65,536: a block holds its positions as a list if they are few, as runs if
they follow one another, or else as one bit each. Blocks know how many positions lie before
them, so the k-th boundary takes a search over blocks and a selection inside one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.tables import corpus_table, short_batches, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

BLOCK = 1 << 16


class Listed:
    """Positions one by one: two bytes each."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype("u2")

    def select(self, k: int) -> int:
        return int(self.positions[k])


class Runs:
    """Runs of consecutive positions: where each begins, and how many positions precede it."""

    def __init__(self, positions: np.ndarray, firsts: np.ndarray):
        self.starts, self.before = positions[firsts].astype("u2"), firsts

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Bits:
    """One bit for every place of the block, with the number of bits set before each 64."""

    def __init__(self, positions: np.ndarray):
        places = np.zeros(BLOCK, "u1")
        places[positions] = 1
        self.words = np.packbits(places, bitorder="little").reshape(-1, 8)
        self.before = np.cumsum(places.reshape(-1, 64).sum(1, dtype="i8")) - places.reshape(-1, 64).sum(1, dtype="i8")

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.words[word], bitorder="little"))
        return 64 * word + int(inside[k - int(self.before[word])])


def _block(positions: np.ndarray) -> Listed | Runs | Bits:
    """The smallest way to hold the positions of one block."""
    firsts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    sizes = {"runs": 4 * len(firsts), "list": 2 * len(positions), "bits": BLOCK // 8}
    smallest = min(sizes, key=sizes.get)
    if smallest == "runs":
        return Runs(positions, firsts)
    return Listed(positions) if smallest == "list" else Bits(positions)


class BoundarySet:
    """An ordered set of positions that finds its k-th member."""

    def __init__(self, positions: np.ndarray):
        keys, firsts = np.unique(positions >> 16, return_index=True)
        self.size, self.keys, self.before = len(positions), keys, firsts
        self.blocks = [_block(part & (BLOCK - 1)) for part in np.split(positions, firsts[1:])] if len(keys) else []

    def select(self, k: int) -> int:
        """The ``k``-th smallest position, from 0."""
        if not 0 <= k < self.size:
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return (int(self.keys[at]) << 16) + self.blocks[at].select(k - int(self.before[at]))


def boundaries(raw: bytes, unit: str = "character") -> BoundarySet:
    """Where the units of a UTF-8 text begin, and its end.

    Units are its characters (code points), or its lines, each with its line break.
    """
    data = np.frombuffer(raw, "u1")
    if unit == "character":
        starts = np.flatnonzero((data & 0xC0) != 0x80)
    else:
        starts = np.flatnonzero(data == ord("\n")) + 1
        starts = np.concatenate([[0], starts[starts < len(data)]]) if len(data) else starts
    return BoundarySet(np.append(starts, len(data)).astype("i8"))


def _cuts(unit: str):
    """A column function: text and two numbers to the two boundaries that they choose."""
    @F.pandas_udf("units long, first_unit long, second_unit long, first_byte long, second_byte long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, other in batches:
            rows = []
            for text, a, b in zip(texts, one.tolist(), other.tolist()):
                known = boundaries(text.encode("utf-8"), unit)
                first, second = sorted((a % known.size, b % known.size))
                rows.append((known.size - 1, first, second, known.select(first), known.select(second)))
            yield pd.DataFrame(rows, columns=["units", "first_unit", "second_unit", "first_byte", "second_byte"])

    return cuts.asNondeterministic()


def fill_in_middle(docs: DataFrame, keep: tuple[str, ...] = (), percent: int = 90, suffix_first: int = 20,
                   seed: int = 1, unit: str = "character") -> DataFrame:
    """``doc_id, form, output, units, prefix_units, middle_units`` of every document.

    ``percent`` % of the texts are rearranged, ``suffix_first`` % of these with the
    suffix in front (form ``spm``), the others with the prefix (``psm``). The rest stay
    as they are (``plain``, no part sizes), as do empty texts, absent ones, which count
    as empty, and texts that hold one of the marks between parts. All choices follow
    from a digest of ``seed`` and the id: rows that share an id, or have none, share
    them, and every run gives the same output. Of the further columns only those in
    ``keep`` stay.
    """
    if unit not in ("character", "line"):
        raise ValueError(f"unknown unit {unit!r}")
    short_batches(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def drawn(i: int) -> Column:
        return F.conv(F.substring(F.col("_digest"), 8 * i + 1, 8), 16, 10).cast("long")

    text, raw, cut = F.col("_text"), F.encode(F.col("_text"), "UTF-8"), F.col("_cut")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (drawn(2) % 100 >= percent)
    form = F.when(plain, "plain").when(drawn(3) % 100 < suffix_first, "spm").otherwise("psm")

    def part(start: Column, end: Column) -> Column:
        return F.substring(raw, (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    prefix = part(F.lit(0), cut.first_byte)
    middle = part(cut.first_byte, cut.second_byte)
    suffix = part(cut.second_byte, F.octet_length(text))
    output = (F.when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("_form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    moved = F.col("_form") != "plain"
    return (docs.select("doc_id", *keep, whole_text().alias("_text"), digest.alias("_digest"))
            .withColumn("_form", form).withColumn("_cut", _cuts(unit)("_text", drawn(0), drawn(1)))
            .select("doc_id", *keep, F.col("_form").alias("form"), output.alias("output"), cut.units.alias("units"),
                    F.when(moved, cut.first_unit).alias("prefix_units"),
                    F.when(moved, cut.second_unit - cut.first_unit).alias("middle_units")))


def restored(form: str, output: str) -> Column:
    """The text that ``fill_in_middle`` was given, from its form and output alone."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Form, part sizes and digest of every rearranged document, and the digest of what
    it is turned back into, which equals that of the text."""
    moved = fill_in_middle(corpus_table(spark, root, "documents"))
    return moved.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("form", "output"), 256).alias("restored_sha256"))
