"""Licence texts and notices recognised by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and in
whose copyright they name. The canonical form is free of all that, so a text is
a known licence exactly if the digests of both are equal: one hash join answers
it for a whole document, and another for every paragraph and line in it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.tables import corpus_table, stored, whole_text

#: Spellings that licence texts use interchangeably.
SPELLINGS = {"licence": "license", "licenced": "licensed", "organisation": "organization", "authorised": "authorized",
             "merchantibility": "merchantability", "sub license": "sublicense", "https": "http", "ver": "version", "v": "version"}

#: Headings under which the texts without one of their own are found.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
}

#: Notices that stand for a licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all notices and of the full texts in ``licence_texts``, also under their headings."""
    full = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    headed = [(name, f"{heading}\n\n{full[name]}") for name, headings in HEADINGS.items() for heading in [*headings, "All rights reserved."]]
    return [*full.items(), *headed, *NOTICES]


_GOES_ON = r"\b(?:permission\s+(?:is|to)|redistribution\s+and|everyone\s+is|(?:licensed|released)\s+under|this\s+(?:is\s+free|file|library|program|software|work))\b"
#: What names an owner: the sign or word with a year or a place for one. It ends before words
#: that licences go on with, if they follow in the same paragraph, or else with its line.
_OWNER = (r"(?:copyright\s*(?:\(c\)|©|\d{4}|[\[{<]y)|(?:\(c\)|©)\s*(?:copyright\s*)?\d{4})"
          rf"(?:[^\n]{{0,200}}?\ball rights reserved\b|(?:(?!\n\s*\n)[\s\S]){{0,200}}?(?={_GOES_ON})|[^\n]*)")


def canonical_lines(text: Column) -> Column:
    """Lower case words in one spelling, without punctuation and owners' notices; only line breaks are kept."""
    low = F.lower(text)
    named = F.when(low.contains("copyright") | low.contains("(c)") | low.contains("©"), F.regexp_replace(low, _OWNER, " ")).otherwise(low)
    return F.regexp_replace(named, r"[^\p{L}\p{N}\n]+", " ")


def one_spelling(words: Column) -> Column:
    spelled = words
    for other, usual in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{other}\b", usual)
    return F.when(words.rlike(r"\b(?:" + "|".join(SPELLINGS) + r")\b"), spelled).otherwise(words)


def one_line(words: Column) -> Column:
    return F.trim(F.regexp_replace(words, r"\s+", " "))


def licence_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest, licence`` of the known texts (by default ``known_texts``); a digest that several licences share gets the first by name."""
    texts = spark.createDataFrame(known or known_texts(), "licence string, text string")
    whole = one_line(one_spelling(canonical_lines(F.col("text"))))
    digests = texts.groupBy(F.sha2(whole, 256).alias("digest")).agg(F.min("licence").alias("licence"))
    # The texts came from here; what the scan needs of them is a short line each.
    return spark.createDataFrame(digests.collect(), digests.schema)


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, digest, licence, notices`` of every row of ``docs``.

    ``licence`` is the one whose text the whole document is, else null.
    ``notices`` names, in order, the licences that a whole paragraph or line of
    it is. An absent text counts as empty and is no licence. Repeated rows are
    each reported.
    """
    apart = F.when(F.col("lines").rlike(r"\n\s*\n"), F.transform(F.split("lines", r"\n\s*\n"), one_line)).otherwise(F.array())
    parts = F.array_distinct(F.concat(apart, F.transform(F.split("lines", "\n"), lambda line: F.trim(line))))
    scanned = (docs.select("doc_id", canonical_lines(whole_text()).alias("plain"))
               .select("doc_id", one_spelling(F.col("plain")).alias("lines"))
               .select("doc_id", F.sha2(one_line(F.col("lines")), 256).alias("digest"), F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.unhex(F.sha2(p, 256))).alias("parts")))
    scanned = stored(docs.sparkSession, scanned, "licence-digests")
    each = scanned.select("doc_id", F.col("digest").alias("whole"), F.explode("parts").alias("part"))
    notices = (each.select("doc_id", "whole", F.lower(F.hex("part")).alias("digest")).join(known, "digest")
               .groupBy("doc_id", F.col("whole").alias("digest")).agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    noted = notices.select(F.col("doc_id").alias("noted_id"), F.col("digest").alias("noted_digest"), "notices")
    same = F.col("doc_id").eqNullSafe(F.col("noted_id")) & (F.col("digest") == F.col("noted_digest"))
    return (scanned.select("doc_id", "digest").join(noted, same, "left").join(known, "digest", "left")
            .select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The known licence that each document is, and those whose notice it carries."""
    return scan_licences(corpus_table(spark, root, "documents"), licence_digests(spark))
