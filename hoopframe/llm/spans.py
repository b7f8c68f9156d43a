"""Places of pattern matches in a text, with built-in column functions only.

A span is a struct ``kind, start, end, value``: ``start`` and ``end`` count
characters (code points) and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def pattern_spans(text: Column, pattern: str, kind: str, hint: Column | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as spans of ``kind``.

    The text between the matches (``split``) and the matches themselves
    (``regexp_extract_all``) alternate, so their running length gives each
    match its place. ``hint`` is a cheap condition that every text with a match
    meets; other texts are not searched.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.transform(gaps, F.length), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    begin = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def place(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        step["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    # The last gap follows the last match and has no partner.
    found = F.aggregate(F.filter(steps, lambda s: s["match"].isNotNull()), begin, place,
                        lambda state: state["found"])
    searched = text.rlike(pattern) if hint is None else hint & text.rlike(pattern)
    return F.when(searched, found).otherwise(no_spans())


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, those of equal start in the order of ``kinds``."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in square brackets.

    Spans may overlap and must be ordered by start: where they overlap, the
    first names the gap and all of their characters go.
    """
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        parts = F.when(fresh, F.concat(state["parts"], F.array(kept, F.concat(F.lit("["), s["kind"], F.lit("]")))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        parts.otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate(spans, begin, cut, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
