"""Credentials in documents, told apart by how widely each value is copied.

Patterns find candidates in every whole text. Each candidate's value is hashed
and the hashes are counted over the corpus by distinct repositories and
distinct owners. A value that several owners publish is a copied example; any
other may be live. Credentials written in a known form are always reported; long
mixed strings without such a form are reported only where they look like a key
and are owner-specific.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.spans import count_of, in_order, no_spans, pattern_spans, redacted, written
from hoopframe.llm.tables import corpus_table, stored, whole_text

NAMES = r"(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
ASSIGN = NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++"""
ASSIGNED = r"""^[^:=]*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Long unbroken strings of key-like characters, in no known form.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "opaque"]


def _value(span: Column) -> Column:
    """The secret itself: of an assignment, what is assigned."""
    return F.when(span["kind"] == "assign", F.regexp_replace(span["value"], ASSIGNED, "")).otherwise(span["value"])


def _live_looking(value: Column) -> Column:
    """Digits mixed with letters and many different characters, unlike words, paths and placeholders."""
    return (value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]")
            & ~value.rlike("(?i)example|sample|changeme|placeholder|xxxx|1234567|abcdef")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 10))


def base_spans(text: Column) -> Column:
    """Credentials in a known form: named assignments with a value of six
    characters or more, access keys, and long hexadecimal strings."""
    named = F.filter(pattern_spans(text, ASSIGN, "assign"), lambda s: F.length(_value(s)) >= 6)
    return in_order(F.concat(named, pattern_spans(text, ACCESS, "access", text.contains("AKIA")),
                             pattern_spans(text, HEX, "hex")), BASE_KINDS)


def opaque_spans(text: Column, base: Column) -> Column:
    """Key-like strings outside all ``base`` spans."""
    found = F.filter(pattern_spans(text, OPAQUE, "opaque"), lambda s: _live_looking(s["value"]))
    return F.filter(found, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def find_secrets(docs: DataFrame, repository: list[str] | None = None, owner: list[str] | None = None,
                 copied_owners: int = 3, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``base, spans, live`` for every row of ``docs``.

    ``base`` holds the credentials in a known form. ``spans`` adds opaque
    strings that only one owner has. ``live`` holds those of ``spans`` whose value
    fewer than ``copied_owners`` owners publish, however simple it is: a weak
    password is a password.
    ``repository`` and ``owner`` name the columns that tell repositories and
    owners apart; by default a source is an owner, and its documents in one
    language are a repository. Rows without an owner count as one more owner.
    An absent text is empty and has no spans; repeated rows are each reported.

    Only short candidate values are shuffled, never texts, and they are counted
    before they meet, so a value that fills a third of the corpus is no heavier
    than any other.
    """
    owner, repository = owner or ["source"], repository or ["source", "lang"]
    identity = lambda columns: F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    scanned = (docs.select(*keep, identity(owner).alias("owner"), identity(repository).alias("repository"),
                           whole_text().alias("text"))
               .withColumn("base", base_spans(F.col("text")))
               .withColumn("opaque", opaque_spans(F.col("text"), F.col("base")))
               .select(F.monotonically_increasing_id().alias("row"), *keep, "owner", "repository", "base", "opaque"))
    scanned = stored(docs.sparkSession, scanned, "secret-candidates")

    each = (scanned.where((F.size("base") > 0) | (F.size("opaque") > 0))
            .select("row", "owner", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
            .withColumn("value", F.sha2(_value(F.col("span")), 256)))
    spread = (each.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
              .groupBy("value").agg(F.count_distinct("owner").alias("owners"),
                                    F.count_distinct("repository").alias("repositories")))
    judged = each.join(spread, "value").groupBy("row").agg(
        F.collect_list(F.when((F.col("span.kind") == "opaque") & (F.col("owners") == 1), F.col("span"))).alias("added"),
        F.collect_list(F.when((F.col("owners") < copied_owners)
                              & ((F.col("span.kind") != "opaque") | (F.col("owners") == 1)),
                              F.col("span"))).alias("live"))
    whole = lambda name: F.coalesce(F.col(name), no_spans())
    return scanned.join(judged, "row", "left").select(
        *keep, "base", in_order(F.concat("base", whole("added")), KINDS).alias("spans"),
        in_order(whole("live"), KINDS).alias("live"))


def without_secrets(docs: DataFrame, copied_owners: int = 3) -> DataFrame:
    """``docs`` with credentials replaced by their kind and ``n_chars``, if there, brought up to date.

    Values that many owners publish are examples and stay. A row is told by its
    id, which may be absent or repeated, and its text.
    """
    keyed = docs.withColumn("_digest", F.sha2(whole_text(), 256))
    found = (find_secrets(keyed, copied_owners=copied_owners, keep=["doc_id", "_digest"]).where(F.size("live") > 0)
             .groupBy(F.col("doc_id").alias("_id"), F.col("_digest").alias("_of")).agg(F.max("live").alias("_live")))
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_of")), "left")
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_live")))
    changed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        changed = changed.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the credentials in every document, with the live-looking ones apart."""
    found = find_secrets(corpus_table(spark, root, "documents"))
    return found.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), written(F.col("live")).alias("live_spans"))
