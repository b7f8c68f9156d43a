"""Personal data in documents: generous candidates, judged by boosted trees.

Addresses, numbers and cards in a strict form are always reported. Beyond them,
generators propose everything that might be contact data: addresses written
with "at", and long runs of digits with any separators. Boosted trees judge each
proposal by its format and by the words before it. They learn from the corpus
itself: strict matches, rewritten into the looser forms that are sought, in the words
they stand in, against long numbers that no word before them calls contact data. The
threshold is calibrated on proposals that were not learned from: down to it, nine
of ten selections are right at every level of the trees' confidence.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.spans import count_of, in_order, no_spans, pattern_spans, written
from hoopframe.llm.tables import corpus_table, stored, whole_text

# A match starts where its run starts, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Proposals: an address with its sign spelled out, and any long number.
SPELLED = (r"(?i)(?<![\w.+-])[\w.+-]++\x20?(?:@|\(at\)|\[at\]|\{at\})\x20?[\w-]++"
           r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\]|\{dot\})\x20?)[\w-]++)++")
NUMBER = r"(?<![\w+(])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){7,}+"

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "contact", "number"]
CONTEXT = 24
#: Words that announce contact data.
ANNOUNCED = "phone|tel|call|fax|mobile|mail|contact|card|visa|account|ip|address|reach|write|text"
FEATURES = ["spelled", "digits", "length", "dots", "dashes", "spaces", "slashes", "plus", "bracket", "groups", "zeros", "at",
            "named", "labelled", "first"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the checksum of the others."""
    def part(digit: Column, place: Column) -> Column:
        value = digit.cast("int")
        twice = value * 2
        return F.when(place % 2 == 0, value).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    chars = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(chars, part), F.lit(0), lambda a, b: a + b) % 10 == 0


def base_spans(text: Column) -> Column:
    """Data in a strict form: addresses, IP addresses with parts up to 255,
    card numbers with a right checksum and international phone numbers."""
    short = lambda part: F.ltrim(part, F.lit("0"))
    small = lambda s: F.forall(F.split(s["value"], r"\."), lambda p: (F.length(short(p)) <= 3)
                               & (F.coalesce(short(p).try_cast("int"), F.lit(0)) <= 255))
    return in_order(F.concat(
        pattern_spans(text, EMAIL, "email", text.contains("@")),
        F.filter(pattern_spans(text, IP, "ip"), small),
        F.filter(pattern_spans(text, CARD, "card"), lambda s: (F.length(_digits(s["value"])) <= 19) & _luhn(_digits(s["value"]))),
        F.filter(pattern_spans(text, PHONE, "phone", text.contains("+")), lambda s: F.length(_digits(s["value"])).between(10, 15)),
    ), BASE_KINDS)


def _with_features(candidates: DataFrame) -> DataFrame:
    value, before = F.col("span.value"), F.lower("before")
    count = lambda chars: (F.length(value) - F.length(F.translate(value, chars, ""))).cast("double")
    return candidates.withColumns({
        "spelled": (F.col("span.kind") == "contact").cast("double"),
        "digits": count("0123456789"), "length": F.length(value).cast("double"), "dots": count("."), "dashes": count("-"),
        "spaces": count(" "), "slashes": count("/"), "plus": value.startswith("+").cast("double"), "bracket": count("("),
        "groups": F.size(F.split(value, "[^0-9]+")).cast("double"), "zeros": count("0"), "at": count("@"),
        "named": before.rlike(ANNOUNCED).cast("double"),
        "labelled": before.rlike(r"[:=#]\s*$").cast("double"), "first": F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1)).cast("double"),
    })


def _examples(candidates: DataFrame) -> DataFrame:
    """Proposals to learn from: those with a strict match, rewritten (``wanted`` 1), and numbers that
    nothing announces (0). What might be contact data in a loose form is left out."""
    value, announced = F.col("span.value"), F.lower("before").rlike(ANNOUNCED)
    spelled = F.regexp_replace(F.regexp_replace(value, r"\x20?@\x20?", " (at) "), r"\.", " (dot) ")
    loose = F.when(F.col("span.kind") == "contact", spelled).otherwise(F.ltrim(value, F.lit("+")))
    examples = candidates.where((F.col("strict") == 1) | ((F.col("span.kind") == "number") & ~announced))
    return (examples.withColumn("wanted", F.col("strict"))
            .withColumn("span", F.when(F.col("strict") == 1, F.col("span").withField("value", loose)).otherwise(F.col("span"))))


def _select(candidates: DataFrame, precision: float) -> DataFrame | None:
    """Candidates that the trees select; nothing if there are too few of either kind to learn from."""
    examples = stored(candidates.sparkSession, _with_features(_examples(candidates)), "pii-examples")
    apart = F.pmod(F.xxhash64("span.value"), F.lit(4)) == 0
    sizes = examples.groupBy("wanted").agg(F.count_if(apart).alias("apart"), F.count_if(~apart).alias("learned")).collect()
    if len(sizes) < 2 or min(min(r["apart"], r["learned"]) for r in sizes) < 10:
        return None
    pack = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(labelCol="wanted", maxIter=10, maxDepth=3, seed=5).fit(pack.transform(examples.where(~apart)))
    chance = lambda rows: model.transform(pack.transform(rows)).withColumn("chance", F.round(vector_to_array("probability")[1], 3))
    steps = chance(examples.where(apart)).groupBy("chance").agg(F.sum("wanted").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("chance")).collect()
    threshold = None
    for step in steps:
        if step["right"] < precision * step["all"]:
            break
        threshold = step["chance"]
    return None if threshold is None else chance(_with_features(candidates.where("strict = 0"))).where(F.col("chance") >= threshold)


def find_personal(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs``.

    ``base`` holds data in a strict form; ``spans`` adds the proposals that the
    trees select, learned from all examples in ``docs``. Added spans may
    overlap others, but not a strict one. An absent text is empty and has no
    spans; repeated rows are each reported. Only proposals are shuffled, never texts.
    """
    text = F.col("text")
    scanned = (docs.select("doc_id", whole_text().alias("text")).withColumn("base", base_spans(text))
               .withColumn("proposed", F.concat(pattern_spans(text, SPELLED, "contact", text.rlike(r"(?i)@|[(\[{]at[)\]}]")),
                                                F.filter(pattern_spans(text, NUMBER, "number"), lambda s: ~F.substring(text, s["end"] + 1, F.lit(1)).rlike(r"\w"))))
               .select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", F.transform("proposed", lambda s: F.struct(
                   s.alias("span"), F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
               )).alias("proposed")))
    scanned = stored(docs.sparkSession, scanned, "pii-candidates")
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (F.col("span.start") < b["end"]))
    each = scanned.select("row", "base", F.inline("proposed")).select("row", "span", "before", overlaps.cast("double").alias("strict"))
    selected = _select(each, precision)
    if selected is None:
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    added = selected.groupBy("row").agg(F.collect_list("span").alias("added"))
    return scanned.join(added, "row", "left").select(
        "doc_id", "base", in_order(F.concat("base", F.coalesce("added", no_spans())), KINDS).alias("spans"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal(corpus_table(spark, root, "documents"))
    return found.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
