"""Document rates that bring a corpus to target token shares per domain.

Domains overlap and most documents don't name theirs, so membership is soft: a
naive Bayes classifier, learned from documents with a known domain, gives each
document a probability for every domain. The rates (how often a document is
used on average) minimise the squared distance of the expected token totals from
their targets, by projected gradient steps. A step only needs the totals, one
number for each domain; a document's rate follows from its own probabilities and
the past steps, so no rates are stored or joined while the solution is sought.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopframe.llm.tables import corpus_table, stored, whole_text


def _words() -> Column:
    return F.split(F.lower(F.trim(whole_text())), r"\s+")


@dataclass
class DomainModel:
    """Telling words and, for each domain, what their presence adds to its log odds."""

    domains: list[str]
    words: list[str]
    start: list[float]
    weights: list[list[float]]

    def _columns(self) -> list[tuple[str, Column]]:
        """Columns that lead to the probabilities, each built on those before it."""
        present = F.array_intersect("_words", F.array(*map(F.lit, self.words)).cast("array<string>"))
        places = F.transform(present, lambda w: F.array_position(F.array(*map(F.lit, self.words)), w).cast("int"))

        def score(start: float, weights: list[float]) -> Column:
            added = F.array(*map(F.lit, weights))
            return F.aggregate("_places", F.lit(start), lambda total, at: total + F.element_at(added, at))

        scores = map(score, self.start, self.weights)
        best = F.array_max("_scores")
        raised = F.transform("_scores", lambda s: F.exp(s - best))
        return [("_words", _words()), ("_places", places), ("_scores", F.array(*scores)), ("_raised", raised),
                ("_whole", F.aggregate("_raised", F.lit(0.0), lambda a, b: a + b))]

    def classify(self, docs: DataFrame, out: str = "domains") -> DataFrame:
        """``docs`` with ``out``, the probability for each domain in the order of ``domains``."""
        if not self.words:
            return docs.withColumn(out, F.array(*[F.lit(1.0 / len(self.domains))] * len(self.domains)))
        steps = self._columns()
        for name, column in steps:
            docs = docs.withColumn(name, column)
        return docs.withColumn(out, F.transform("_raised", lambda x: x / F.col("_whole"))).drop(*[name for name, _ in steps])


def learn_domains(labelled: DataFrame, domain: str, sample_rows: int = 1000, words_each: int = 40) -> DomainModel:
    """Fit the classifier on about ``sample_rows`` rows of every ``domain``, all rows of a smaller one.

    Domains and their sizes are counted over all rows, so the rarest is known,
    too. For each domain the ``words_each`` words are kept that most more of its
    documents hold than of the others. Only these counts reach the driver.
    """
    known = labelled.where(F.col(domain).isNotNull()).withColumn("_domain", F.col(domain).cast("string"))
    whole = {r["_domain"]: r["count"] for r in known.groupBy("_domain").count().collect()}
    domains, everything = sorted(whole), sum(whole.values())
    if not domains:
        return DomainModel(["all"], [], [0.0], [[]])
    # Domains go by their place: names may differ in case only.
    place = F.array_position(F.array(*map(F.lit, domains)), F.col("_domain")).cast("int")
    part = F.element_at(F.array(*[F.lit(min(1.0, sample_rows / whole[d])) for d in domains]), place)
    drawn = F.pmod(F.xxhash64("doc_id", whole_text()), F.lit(1 << 30)) < part * float(1 << 30)
    rows = known.where(drawn).select(place.alias("domain"), F.array_distinct(_words()).alias("words"))
    rows = stored(labelled.sparkSession, rows, "domain-sample")
    counted = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    places = range(1, len(domains) + 1)
    sizes = [counted.get(k, 1) for k in places]
    total = sum(sizes)
    each = (rows.select("domain", F.explode("words").alias("word")).where("word != ''")
            .groupBy("word").pivot("domain", list(places)).count().fillna(0))
    held = sum((F.col(f"`{k}`") for k in places), F.lit(0))
    lead = lambda k: F.col(f"`{k}`") / sizes[k - 1] - (held - F.col(f"`{k}`")) / max(1, total - sizes[k - 1])
    ranked = each.select("word", F.array(*[F.col(f"`{k}`") for k in places]).alias("held"),
                         F.posexplode(F.array(*map(lead, places))).alias("domain", "lead"))
    top = Window.partitionBy("domain").orderBy(F.desc("lead"), "word")
    best = (ranked.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= words_each)
            .select("word", "held").distinct().orderBy("word").collect())
    shares = [[(r["held"][k] + 0.1) / (size + 0.2) for r in best] for k, size in enumerate(sizes)]
    return DomainModel(domains, [r["word"] for r in best],
                       [log(whole[d] / everything) + sum(log(1 - p) for p in shares[k]) for k, d in enumerate(domains)],
                       [[log(p / (1 - p)) for p in row] for row in shares])


@dataclass
class Mixture:
    """The past gradient steps, from which every document's rate follows."""

    least_rate: float
    steps: list[list[float]] = field(default_factory=list)
    totals: list[float] = field(default_factory=list)
    targets: list[float] = field(default_factory=list)

    def rate(self, domains: str = "domains") -> Column:
        if not self.steps:
            return F.lit(1.0)
        past = F.array(*[F.array(*map(F.lit, step)) for step in self.steps])

        def follow(rate: Column, step: Column) -> Column:
            change = F.aggregate(F.zip_with(domains, step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
            return F.greatest(F.lit(self.least_rate), rate - change)

        return F.aggregate(past, F.lit(1.0), follow)


def solve_rates(members: DataFrame, weights: list[float], total_tokens: float | None = None, least_rate: float = 0.0,
                tolerance: float = 1e-3, most_steps: int = 40) -> Mixture:
    """Rates for rows ``tokens, domains`` whose expected totals come closest to the targets.

    ``weights`` are the target shares, which together make up ``total_tokens``
    (by default as many as there are). With a ``least_rate`` of 1 the total is
    raised until no domain has to give anything up. Steps end when every total
    is within ``tolerance`` of its target, or when they bring no more. Should neither
    happen within ``most_steps``, a warning says how far off the totals are.
    """
    mixture, whole = Mixture(least_rate), sum(weights)
    start: list[float] = []
    sizes = range(len(weights))
    # How much the total of one domain moves with a step for another: they share documents.
    shared = [F.coalesce(F.sum(F.col("tokens") * F.col("domains")[i] * F.col("domains")[k]), F.lit(0.0)) for i in sizes for k in sizes]
    answer = np.array(members.agg(*shared).first(), float).reshape(len(weights), -1)
    # The targets may pull a document both ways; directions that hardly move anything are left out.
    inverse, part, least_gap = np.linalg.pinv(answer, rcond=1e-6, hermitian=True), 1.0, float("inf")
    for _ in range(most_steps + 1):
        used = F.col("tokens") * mixture.rate()
        sums = members.agg(*[F.coalesce(F.sum(used * F.col("domains")[k]), F.lit(0.0)) for k in range(len(weights))]).first()
        before, mixture.totals = mixture.totals, list(map(float, sums))
        if not start:
            start = mixture.totals
            total = total_tokens or sum(start)
            if least_rate >= 1:
                total = max([total, *(have * whole / w for have, w in zip(start, weights) if w > 0)])
            mixture.targets = [total * w / whole for w in weights]
        off = [(now - aim) for now, aim in zip(mixture.totals, mixture.targets)]
        # A step that overshoots, because rates end at the least one, is followed by shorter ones.
        gap = float(np.abs(off).sum())
        part, least_gap = (part / 2 if gap > least_gap else part), min(gap, least_gap)
        step = (part * inverse @ np.array(off)).tolist()
        close = all(abs(o) <= tolerance * max(aim, 1.0) for o, aim in zip(off, mixture.targets))
        still = before and all(abs(a - b) <= tolerance / 10 * max(b, 1.0) for a, b in zip(before, mixture.totals))
        if close or still:
            break
        if len(mixture.steps) >= most_steps:
            warnings.warn(f"token totals are still {gap / max(sum(mixture.targets), 1.0):.1%} off their targets", stacklevel=2)
            break
        mixture.steps.append(step)
    return mixture


def rated(docs: DataFrame, weights: Mapping[str, float] | None = None, domain: str = "lang", evenness: float = 0.3,
          least_rate: float = 1.0) -> DataFrame:
    """``docs`` with ``tokens``, ``domains`` (name to probability) and ``rate``.

    Without ``weights`` the targets lie between the present shares (evenness 0)
    and equal ones (evenness 1). Absent texts are empty and have no tokens; rows
    without a domain are classified like all others. Repeated rows each count.
    A weight for a domain without documents is an error.
    """
    model = learn_domains(docs, domain)
    absent = sorted(d for d, w in (weights or {}).items() if w > 0 and d not in model.domains)
    if absent:
        raise ValueError(f"no documents of these domains, which have a target weight: {', '.join(absent)}")
    sized = model.classify(docs.withColumn("tokens", F.when(F.trim(whole_text()) == "", 0).otherwise(F.size(_words()))))
    members = stored(docs.sparkSession, sized.select("tokens", "domains"), "domain-members")
    if weights is None:
        have = members.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("domains")[k]), F.lit(0.0)) for k in range(len(model.domains))]).first()
        aims = [max(x, 1.0) ** (1 - evenness) for x in have]
    else:
        aims = [float(weights.get(d, 0.0)) for d in model.domains]
    mixture = solve_rates(members, aims, least_rate=least_rate)
    return (sized.withColumn("rate", mixture.rate())
            .withColumn("domains", F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("domains"))))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as its rate says: the whole part always,
    one more time with the probability of the rest, drawn from the id's hash."""
    # An array of no elements drops its row, without a filter that would repeat the rate's computation.
    extra = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)) < F.col("rate") - F.floor("rate")
    times = F.floor("rate").cast("int") + extra.cast("int")
    # Columns of the documents that are named like a result keep their values.
    aside = {c: f"_own_{c}" for c in ("tokens", "domains", "rate") if c in docs.columns}
    own = [F.col(aside.get(c, c)).alias(c) for c in docs.columns]
    return rated(docs.withColumnsRenamed(aside)).select(*own, F.explode(F.array_repeat(F.lit(1), times)).alias("_time")).drop("_time")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Token count, language probabilities and rate of every document, for more even language shares."""
    return rated(corpus_table(spark, root, "documents")).select("doc_id", "tokens", "domains", "rate")
