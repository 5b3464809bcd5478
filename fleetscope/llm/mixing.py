"""Document rates that bring a corpus to given shares of tokens per domain.

A document belongs to every domain in part. A table of word weights, learned
from labelled documents, gives those parts; least squares then finds how often to
take each document so that the expected tokens of every domain meet their target.
Everything runs as DataFrame operations, and the driver holds one number per pair
of domains.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, stored

#: Shares of tokens wanted for each language edition.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
#: Labelled documents of each domain that the word weights are learned from, about; rarer domains give all they have.
FIT_DOCUMENTS = 20_000
#: Hashed words with a weight of their own. With at most MAX_DOMAINS the table has a fixed bound of 32 MB.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64
#: Words of one text are not independent: a longer text counts as this many words of evidence.
EVIDENCE_WORDS = 20
#: Steps end when the shares of all domains are within TOLERANCE of the solution; it is an error if STEPS do not suffice.
STEPS = 60
TOLERANCE = 1e-8
#: Weight of staying near one copy of each document, against missing a target.
CLOSENESS = 1e-4

_SPACE = r"[\x20\x09-\x0D]+"


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    """One row per word with its bucket; a document without words has one row with null."""
    word = F.explode_outer(F.split(F.lower("text"), _SPACE)).alias("word")
    bucket = F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)))
    return docs.select(*columns, word).select(*columns, bucket.alias("bucket"))


def _weights(labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Log-probability of every word bucket in each domain, and of a word not seen."""
    counts = _words(labelled, "domain").where("bucket IS NOT NULL").groupBy("bucket")
    counts = stored(counts.agg(*(F.count_if(F.col("domain") == d).alias(f"w{i}") for i, d in enumerate(domains))), "word-counts")
    totals = counts.agg(*(F.coalesce(F.sum(f"w{i}"), F.lit(0)) for i in range(len(domains)))).first()
    floors = [-log(total + WORD_BUCKETS) for total in totals]
    weights = (F.log(F.col(f"w{i}") + 1.0) + F.lit(floor) for i, floor in enumerate(floors))
    return counts.select("bucket", *(w.alias(f"w{i}") for i, w in enumerate(weights))), floors


def domain_parts(docs: DataFrame, labelled: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Tokens of every document and the part ``p0``, ``p1``, ... of each domain in it.

    ``sizes`` has the documents of each domain in the whole corpus, of which
    ``labelled`` may hold a different part for each.
    """
    domains = sorted(sizes)
    weights, floors = _weights(labelled, domains)
    scored = _words(docs, "doc_id").join(F.broadcast(weights), "bucket", "left").groupBy("doc_id")
    sums = (F.sum(F.coalesce(F.col(f"w{i}"), F.lit(floor))).alias(f"s{i}") for i, floor in enumerate(floors))
    scored = scored.agg(F.count("bucket").alias("n_tokens"), *sums)
    mean = F.least("n_tokens", F.lit(EVIDENCE_WORDS)) / F.greatest("n_tokens", F.lit(1))
    evidence = [F.col(f"s{i}") * mean + F.lit(log(sizes[d])) for i, d in enumerate(domains)]
    scored = scored.select("doc_id", "n_tokens", F.array(*evidence).alias("e"))
    scored = scored.withColumn("e", F.transform("e", lambda x: F.exp(x - F.array_max("e"))))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    return scored.select("doc_id", "n_tokens", *(F.round(F.col("e")[i] / total, 3).alias(f"p{i}") for i in range(len(domains))))


def _rate(misses: list[float]) -> Column:
    """A document's rate, if the totals of the domains miss their targets by ``misses``."""
    pull = sum((F.col(f"p{i}") * miss for i, miss in enumerate(misses)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 - pull / CLOSENESS)


def _fitted_rates(alike: DataFrame, wanted: list[float], steps: int) -> Column:
    """Least squares over documents, solved for the one miss of each domain that tells all rates.

    The right misses are those that the rates they tell leave. They are the
    minimum of a convex function with as many arguments as there are domains,
    found by Newton's method. Its steps allow for the size of each domain, so rare
    ones need no more of them.
    """
    n = len(wanted)
    parts, target = F.array(*(F.col(f"p{i}") for i in range(n))), np.array(wanted)
    tokens = alike.agg(F.sum("tokens")).first()[0]
    if not tokens:
        return F.lit(1.0)

    def measured(misses: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The function, its slope and its curvature."""
        rated = alike.select(F.col("tokens") / tokens, _rate(misses.tolist()), parts, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        rated = rated.toDF("share", "rate", "parts", "i").withColumn("own", F.col("share") * F.col("parts")[F.col("i")])
        taken = (F.sum(F.when(F.col("rate") > 0, F.col("own") * F.col("parts")[j]).otherwise(0.0)) for j in range(n))
        sums = rated.groupBy("i").agg(F.sum(F.col("own") * F.col("rate")), F.sum(F.col("share") * F.col("rate") ** 2), *taken)
        _, totals, squares, *curves = np.array(sorted(map(tuple, sums.collect())), dtype=float).T
        value = misses @ misses / 2 + misses @ target + CLOSENESS * squares[0] / 2
        return value, misses + target - totals, np.eye(n) + np.array(curves) / CLOSENESS

    misses = np.zeros(n)
    value, slope, curvature = measured(misses)
    move, length = -np.linalg.solve(curvature, slope), 1.0
    for _ in range(steps):
        if np.abs(slope).max() < TOLERANCE:
            return _rate(misses.tolist())
        ahead = misses + length * move
        found = measured(ahead)
        if found[0] > value + 1e-4 * length * (slope @ move) + 1e-13:
            length /= 2
            continue
        misses, (value, slope, curvature) = ahead, found
        move, length = -np.linalg.solve(curvature, slope), 1.0
    if np.abs(slope).max() < TOLERANCE:
        return _rate(misses.tolist())
    raise RuntimeError(f"no rates found in {steps} steps; the totals of domains are still off by up to {np.abs(slope).max():.2g}")


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float], fit_documents: int = FIT_DOCUMENTS, steps: int = STEPS
) -> DataFrame:
    """How often to take each document so that domains reach their shares of all tokens.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has ``doc_id``, ``text``
    and ``domain``. ``weights`` names the wanted share of each domain, scaled to a
    sum of 1 over those that have labelled documents. Word weights are learned from
    about ``fit_documents`` of each domain. Returns ``doc_id``,
    ``n_tokens`` (words), ``parts`` (domain to part, to three decimals) and
    ``rate`` (0 or more; the corpus keeps its size). Rows with the same
    ``doc_id`` count as one document. Texts that are null or blank have no tokens
    and the average parts. Without any labelled domain every rate is 1. Staying
    near one copy of each document counts a little too, so very rare domains end
    somewhat below their share. Raises ``RuntimeError`` if ``steps`` do not lead
    to the solution.
    """
    labelled = labelled.where(F.col("domain").isin(list(weights)))
    known = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    domains = sorted(known)
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"{len(domains)} domains; the table of word weights is kept for {MAX_DOMAINS} at most")
    if not domains:
        plain = _words(docs, "doc_id").groupBy("doc_id").agg(F.count("bucket").alias("n_tokens"))
        return plain.withColumn("parts", F.lit(None).cast("map<string,double>")).withColumn("rate", F.lit(1.0))
    below = F.create_map(*(F.lit(x) for d in domains for x in (d, ceil(min(1.0, fit_documents / known[d]) * 1_000_000))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < below[F.col("domain")])
    parts = stored(domain_parts(docs, sample, known), "domain-parts")

    columns = [f"p{i}" for i in range(len(domains))]
    alike = stored(parts.groupBy(*columns).agg(F.sum("n_tokens").alias("tokens")), "alike-documents")
    wanted = [weights[d] / sum(weights[x] for x in domains) for d in domains]
    rate = _fitted_rates(alike, wanted, steps)
    named = F.create_map(*(x for d, c in zip(domains, columns) for x in (F.lit(d), F.col(c))))
    return parts.select("doc_id", "n_tokens", named.alias("parts"), rate.alias("rate"))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the language editions of the corpus to their target shares."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text", "lang")
    return mixing_rates(docs, docs.withColumnRenamed("lang", "domain"), LANGUAGE_WEIGHTS)
