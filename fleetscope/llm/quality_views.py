"""Document quality from two classifiers that teach each other.

One sees the words of a text, the other only what describes the page: its
source, language, size and layout. Both are tables of log-odds (naive Bayes). In
each round, what one is sure of among unlabelled documents is counted as
training material for the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, stored
from fleetscope.llm.scale import chance, logistic_scale
from fleetscope.llm.words import hashed_words, slices

#: Labelled documents that the classifiers learn from, about; beside them they learn from all unlabelled ones.
FIT_DOCUMENTS = 20_000
ROUNDS = 3
#: How sure a classifier must be of a document to label it for the other.
CONFIDENT = 0.95
KEEP_FROM = 0.5
#: Hashed words and hashed page features with log-odds of their own.
BUCKETS = {"content": 1 << 16, "page": 1 << 12}
#: Words of one text are not independent: a longer text counts as this many words of evidence.
EVIDENCE_WORDS = 50

_MARKS, _DIVIDERS, _DIGITS = "#*$%&!<>", "|»›•·", "0123456789"


def page_features(text: str, source: str | None, lang: str | None, echoes: float) -> list[int]:
    """Buckets of what describes a page: source, language, size, layout and kinds of characters.

    ``echoes`` is the share of words that only say the one before again.
    """
    chars = max(1, len(text))
    figures = {
        "source": source,
        "lang": lang,
        "size": chars.bit_length(),
        "echoes": int(20 * echoes),
        "line": (chars // (text.count("\n") + 1)).bit_length(),
        "word": min(30, chars // (text.count(" ") + 1)),
        "marks": int(50 * sum(map(text.count, _MARKS)) / chars),
        "dividers": int(50 * sum(map(text.count, _DIVIDERS)) / chars),
        "digits": int(50 * sum(map(text.count, _DIGITS)) / chars),
        "capitals": int(10 * sum(map(str.isupper, text)) / chars),
    }
    return [crc32(f"{name} {value}".encode()) % BUCKETS["page"] for name, value in figures.items()]


def _features(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each view, the buckets found and the row of each."""
    texts = pc.fill_null(batch.column("text"), "")
    buckets, rows, echoes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.zeros(len(texts))
    for first, part in slices(texts.cast(pa.binary())):
        hashes, row = hashed_words(part)
        again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        n = np.bincount(row, minlength=len(part))
        echoes[first : first + len(part)] = np.bincount(row[1:][again], minlength=len(part)) / np.maximum(n, 1)
        buckets.append((hashes % np.uint64(BUCKETS["content"])).astype(np.int64))
        rows.append(row + first)
    described = zip(texts.to_pylist(), batch.column("source").to_pylist(), batch.column("lang").to_pylist(), echoes.tolist())
    page = np.array([page_features(*d) for d in described], dtype=np.int64).reshape(len(texts), -1)
    return {
        "content": (np.concatenate(buckets), np.concatenate(rows)),
        "page": (page.ravel(), np.repeat(np.arange(len(page)), page.shape[1])),
    }


def _found(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each view, the buckets found in the document, two bytes each."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("doc_id")]
            for buckets, row in _features(batch).values():
                data = buckets.astype("<u2").tobytes()
                ends = 2 * np.cumsum(np.bincount(row, minlength=batch.num_rows))
                columns.append(pa.array([data[a:b] for a, b in zip([0, *ends[:-1]], ends)], pa.binary()))
            yield pa.record_batch(columns, names=["doc_id", *BUCKETS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(of_batches, f"doc_id {kind}, content binary, page binary")


def _read_features(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """What ``_features`` gave, from the columns of ``_found``."""
    features = {}
    for view in BUCKETS:
        found = batch.column(view).to_pylist()
        sizes = [len(x) // 2 for x in found]
        features[view] = np.frombuffer(b"".join(found), "<u2").astype(np.int64), np.repeat(np.arange(len(found)), sizes)
    return features


@dataclass
class Views:
    """Log-odds of every bucket and the scale of the evidence, for each view."""

    odds: dict[str, np.ndarray]
    scales: dict[str, tuple[float, float]] = field(default_factory=dict)
    prior: float = 0.0

    def evidence(self, features: dict, size: int) -> dict[str, np.ndarray]:
        found = {}
        for view, (buckets, row) in features.items():
            n = np.maximum(np.bincount(row, minlength=size), 1)
            total = np.bincount(row, weights=self.odds[view][buckets], minlength=size)
            found[view] = np.round(total / n * np.minimum(n, EVIDENCE_WORDS), 1)
        return found

    def logits(self, features: dict, size: int) -> dict[str, np.ndarray]:
        return {v: self.scales[v][0] * x + self.scales[v][1] for v, x in self.evidence(features, size).items()}


def _count(learning: DataFrame, views: Views | None) -> Views:
    """Log-odds from the labelled documents and, for each view, from those that the other one is sure of."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {view: np.zeros(2 * n) for view, n in BUCKETS.items()}
        for batch in batches:
            features, size = _read_features(batch), batch.num_rows
            known = batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False)
            labels = {view: known for view in BUCKETS}
            if views:
                for view, logit in views.logits(features, size).items():
                    other = "page" if view == "content" else "content"
                    sure = (known < 0) & (np.abs(logit) >= np.log(CONFIDENT / (1 - CONFIDENT)))
                    labels[other] = np.where(sure, logit > 0, known)
            for view, (buckets, row) in features.items():
                label = labels[view][row]
                cells = (label * BUCKETS[view] + buckets)[label >= 0].astype(np.int64)
                counts[view] += np.bincount(cells, minlength=len(counts[view]))
        for view, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.record_batch([pa.array([view] * len(at), pa.string()), pa.array(at), pa.array(found[at])], names=["view", "cell", "n"])

    found = learning.where("NOT for_scale").mapInArrow(of_batches, "view string, cell bigint, n double")
    sums = found.groupBy("view", "cell").agg(F.sum("n").alias("n")).toPandas()
    odds = {}
    for view, size in BUCKETS.items():
        table, own = np.full(2 * size, 0.5), sums[sums["view"] == view]
        table[own["cell"].to_numpy(dtype=np.int64)] += own["n"].to_numpy()
        bad, good = table.reshape(2, size)
        odds[view] = np.log(good / good.sum()) - np.log(bad / bad.sum())
    return _scaled(learning, Views(odds))


def _scaled(learning: DataFrame, views: Views) -> Views:
    """Set the scale of each view by labelled documents that its log-odds have not seen."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, x in views.evidence(_read_features(batch), batch.num_rows).items():
                yield pa.record_batch([pa.array([view] * len(x), pa.string()), pa.array(x), batch.column("label")], names=["view", "x", "label"])

    held = learning.where("for_scale AND label IS NOT NULL").mapInArrow(of_batches, "view string, x double, label int")
    levels = held.groupBy("view", "x").agg(F.sum("label").alias("good"), F.count("*").alias("n")).toPandas()
    for view in BUCKETS:
        own = levels[levels["view"] == view]
        good, n = own["good"].to_numpy(dtype=float), own["n"].to_numpy(dtype=float)
        views.scales[view] = logistic_scale(own["x"].to_numpy(dtype=float), good, n)
        views.prior = float(np.log((good.sum() + 1) / (n.sum() - good.sum() + 1)))
    return views


def learn_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, fit_documents: int = FIT_DOCUMENTS) -> Views:
    """Both classifiers after ``rounds`` of labelling documents for each other.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad). About ``fit_documents`` labels
    are used, and a fifth of them only sets the scale of the classifiers. All other
    documents count as unlabelled, those with further labels too, and can be labelled
    in each round. What the driver gathers is bounded by the size of the tables.
    """
    label = labels.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")).dropna()
    share = min(1.0, fit_documents / max(1, label.count()))
    used = label.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    for_scale = F.col("label").isNotNull() & (F.pmod(F.xxhash64(F.lit("scale"), F.col("doc_id")), F.lit(5)) == 0)
    learning = stored(_found(docs).join(F.broadcast(used), "doc_id", "left").withColumn("for_scale", for_scale), "quality-learning")
    views = _count(learning, None)
    for _ in range(rounds):
        views = _count(learning, views)
    return views


def score_quality(docs: DataFrame, views: Views) -> DataFrame:
    """Chance that each document is of good quality.

    Returns ``doc_id``, ``content_score`` and ``page_score``, the chances by the
    words and by the page, and ``score``, which adds up the evidence of both. Null
    texts are scored as empty ones, null sources and languages as values of their
    own. Repeated rows stay repeated. If the classifiers saw no labels, every
    score is 0.5.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = views.logits(_features(batch), batch.num_rows)
            both = logits["content"] + logits["page"] - views.prior
            scores = [pa.array(chance(x)) for x in (logits["content"], logits["page"], both)]
            yield pa.record_batch([batch.column("doc_id"), *scores], names=["doc_id", "content_score", "page_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(
        of_batches, f"doc_id {kind}, content_score double, page_score double, score double"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text", "lang", "source")
    views = learn_quality(docs, read_corpus(spark, root, "labels", "doc_id", "quality"))
    return score_quality(docs, views).withColumn("kept", F.col("score") >= KEEP_FROM)
