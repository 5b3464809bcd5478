"""Languages of a text and their proportions, also where several are mixed.

Each language has a table of byte trigram probabilities. A text is cut into
pieces of a few words, and expectation-maximisation finds the proportions of
languages that make its pieces likeliest. A further language is only taken in
if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus
from fleetscope.llm.words import slices

UNKNOWN = "und"
#: Hashed trigrams; with MAX_LANGUAGES this bounds the model to 64 MB.
TRIGRAM_BUCKETS = 1 << 15
MAX_LANGUAGES = 256
PIECE_BYTES = 48
STEPS = 30
#: Gain in log-likelihood that a further language must bring, times the logarithm of the number of pieces.
PENALTY = 6.0


def _trigrams(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes from every byte on, and the row of each text's trigrams."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if len(data) < 3:
        return np.empty(0, dtype=np.int64), row[:0]
    three = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    inside = row[:-2] == row[2:]
    buckets = (three * np.uint32(0x9E3779B1)) >> np.uint32(17)
    return buckets[inside].astype(np.int64), row[:-2][inside]


def _folded(texts: pa.Array) -> pa.BinaryArray:
    return pc.utf8_lower(texts).cast(pa.binary())


def learn_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of the labelled documents and the log-probability of each trigram in them.

    Each task adds up its own counts, so what is shuffled and sent to the driver
    is bounded by the size of the model.
    """
    known = [r[0] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().orderBy("lang").collect()]
    if len(known) > MAX_LANGUAGES:
        raise ValueError(f"{len(known)} languages; the model is kept for {MAX_LANGUAGES} at most")
    number = {lang: i for i, lang in enumerate(known)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) * TRIGRAM_BUCKETS, dtype=np.int64)
        for batch in batches:
            langs = np.array([number[lang] for lang in batch.column(0).to_pylist()], dtype=np.int64)
            for first, texts in slices(_folded(batch.column(1))):
                buckets, row = _trigrams(texts)
                counts += np.bincount(langs[first + row] * TRIGRAM_BUCKETS + buckets, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], names=["cell", "n"])

    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(count, "cell bigint, n bigint")
    table = np.full((len(known), TRIGRAM_BUCKETS), 0.5)
    if known:
        sums = rows.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        np.add.at(table.ravel(), sums["cell"].to_numpy(dtype=np.int64), sums["n"].to_numpy(dtype=np.float64))
    return known, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def proportions(likelihood: np.ndarray, penalty: float = PENALTY, steps: int = STEPS) -> np.ndarray:
    """Share of each language in a text, from the log-likelihood of its pieces in each.

    Starts with the likeliest single language and takes in another one as long
    as the best of them raises the log-likelihood by more than the penalty.
    """
    pieces, n = likelihood.shape
    top = likelihood.max(axis=1, keepdims=True)
    scaled, price = np.exp(likelihood - top), penalty * np.log(pieces + 1)
    alone = likelihood.sum(axis=0)
    chosen, best = [int(alone.argmax())], float(alone.max())
    share = np.eye(n)[chosen[0]]
    most = float(top.sum())
    while len(chosen) < n and most - best > price:
        tried = []
        for other in set(range(n)) - set(chosen):
            if np.maximum(likelihood[:, [*chosen, other]].max(axis=1), -1e300).sum() - best <= price:
                continue
            columns = scaled[:, [*chosen, other]]
            part = np.full(len(chosen) + 1, 1 / (len(chosen) + 1))
            for _ in range(steps):
                mix = columns * part
                part = (mix / np.maximum(mix.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
            tried.append((float(np.log(np.maximum(columns @ part, 1e-300)).sum() + top.sum()), other, part))
        if not tried or max(tried, key=lambda t: t[:2])[0] - best <= price:
            break
        best, other, part = max(tried, key=lambda t: t[:2])
        chosen.append(other)
        share = np.zeros(n)
        share[chosen] = part
    return share


def predict_languages(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """Languages of every document by the trigram ``table`` of ``langs``.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share),
    ``score`` (that share) and ``languages`` (every chosen language and its share,
    largest first). A text too short for a trigram could be in any language, so all
    have the same share. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if there are no languages. Repeated rows stay repeated;
    other columns are not used.
    """
    weights = np.ascontiguousarray(table.T)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_pylist()
            found: list[list[tuple[str, float]]] = [[] for _ in lettered]
            for first, texts in slices(_folded(batch.column(1))) if langs else ():
                buckets, row = _trigrams(texts)
                begins = np.searchsorted(row, np.arange(len(texts) + 1))
                for i in range(len(texts)):
                    if lettered[first + i]:
                        own = weights[buckets[begins[i] : begins[i + 1]]]
                        if len(own):
                            share = proportions(np.add.reduceat(own, np.arange(0, len(own), PIECE_BYTES)).astype(np.float64))
                        else:
                            share = np.full(len(langs), 1 / len(langs))
                        order = np.argsort(-share, kind="stable")
                        found[first + i] = [(langs[j], float(share[j])) for j in order if share[j] > 0]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([f[0][0] if f else UNKNOWN for f in found], pa.string()),
                    pa.array([min(1.0, f[0][1]) if f else 0.0 for f in found], pa.float64()),
                    pa.array(
                        [[{"lang": lang, "share": share} for lang, share in f] for f in found],
                        pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])),
                    ),
                ],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        of_batches, f"doc_id {kind}, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    )


def is_held_out() -> Column:
    """Whether a document is kept from all learning: about a quarter, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text", "lang")
    langs, table = learn_trigrams(docs.where(~is_held_out()))
    found = predict_languages(docs, langs, table)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages")
