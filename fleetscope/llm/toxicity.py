"""Toxicity of texts by a weighted word list that disguised spellings do not escape."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, stored
from fleetscope.llm.languages import is_held_out
from fleetscope.llm.scale import logistic_scale

#: Labelled documents that words, exceptions and the scale are learned from, about.
FIT_DOCUMENTS = 20_000
#: Words and exceptions that a list may have; it is an error if more are found.
MAX_TERMS = 100_000
#: A listed word is this much likelier in toxic documents, as a logarithm.
LEAST_WEIGHT = 1.5
#: Toxic documents that a listed word needs, beside being too rare in clean ones for chance.
LEAST_DOCUMENTS = 3
#: Letters of word beginnings that are learned beside whole words, for words that are inflected.
STEM_LETTERS = range(3, 9)
STEM = "*"
THRESHOLD = 0.3

#: Letters and digits that stand for Latin letters, above the letters they look like.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁһӏ" "αβεικνορτυχω" "0134578",
    "abekmhopctyxijsdhl" "abeikvoptuxw" "oieastb",
)
_WORD = re.compile(r"[^\W_]+")
_SIGNS = re.compile(r"[@$](?=[^\W\d_])")


def _folding() -> dict[int, str]:
    """Wide letters and look-alikes as plain letters; l, i and 1 become one letter."""
    table = {c: unicodedata.normalize("NFKC", chr(c)).lower() for c in range(0xFF21, 0xFF5B) if chr(c).isalpha()}
    table |= {c: chr(letter) for c, letter in LOOKALIKES.items()}
    return {c: "i" if letter == "l" else letter for c, letter in table.items()} | {ord("l"): "i"}


_FOLDING = _folding()


def folded(text: str) -> str:
    """A text in small letters, with disguises undone."""
    text = text.lower()
    if "$" in text or "@" in text:
        text = _SIGNS.sub(lambda m: "a" if m[0] == "@" else "s", text)
    return text.translate(_FOLDING)


@dataclass
class ToxicWords:
    """Folded words and their weights, phrases that excuse them, and the scale of the score.

    An entry that ends in ``*`` stands for all words that begin with it.
    """

    weights: dict[str, float]
    exceptions: set[str]
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds each entry with its length, its weight as a whole word and that as a beginning, if it is one."""
        found = ahocorasick.Automaton()
        for stem in {term.removesuffix(STEM) for term in self.weights}:
            begun = self.weights.get(stem + STEM)
            found.add_word(stem, (len(stem), self.weights.get(stem, begun), begun))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0, None))
        found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the listed words for the length of the text, on a logarithmic scale.

    Words and beginnings of words count where a word starts. A match inside a
    longer one, such as an exception phrase, counts as the longer one does. Whatever
    stands between two words counts as one space.
    """
    words = len(text.split())
    if not words or not len(automaton):
        return 0.0
    text, total, covered = folded(text), 0.0, []
    if next(automaton.iter(text), None) is None:
        return 0.0
    text = " ".join(_WORD.findall(text))
    for end, (size, whole, begun) in automaton.iter(text):
        start = end - size + 1
        weight = whole if end + 1 == len(text) or not text[end + 1].isalnum() else begun
        if weight is not None and (start == 0 or not text[start - 1].isalnum()):
            if covered and covered[-1][0] <= start and end <= covered[-1][1]:
                continue
            while covered and covered[-1][0] >= start:
                total -= covered.pop()[2]
            covered.append((start, end, weight))
            total += weight
    return log1p(max(0.0, 1000 * total / words))


def _tally(docs: DataFrame, listed: set[str] | None) -> DataFrame:
    """In how many toxic and how many clean documents each term stands.

    Terms are all words and word beginnings or, if words are ``listed``, these
    with the word before them. Each task sums up what it reads.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = _WORD.findall(folded(text.as_py()))
                if listed is None:
                    found = set(words)
                    found |= {word[:size] + STEM for word in found for size in STEM_LETTERS if size < len(word)}
                else:
                    found = {f"{a} {b}" for a, b in zip(words, words[1:]) if b in listed}
                documents[toxic].update(found)
            terms = list(documents[0].keys() | documents[1].keys())
            columns = [pa.array([counts[t] for t in terms], pa.int64()) for counts in (documents[1], documents[0])]
            yield pa.record_batch([pa.array(terms, pa.string()), *columns], names=["term", "toxic", "clean"])

    rows = docs.select("text", F.col("toxic").cast("int")).mapInArrow(of_batches, "term string, toxic bigint, clean bigint")
    return rows.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean")))


def _gathered(terms: DataFrame, max_terms: int) -> list[Row]:
    found = terms.limit(max_terms + 1).collect()
    if len(found) > max_terms:
        raise ValueError(f"over {max_terms} terms to list; raise max_terms")
    return found


def _without_mere_beginnings(terms: list[Row]) -> dict[str, float]:
    """Weights of the terms, without beginnings whose documents nearly all have one longer term."""
    most: dict[str, int] = {}
    for row in terms:
        word = row["term"].removesuffix(STEM)
        for size in range(1, len(word)):
            most[word[:size] + STEM] = max(most.get(word[:size] + STEM, 0), row["toxic"])
    return {r["term"]: r["weight"] for r in terms if most.get(r["term"], 0) < 0.8 * r["toxic"]}


def learn_toxic_words(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, max_terms: int = MAX_TERMS) -> ToxicWords:
    """Word list, exceptions and scale from documents (``doc_id``, ``text``) labelled ``toxic`` 1 or 0.

    Words and beginnings of words are listed if far more of the toxic documents have
    them, more than chance could bring about among as many terms. A listed word that mostly stands in clean documents after a
    certain word makes an exception with it. Learns from about ``fit_documents``
    documents, chosen by a checksum of their ids. Without toxic or without clean
    documents the list is empty. Raises ``ValueError`` for more than ``max_terms`` words.
    """
    docs = docs.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic")
    share = min(1.0, fit_documents / max(1, docs.count()))
    sample = stored(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)), "labelled-sample")
    in_toxic, in_clean = sample.agg(*(F.count_if(F.col("toxic") == k) for k in (1, 0))).first()
    if not in_toxic or not in_clean:
        return ToxicWords({}, set(), offset=6.0 if in_toxic else -6.0)
    weight = F.log((F.col("toxic") + 0.5) / (in_toxic + 1)) - F.log((F.col("clean") + 0.5) / (in_clean + 1))
    expected = (F.col("toxic") + F.col("clean")) / (in_toxic + in_clean)
    surprise = sum(F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) / (expected * n)) for c, n in (("toxic", in_toxic), ("clean", in_clean)))
    terms = stored(_tally(sample, None), "term-counts")
    chance = log(max(1, terms.count()))
    terms = terms.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", weight)
    weights = _without_mere_beginnings(_gathered(terms.where((F.col("weight") >= LEAST_WEIGHT) & (surprise >= chance)), max_terms))
    phrases = _tally(sample, {w for w in weights if not w.endswith(STEM)}).where("clean >= 3 AND clean > 4 * toxic")
    excused = _gathered(phrases, max_terms)
    words = ToxicWords(weights, {r["term"] for r in excused})
    level = F.round("density", 1).alias("x")
    levels = score_toxicity(sample, words, "toxic").groupBy(level).agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).toPandas()
    words.slope, words.offset = logistic_scale(*(levels[c].to_numpy(dtype=float) for c in ("x", "t", "n")))
    return words


def score_toxicity(docs: DataFrame, words: ToxicWords, *carried: str) -> DataFrame:
    """``doc_id``, the ``carried`` columns, ``density`` of toxic words and ``score`` from 0 to 1.

    Null and empty texts have density 0 and the score of a text without any
    listed word. Repeated rows stay repeated.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = words.automaton()
        for batch in batches:
            found = [density(text.as_py() or "", automaton) for text in batch.column(0)]
            scores = [1 / (1 + exp(-max(-30.0, min(30.0, words.slope * x + words.offset)))) for x in found]
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(found, pa.float64()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names[1:], "density", "score"],
            )

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *carried))
    return docs.select("text", "doc_id", *carried).mapInArrow(of_batches, f"{kinds}, density double, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    labels = read_corpus(spark, root, "labels", "doc_id", "toxic").where(~is_held_out())
    scored = score_toxicity(docs, learn_toxic_words(docs.join(labels, "doc_id")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
