"""Find passwords, keys and tokens in texts, by patterns and by a tagger that learns from them.

The patterns find what is written in a known way. A conditional random field then tags
every piece of a text as the beginning or the inside of a secret or as neither, by its
shape, the pieces around it and the kind of text it is in. So it also finds secrets with
other names or other alphabets.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, stored
from fleetscope.llm.words import slices

#: Patterns, the part of a match that is the secret itself, and the least length of that part.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "tagged"
#: Texts without any of this match no pattern.
_SIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{24}"""

#: Documents with a pattern's match that the tagger learns from, about, and as many without.
FIT_DOCUMENTS = 5_000
#: Pieces of text in one sequence to learn from; each document gives two at most.
WINDOW = 48
STEPS = 25
#: Tasks that share the work of each step; the driver gathers one table of weights from each.
FIT_TASKS = 8
BUCKETS = 1 << 15
OUTSIDE, BEGIN, INSIDE = range(3)

#: Step sizes of the weights and of the moves, which would else learn first that secrets are rare.
_RATES = 0.5, 0.02
_SHRINK = 0.02
_LENGTHS = np.array([2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64])
_LONG = 12
#: Features that are the words beside a piece.
_NEIGHBOURS = slice(5, 9)
_SPACE, _MARK, _DIGIT, _CAPITAL, _SMALL, _FOREIGN = range(6)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _MARK, np.uint8)
    kinds[[32, *range(9, 14)]] = _SPACE
    for kind, first, last in ((_DIGIT, "0", "9"), (_CAPITAL, "A", "Z"), (_SMALL, "a", "z")):
        kinds[ord(first) : ord(last) + 1] = kind
    kinds[128:] = _FOREIGN
    return kinds


_KINDS = _kinds()
_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdefABCDEF"))
_SMALL_LETTER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def _bucket(feature: int, values: np.ndarray) -> np.ndarray:
    """A hashed bucket for each value of a numbered feature; bucket 0 is for pieces that are not there."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(feature * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(40)) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.uint16)


@dataclass
class Pieces:
    """Runs of letters and digits, and runs of one mark, of several texts: the row of each, where it is, and its features."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def pieces_of(texts: pa.BinaryArray) -> Pieces:
    """Pieces of a column of texts, with places in code points from the start of each text."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _KINDS[data]
    sort = np.where(kinds == _MARK, data, np.where(kinds == _SPACE, 0, 1)).astype(np.uint8)
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = sort[1:] != sort[:-1]
    breaks[offsets] = True
    edges = np.flatnonzero(breaks)
    solid = sort[edges[:-1]] > 0 if len(data) else np.zeros(0, bool)
    start, end = edges[:-1][solid], edges[1:][solid]
    row = np.searchsorted(offsets, start, side="right") - 1

    def within(found: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(found, out=sums[1:])
        return sums[end] - sums[start]

    size = end - start
    holds = sum((within(kinds == kind) > 0).astype(np.int64) << kind for kind in (_MARK, _DIGIT, _CAPITAL, _SMALL, _FOREIGN))
    turns = np.zeros(len(data), bool)
    turns[1:] = kinds[1:] != kinds[:-1]
    turns = within(turns) * 8 // np.maximum(size, 1)
    length = np.searchsorted(_LENGTHS, size, side="right")
    long = size >= _LONG
    word = size.astype(np.uint64)
    for i in range(7):
        word = word << np.uint64(8) | np.where(size > i, _SMALL_LETTER[data[np.minimum(start + i, len(data) - 1)]], np.uint64(0)) if len(data) else word

    def beside(values: np.ndarray, by: int) -> np.ndarray:
        moved, same = np.zeros_like(values), np.zeros(len(values), bool)
        if by < 0:
            moved[-by:], same[-by:] = values[:by], row[-by:] == row[:by]
        else:
            moved[:-by], same[:-by] = values[by:], row[by:] == row[:-by]
        return np.where(same, moved, 0)

    texts_sizes = np.maximum(np.diff(offsets), 1)
    share = lambda kind: np.bincount(row[holds == 1 << kind], size[holds == 1 << kind], len(texts)) * 20 // texts_sizes
    file = (share(_MARK) * 21 + share(_DIGIT)).astype(np.int64)[row]
    apart = (beside(end, -1) != start).astype(np.int64) * 2 + (beside(start, 1) != end)
    features = [length, holds, turns * 2 + long, (within(_IS_HEX[data]) == size) * 2 + long, word]
    features += [beside(word, by) for by in (-1, -2, -3, 1)] + [apart * 2 + long, file * 2 + long]
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    first = points[offsets[row]]
    table = np.column_stack([_bucket(i, f) for i, f in enumerate(features)]) if len(row) else np.zeros((0, len(features)), np.uint16)
    return Pieces(row, points[start] - first, points[end] - first, table)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the patterns: start, end and kind, in the order of starts."""
    order = list(PATTERNS)
    found = [
        (m.start(), m.end(), kind)
        for kind, (pattern, group, least) in PATTERNS.items()
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return sorted(found, key=lambda span: (span[0], order.index(span[2])))


def _secrets(text: str) -> list[tuple[int, int]]:
    """The secrets themselves in a text, without the names before them."""
    return [m.span(group) for pattern, group, least in PATTERNS.values() for m in pattern.finditer(text) if len(m[group]) >= least]


def _in_other_letters(text: str) -> str:
    """A text with each secret of it in other letters and digits, which still match the same names."""
    for start, end in _secrets(text):
        letters = b64encode(sha256(text[start:end].encode()).digest()).decode().rstrip("=")
        text = text[:start] + (letters * (1 + (end - start) // len(letters)))[: end - start] + text[end:]
    return text


@dataclass
class Tagger:
    """Weights of every feature for each tag, and of every tag after each other."""

    weights: np.ndarray
    moves: np.ndarray

    def tags(self, pieces: Pieces) -> np.ndarray:
        """The best tags for all pieces of each text (Viterbi).

        A piece that is outside by more than any neighbours could make up for is outside
        in the best solution. That splits the texts into short runs, and only those are
        decoded step by step.
        """
        score = np.zeros((len(pieces.row), 3), np.float32)
        for column in pieces.features.T:
            score += self.weights[column]
        before, after = np.vstack([self.moves, np.zeros(3)]), np.hstack([self.moves, np.zeros((3, 1))])
        gain = (before - before[:, :1]).max(axis=0) + (after - after[:1]).max(axis=1)
        open_ = np.flatnonzero((score[:, 1:] + gain[1:]).max(axis=1) >= score[:, OUTSIDE] - 1e-3)
        tags = np.zeros(len(score), np.uint8)
        new_run = (np.diff(open_) > 1) | (np.diff(pieces.row[open_]) > 0)
        for run in np.split(open_, np.flatnonzero(new_run) + 1) if len(open_) else ():
            first, last, row = run[0], run[-1], pieces.row[run[0]]
            best, back = score[first].astype(float), []
            if first > 0 and pieces.row[first - 1] == row:
                best = best + self.moves[OUTSIDE]
            for i in run[1:]:
                ways = best[:, None] + self.moves
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + score[i]
            if last + 1 < len(score) and pieces.row[last + 1] == row:
                best = best + self.moves[:, OUTSIDE]
            tags[last] = best.argmax()
            for i, came in zip(run[-2::-1], reversed(back)):
                tags[i] = came[tags[i + 1]]
        return tags


def _windows(docs: DataFrame) -> DataFrame:
    """Sequences to learn from: for each text one with a secret and one without, if it has them.

    Secrets are learned as they are, and in other letters without the words beside them, so
    that more is found than the patterns match.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text, other) for text in batch.column(0).to_pylist() for other in {text, _in_other_letters(text)}]
            for text, hidden in sorted((other, other != text) for text, other in texts):
                pieces = pieces_of(pa.array([text.encode()], pa.binary()))
                size = -(-len(pieces.row) // WINDOW) * WINDOW
                features, tags = np.zeros((size, pieces.features.shape[1]), np.uint16), np.zeros(size, np.uint8)
                features[: len(pieces.row)] = pieces.features
                if hidden:
                    features[:, _NEIGHBOURS] = 0
                for start, end in sorted(_secrets(text)):
                    at = slice(*np.searchsorted(pieces.end, start, side="right")[None], np.searchsorted(pieces.start, end))
                    tags[at] = np.where(tags[at] == OUTSIDE, INSIDE, tags[at])
                    tags[at.start] = BEGIN
                tags = tags.reshape(-1, WINDOW)
                secret = tags.any(axis=1)
                chosen = [np.flatnonzero(secret == kind)[:1] for kind in (True, False)]
                for i in np.concatenate(chosen):
                    own = features[i * WINDOW : (i + 1) * WINDOW]
                    yield pa.record_batch([pa.array([own.tobytes()]), pa.array([tags[i].tobytes()])], names=["features", "tags"])

    return docs.select("text").mapInArrow(of_batches, "features binary, tags binary")


def _slope(tagger: Tagger, features: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood of the right tags changes with the weights and moves (forward-backward)."""
    columns = [features[:, :, i] for i in range(features.shape[2])]
    score = sum(tagger.weights[column] for column in columns).astype(np.float64)
    local, moves = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(tagger.moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for i in range(1, WINDOW):
        step = ahead[:, i - 1] @ moves * local[:, i]
        ahead[:, i] = step / step.sum(axis=1, keepdims=True)
    for i in range(WINDOW - 2, -1, -1):
        step = (behind[:, i + 1] * local[:, i + 1]) @ moves.T
        behind[:, i] = step / step.sum(axis=1, keepdims=True)
    likely = ahead * behind
    likely /= likely.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * moves * (behind * local)[:, 1:, None, :]
    pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
    right = np.bincount((tags[:, :-1] * 3 + tags[:, 1:]).ravel(), minlength=9).reshape(3, 3)
    short = np.eye(3)[tags] - likely
    weights = [sum(np.bincount(c.ravel(), short[:, :, tag].ravel(), BUCKETS) for c in columns) for tag in range(3)]
    return np.column_stack(weights), right - pairs


def learn_tagger(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, steps: int = STEPS) -> Tagger:
    """A tagger that learns from what the patterns find in ``docs`` (``text``).

    About ``fit_documents`` texts with a match and as many without are used, chosen by a
    checksum. Without any match the tagger finds nothing.
    """
    texts = docs.where("text IS NOT NULL").select("text", F.col("text").rlike(_SIGN).alias("signed"))
    known = {r["signed"]: r["count"] for r in texts.groupBy("signed").count().collect()}
    moves = np.zeros((3, 3))
    if not known.get(True):
        return Tagger(np.zeros((BUCKETS, 3), np.float32) - np.array([0, 9, 9], np.float32), moves)
    below = [int(1_000_000 * min(1.0, fit_documents / max(1, known.get(kind, 0)))) for kind in (True, False)]
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.when(F.col("signed"), below[0]).otherwise(below[1])
    windows = stored(_windows(texts.where(chosen)).repartition(FIT_TASKS), "secret-windows")
    size = max(1, windows.count())

    def slopes(tagger: Tagger) -> list[np.ndarray]:
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = [np.zeros((BUCKETS, 3)), np.zeros((3, 3))]
            for batch in batches:
                for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                    features = np.frombuffer(b"".join(part.column(0).to_pylist()), np.uint16).reshape(part.num_rows, WINDOW, -1)
                    tags = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(-1, WINDOW).astype(np.int64)
                    total = [a + b for a, b in zip(total, _slope(tagger, features, tags))]
            yield pa.record_batch([pa.array([t.tobytes()]) for t in total], names=["weights", "moves"])

        rows = windows.mapInArrow(of_batches, "weights binary, moves binary").collect()
        return [sum(np.frombuffer(row[i]).reshape(-1, 3) for row in rows) / size for i in (0, 1)]

    values = [np.zeros((BUCKETS, 3)), moves]
    speed, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        for i, slope in enumerate(slopes(Tagger(values[0].astype(np.float32), values[1]))):
            slope = slope - _SHRINK / size * values[i]
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            change = speed[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-6)
            values[i] = values[i] + _RATES[i] * change
    return Tagger(values[0].astype(np.float32), values[1])


def find_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: ``kind``, ``start`` and ``end`` in code points.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns, which may overlap, and
    ``tagged`` for what only the tagger finds. Null and empty texts have no spans.
    Repeated rows stay repeated; other columns are not used.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            signed = np.flatnonzero(pc.match_substring_regex(texts, _SIGN).to_numpy(zero_copy_only=False))
            found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
            for i in signed.tolist():
                found[i] = known_spans(texts[i].as_py())
            for first, part in slices(texts.cast(pa.binary())):
                pieces = pieces_of(part)
                tags = tagger.tags(pieces)
                at = np.flatnonzero(tags)
                opens = (tags[at] == BEGIN) | np.r_[True, (np.diff(at) > 1) | (np.diff(pieces.row[at]) > 0)][: len(at)]
                for run in np.split(at, np.flatnonzero(opens)[1:]) if len(at) else ():
                    row, start, end = first + int(pieces.row[run[0]]), int(pieces.start[run[0]]), int(pieces.end[run[-1]])
                    if not any(a <= start and end <= b for a, b, kind in found[row] if kind != TAGGED):
                        found[row].append((start, end, TAGGED))
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(own, key=lambda s: s[0])] for own in found]
            yield pa.record_batch([batch.column(0), pa.array(spans, shape)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of the corpus, with their number by pattern and a digest of the patterns' matches."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    found = find_secrets(docs, learn_tagger(docs))

    def spelled(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind"] != TAGGED)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(spelled(by_pattern), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))
