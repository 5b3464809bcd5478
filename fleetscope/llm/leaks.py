"""Find benchmark items inside documents, however long the documents are.

MinHash compares sets of like size only, and a test item of thirty words is a
tiny part of a long document. So items are grouped by size, and for each group
documents are read in overlapping passages of twice that size: an item then
makes up a known part of the passage that holds it, large enough for one equal
MinHash value of 64 to be near certain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus
from fleetscope.llm.words import SPACES, hashed_words, mixed, runs_of, slices

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASH_FUNCTIONS = 64
#: Bytes of item texts that are searched for at once; more items take more passes over the documents.
ITEM_BLOCK_BYTES = 16 << 20

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOLD = bytes(
    32 if b in SPACES or b in _PUNCTUATION else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_FOLD_ARRAY = np.frombuffer(_FOLD, dtype=np.uint8)
_FACTORS = mixed(np.arange(1, HASH_FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_KNOWN_BITS = 22


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> set[bytes]:
    """Distinct runs of words of a text, in small letters and without punctuation."""
    found = (text or "").encode().translate(_FOLD).split()
    return {b" ".join(run) for run in zip(*(found[i:] for i in range(words)))}


def _minhash(values: np.ndarray) -> np.ndarray:
    return (values[:, None] * _FACTORS).min(axis=0)


class ItemIndex:
    """A block of items by size group and MinHash value."""

    def __init__(self, items: list[tuple], words: int):
        texts = pa.array([text.encode() for _, text in items], pa.binary())
        self.words, self.items = words, items
        self.shingles = [shingles(text, words) for _, text in items]
        self.by_value: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        signature = []
        for first, part in slices(texts):
            hashes, row = hashed_words(part, _FOLD_ARRAY)
            for i in range(len(part)):
                values = np.unique(runs_of(hashes[row == i], words))
                if len(values):
                    size = 1 << (len(values) - 1).bit_length()
                    ranked = values[:, None] * _FACTORS
                    signature.append(values[ranked.argmin(axis=0)])
                    for k, value in enumerate(ranked.min(axis=0).tolist()):
                        self.by_value[size][k, value].append(first + i)
        self.by_value = {size: dict(values) for size, values in self.by_value.items()}
        self.signature = np.unique(np.concatenate(signature)) if signature else np.empty(0, dtype=np.uint64)
        self.known = np.zeros(1 << _KNOWN_BITS, dtype=bool)
        self.known[self.signature >> np.uint64(64 - _KNOWN_BITS)] = True

    def candidates(self, texts: pa.BinaryArray) -> set[tuple[int, int]]:
        """Pairs of a text's row and an item that share a MinHash value in one passage.

        Equal values come from equal shingles, so only passages with a shingle
        that an item's signature is made of are hashed.
        """
        pairs: set[tuple[int, int]] = set()
        hashes, row = hashed_words(texts, _FOLD_ARRAY)
        runs = runs_of(hashes, self.words)
        if not len(runs):
            return pairs
        at = np.flatnonzero(self.known[runs >> np.uint64(64 - _KNOWN_BITS)])
        at = at[np.isin(runs[at], self.signature)]
        at = at[row[at] == row[at + self.words - 1]]
        if not len(at):
            return pairs
        first = np.searchsorted(row, row[at])
        last = np.searchsorted(row, row[at], side="right") - self.words + 1
        for size, by_value in self.by_value.items():
            passages = set()
            for place, begin, end, r in zip(at.tolist(), first.tolist(), last.tolist(), row[at].tolist()):
                number = (place - begin) // size
                for start in range(begin + max(0, number - 1) * size, place + 1, size):
                    passages.add((r, start, min(start + 2 * size, end)))
            for r, start, end in passages:
                for k, value in enumerate(_minhash(runs[start:end]).tolist()):
                    pairs.update((r, item) for item in by_value.get((k, value), ()))
        return pairs


def _search(docs: DataFrame, items: list[tuple], item_kind: str, words: int, least: float) -> DataFrame:
    made: list[ItemIndex] = []

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(ItemIndex(items, words))
        index = made[0]
        for batch in batches:
            found: list[tuple] = []
            for first, texts in slices(batch.column(1)):
                inside: dict[int, set[bytes]] = {}
                for r, item in sorted(index.candidates(texts)):
                    if r not in inside:
                        inside = {r: shingles(texts[r].as_py().decode(), words)}
                    wanted = index.shingles[item]
                    share = len(wanted & inside[r]) / len(wanted)
                    if share >= least:
                        found.append((batch.column(0)[first + r].as_py(), index.items[item][0], len(wanted), share))
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "item_id", "n_shingles", "containment"]
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [arrow[kind], arrow[item_kind], pa.int32(), pa.float64()]
    return docs.mapInArrow(of_batches, f"doc_id {kind}, item_id {item_kind}, n_shingles int, containment double")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that stand in documents (``doc_id``, ``text``).

    Returns one row per document and item with ``n_shingles``, the item's
    distinct runs of five words, and ``containment``, the share of them that the
    document has, from ``min_containment`` up. Capitals and punctuation do not
    count. Null texts and items with fewer than five words match nothing, and
    repeated rows count once. Ids are whole numbers or strings.

    Items are searched for in blocks of at most ``item_block_bytes`` of text, so
    what each task holds does not grow with the benchmark.
    """
    item_kind = items.schema["item_id"].dataType.simpleString()
    known = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, -(-(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_block_bytes))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search(texts, [tuple(r) for r in rows], item_kind, shingle_words, min_containment)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("containment").alias("containment"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    return find_leaks(docs, read_corpus(spark, root, "benchmark", "item_id", "text"))
