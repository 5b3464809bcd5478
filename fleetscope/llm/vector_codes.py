"""Compress vectors to one small number for each of their parts (product quantisation).

Components become whole numbers. Vectors are kept in blocks, and each block has a
dictionary of the different numbers in every dimension. Squared differences are
tabulated once for each dictionary value and codebook entry; the distances of all
vectors of the block are then look-ups and additions. All arithmetic is exact, so the
result does not depend on how Spark splits the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component x counts as the whole number below SCALE * x.
SCALE = 4096
#: Larger numbers could overflow a sum of squared differences.
LARGEST = 1 << 26

_INFINITY = float("inf")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has components, all of them finite, as many as the first row by ``vec_id`` has."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _INFINITY))
    kept = vectors.where(finite & (F.size("embedding") > 0))
    first = kept.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    return kept.where(F.size("embedding") == first[0]) if first else kept


def _whole_numbers(column: pa.Array) -> np.ndarray:
    """One row of whole numbers for each vector of an Arrow column."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.floor(SCALE * values)
    if len(numbers) and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of 0")
    return numbers.astype(np.int64).reshape(len(column), len(numbers) // max(1, len(column)))


def _one_list(column: pa.Array) -> pa.Array:
    """A whole column as the only value of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def _blocks(vectors: DataFrame, carried: list[str]) -> DataFrame:
    """One row for each batch of vectors: its dictionaries, the codes in them and lists of the ``carried`` columns."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, sizes, codes = [], [], []
            for dimension in _whole_numbers(batch.column(0)).T:
                distinct, code = np.unique(dimension, return_inverse=True)
                values.append(distinct.astype("<i4"))
                sizes.append(len(distinct))
                codes.append(code.astype("<u4" if batch.num_rows > 1 << 16 else "<u2"))
            packed = [pa.array([b"".join(x.tobytes() for x in part)], pa.binary()) for part in (values, codes)]
            yield pa.record_batch(
                [packed[0], _one_list(pa.array(sizes, pa.int32())), packed[1], *map(_one_list, batch.columns[1:])],
                names=["dictionary", "sizes", "codes", *carried],
            )

    kinds = ", ".join(f"`{c}` array<{vectors.schema[c].dataType.simpleString()}>" for c in carried)
    return vectors.select("embedding", *carried).mapInArrow(
        of_batches, f"dictionary binary, sizes array<int>, codes binary, {kinds}"
    )


def _read_block(batch: pa.RecordBatch, row: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Values of every dimension's dictionary, and one row of codes for each dimension."""
    sizes = np.array(batch.column(1)[row].as_py())
    values = np.split(np.frombuffer(batch.column(0)[row].as_buffer(), "<i4").astype(np.int64), np.cumsum(sizes)[:-1])
    codes, vectors = batch.column(2)[row].as_buffer(), len(batch.column(3)[row])
    codes = np.frombuffer(codes, "<u2" if codes.size == 2 * vectors * len(sizes) else "<u4")
    return values, codes.reshape(len(sizes), -1)


def _nearest(values: list[np.ndarray], codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part and vector, the nearest entry of the part's codebook and the squared distance to it."""
    parts, entries, width = books.shape
    nearest, least = np.empty((parts, codes.shape[1]), np.int64), np.empty((parts, codes.shape[1]), np.int64)
    for part in range(parts):
        distance = np.zeros((codes.shape[1], entries), np.int64)
        for i in range(width):
            dimension = part * width + i
            table = (values[dimension][:, None] - books[part, :, i]) ** 2
            distance += table[codes[dimension]]
        nearest[part] = distance.argmin(axis=1)
        least[part] = np.take_along_axis(distance, nearest[part][:, None], axis=1)[:, 0]
    return nearest, least


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry has gone to the middle of the parts nearest to it."""
    parts, entries, width = books.shape

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                values, codes = _read_block(batch, row)
                for part, entry in enumerate(_nearest(values, codes, books)[0]):
                    members[part] += np.bincount(entry, minlength=entries)
                    for i in range(width):
                        own = values[part * width + i]
                        cells = entry * len(own) + codes[part * width + i]
                        uses = np.bincount(cells, minlength=entries * len(own)).reshape(entries, -1)
                        totals[part, :, i] += uses @ own
        cells = np.arange(totals.size)
        columns = [cells, np.repeat(members.ravel(), width), totals.ravel()]
        yield pa.record_batch([pa.array(c) for c in columns], names=["cell", "members", "total"])

    found = blocks.mapInArrow(of_batches, "cell bigint, members bigint, total bigint")
    sums = found.groupBy("cell").agg(F.sum("members"), F.sum("total")).orderBy("cell").collect()
    members, totals = (np.array([row[i] for row in sums], np.int64).reshape(books.shape) for i in (1, 2))
    return np.where(members > 0, totals // np.maximum(members, 1), books)


def compress_vectors(
    vectors: DataFrame, *carried: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    ``vectors`` has ``vec_id`` and ``embedding``. Each vector is cut into ``parts``
    of equal length. The codebook of a part begins as that part of the first vectors
    by ``vec_id``, then moves ``rounds`` times to the means of the parts nearest to
    each entry, rounded down; an entry that no part is nearest to stays, and of equally
    near entries the first counts.

    Returns a table with ``vec_id``, the ``carried`` columns, ``codes`` (the entry for
    each part, from 0) and ``error`` (squared distance to the entries, in whole
    numbers), and the codebooks as an array of parts, entries and dimensions. Vectors
    that are null or empty, hold null or non-finite components, or differ in length
    from the first one are left out. Repeated rows stay repeated. Fewer vectors than
    entries make shorter codebooks; without any vector both results are empty.
    """
    columns = ["vec_id", *carried]
    kept = usable_vectors(vectors.select("embedding", *columns))
    blocks = stored(_blocks(kept, columns), "vector-blocks")
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    begin = _whole_numbers(first)
    if begin.shape[1] % parts:
        raise ValueError(f"vectors of {begin.shape[1]} components cannot be cut into {parts} equal parts")
    books = begin.reshape(len(begin), parts, begin.shape[1] // parts).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        books = _moved(blocks, books)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nearest, least = _nearest(*_read_block(batch, row), books)
                offsets = pa.array(np.arange(0, nearest.size + 1, parts), pa.int32())
                codes = pa.ListArray.from_arrays(offsets, pa.array(nearest.T.ravel(), pa.int32()))
                own = [batch.column(3 + i)[row].values for i in range(len(columns))]
                yield pa.record_batch([*own, codes, pa.array(least.sum(axis=0))], names=[*columns, "codes", "error"])

    kinds = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns)
    return blocks.mapInArrow(of_batches, f"{kinds}, codes array<int>, error bigint"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code of every embedding in hexadecimal, its error, that of its whole label, and a digest of the codebooks."""
    found, books = compress_vectors(read_corpus(spark, root, "embeddings", "vec_id", "embedding", "label"), "label")
    found = stored(found, "vector-codes")
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "own")
    code = F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
