"""Cut passages that the corpus already has at an earlier place.

Windows of 20 words are compared exactly. Consecutive windows that share a
minimiser, the least hash of the short word runs inside a window, travel
together as one string to the bucket of that minimiser. Equal windows have
equal minimisers, so they meet there. A minimiser found once in the whole
corpus cannot belong to a repeat; its text stays where it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.corpus import read_corpus, side_packed, side_unpacked
from fleetscope.llm.words import hashed_words, runs_of, slices, sliding_min

WINDOW_WORDS = 20
MINIMISER_WORDS = 6
#: Strings in one bucket; a minimiser with more is dealt over several.
BUCKET_STRINGS = 10_000
#: Windows in one string, which only one word said over and over can reach.
STRING_WINDOWS = 1_000

_HIGH = np.uint64(0xFFFFFFFF00000000)

RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType()),
    ]
)


def _minimiser_runs(docs: DataFrame, window: int, part: int) -> DataFrame:
    """Runs of consecutive windows with one minimiser.

    Tells where each starts, how many windows it has and at how many places of
    the run the minimiser stands: at several where a text repeats itself.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in slices(batch.column(1)):
                hashes, row = hashed_words(texts)
                parts = runs_of(hashes, part)
                # High halves decide which part is least; among equals, the low halves take the leftmost.
                ranked = (parts & _HIGH) | np.arange(len(parts), dtype=np.uint64)
                place = sliding_min(ranked, window - part + 1) & ~_HIGH
                if not len(place):
                    continue
                whole = np.flatnonzero(row[: len(place)] == row[window - 1 :])
                place, row_of = place[whole].astype(np.int64), row[whole]
                least, word = parts[place], whole - np.searchsorted(row, row_of)
                new = np.ones(len(whole), dtype=bool)
                new[1:] = (least[1:] != least[:-1]) | (row_of[1:] != row_of[:-1]) | (word[1:] % STRING_WINDOWS == 0)
                moved = new.copy()
                moved[1:] |= place[1:] != place[:-1]
                at = np.flatnonzero(new)
                if not len(at):
                    continue
                yield pa.record_batch(
                    [
                        pa.array(least[at].view(np.int64)),
                        batch.column(0).take(pa.array(row_of[at] + first_row)),
                        pa.array(word[at].astype(np.int32)),
                        pa.array(np.diff(np.append(at, len(whole))).astype(np.int32)),
                        pa.array(np.add.reduceat(moved, at, dtype=np.int32)),
                    ],
                    names=["minimiser", "doc_id", "word", "windows", "places"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        of_batches, f"minimiser bigint, doc_id {kind}, word int, windows int, places int"
    )


def _packed(docs: DataFrame, runs: DataFrame, window: int, bucket_strings: int) -> DataFrame:
    """The words of each run as one string, with the bucket it goes to."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("word", "windows", "minimiser", "found")).alias("_runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            columns = (batch.column(names.index(n)) for n in ("doc_id", "text", "_runs"))
            out: list[list] = [[], [], [], [], [], []]
            for doc_id, text, runs_here in zip(*columns):
                if not runs_here.is_valid or not text.is_valid:
                    continue
                words, doc = text.as_py().encode().split(), doc_id.as_py()
                for run in runs_here.as_py():
                    word = run["word"]
                    part = zlib.crc32(f"{doc} {word}".encode()) % -(-run["found"] // bucket_strings)
                    packed = b" ".join(words[word : word + run["windows"] + window - 1])
                    for column, value in zip(out, (run["minimiser"], part, doc, word, packed, run["found"] > bucket_strings)):
                        column.append(value)
            types = (pa.int64(), pa.int64(), batch.schema.field("doc_id").type, pa.int32(), pa.binary(), pa.bool_())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(out, types)],
                names=["minimiser", "part", "doc_id", "word", "packed", "dealt"],
            )

    return docs.join(listed, "doc_id", "left").mapInArrow(
        of_batches, f"minimiser bigint, part bigint, doc_id {kind}, word int, packed binary, dealt boolean"
    )


def _seen_before(packed: DataFrame, window: int) -> DataFrame:
    """Word ranges covered by windows that have come before.

    Each bucket is read in order of place, so a window that is already known
    repeats an earlier one. A minimiser dealt over several buckets has its first
    finds of each compared once more, by the window itself: a window has one
    such row for each bucket at most.
    """
    kind = packed.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known, whole = None, {}, {}
        for batch in batches:
            out: list[list] = [[], [], [], []]

            def add(*values: object) -> None:
                for column, value in zip(out, values):
                    column.append(value)

            for minimiser, part, doc, word, text, dealt in zip(*(c.to_pylist() for c in batch.columns)):
                if (minimiser, part) != bucket:
                    bucket, known, whole = (minimiser, part), {}, {}
                words = text.split(b" ")
                n = len(words) - window + 1
                if whole.setdefault(text, (doc, word)) != (doc, word):
                    add(doc, word, word + n + window - 1, None)
                    continue
                begin = end = None
                for i in range(n):
                    key = b" ".join(words[i : i + window])
                    if known.setdefault(key, (doc, word + i)) == (doc, word + i):
                        if dealt:
                            add(doc, word + i, word + i + window, key)
                    elif end is not None and end + 1 == i:
                        end = i
                    else:
                        if begin is not None:
                            add(doc, word + begin, word + end + window, None)
                        begin = end = i
                if begin is not None:
                    add(doc, word + begin, word + end + window, None)
            types = (batch.schema.field("doc_id").type, pa.int32(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, types)], names=["doc_id", "begin", "end", "first"])

    in_order = packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part", "doc_id", "word")
    return in_order.mapInArrow(of_batches, f"doc_id {kind}, begin int, end int, first binary")


def _ranges_to_cut(seen: DataFrame) -> DataFrame:
    """For each document, the word ranges that repeat an earlier place."""
    apart = F.when(F.col("first").isNull(), F.xxhash64("doc_id", "begin"))
    finds = Window.partitionBy("first", apart).orderBy("doc_id", "begin")
    repeats = seen.withColumn("find", F.dense_rank().over(finds)).where("first IS NULL OR find > 1")
    return repeats.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


def _cut(text: str, ranges: list[dict]) -> tuple[int, int, str]:
    """Words, words removed and the kept words joined by one space."""
    words = text.encode().split()
    n_words = len(words)
    if ranges:
        kept = np.ones(n_words, dtype=bool)
        for r in ranges:
            kept[r["begin"] : r["end"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return n_words, n_words - len(words), b" ".join(words).decode()


def cut_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bucket_strings: int = BUCKET_STRINGS
) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means a smaller ``doc_id``, or a smaller place in the same document.
    Windows are judged on the input, not on what is left of it. Every row of
    ``docs`` returns with all its columns, then ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space), which replace columns of
    the same names. A null text has no words and an empty ``kept_text``; texts
    shorter than a window lose nothing, nor do rows without a ``doc_id``. Rows
    that repeat a ``doc_id`` and its text count as one document.
    """
    part = min(MINIMISER_WORDS, window_words)
    rows = side_packed(docs, "doc_id", "text")
    runs = _minimiser_runs(docs, window_words, part)
    found = runs.groupBy("minimiser").agg(F.sum("places").alias("found")).where("found > 1")
    seen = _seen_before(_packed(rows, runs.join(found, "minimiser"), window_words, bucket_strings), window_words)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts, ranges = (batch.column(names.index(n)) for n in ("text", "ranges"))
            cut = [_cut(t.as_py() or "", r.as_py()) for t, r in zip(texts, ranges)]
            n_words, n_removed, kept = zip(*cut) if cut else ((), (), ())
            carried = [batch.column(i) for i, n in enumerate(names) if n != "ranges"]
            yield pa.record_batch(
                [*carried, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*(n for n in names if n != "ranges"), *RESULT.names],
            )

    done = rows.join(_ranges_to_cut(seen), "doc_id", "left").mapInArrow(
        of_batches, T.StructType([*rows.schema.fields, *RESULT.fields])
    )
    return side_unpacked(done, docs.columns, *RESULT.names)


def repeat_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what is kept."""
    cut = cut_repeats(read_corpus(spark, root, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
