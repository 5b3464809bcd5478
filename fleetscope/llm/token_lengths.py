"""How long documents are in tokens, and what every context limit would keep of them."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, stored

#: Rank file of the vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's makers split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of blanks from this length on are counted by themselves, as the pattern fails on very long ones.
LONG_BLANKS = 100_000
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Lengths summed up together before the sums are carried on from block to block.
BLOCK_LENGTHS = 1024


def read_vocabulary(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encoder(vocabulary: bytes, pattern: str = PATTERN) -> Callable[[str], list[int]]:
    """Turns texts into tokens, from a rank file's content."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def count_of(text: str, encode: Callable[[str], list[int]], encode_blanks: Callable[[str], list[int]]) -> int:
    """Tokens of a text; ``encode_blanks`` takes each run of very many blanks as one piece.

    The last blank before a word belongs to what follows, so runs are cut before it.
    """
    if len(text) < LONG_BLANKS:
        return len(encode(text))
    total, done = 0, 0
    for run in _BLANKS.finditer(text):
        if run.end() - run.start() >= LONG_BLANKS:
            end = run.end() - (run.end() < len(text))
            total += len(encode(text[done : run.start()])) + len(encode_blanks(text[run.start() : end]))
            done = end
    return total + len(encode(text[done:]))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; null and empty texts have none.

    ``vocabulary`` is the path of a rank file that the driver can read.
    """
    ranks = read_vocabulary(vocabulary)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, encode_blanks = encoder(ranks), encoder(ranks, r"\s+")
        for batch in batches:
            lengths = [count_of(text.as_py() or "", encode, encode_blanks) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64())], names=["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for every length that occurs, with sums over all documents at least as long.

    ``lengths`` has ``n_tokens``. Columns: ``n_tokens``; ``documents`` of exactly
    that length; ``documents_from`` and ``tokens_from``, the documents of that
    length or more and their tokens; ``quantile``, the share of documents up to
    that length; ``truncated_tokens``, what is left of the corpus if every
    document is cut to that length. An empty table gives no rows.
    """
    counted = lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counted = stored(counted, "length-counts").withColumn("block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    blocks = counted.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum(F.expr("documents * n_tokens")).alias("block_tokens")
    )
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(longer), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    suffix = counted.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.sum("documents").over(inside) + F.col("later_documents")).alias("documents_from"),
        (F.sum(F.expr("documents * n_tokens")).over(inside) + F.col("later_tokens")).alias("tokens_from"),
        "all_documents",
        "all_tokens",
    )
    return suffix.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        F.expr("(all_documents - documents_from + documents) / all_documents").alias("quantile"),
        F.expr("all_tokens - tokens_from + n_tokens * documents_from").alias("truncated_tokens"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What each context limit keeps: ``limit``, ``documents_cut`` and ``truncated_tokens``.

    ``histogram`` comes from ``length_histogram``; a limit need not be a length
    that occurs.
    """
    asked = histogram.withColumn("limit", F.explode(F.array(*(F.lit(n).cast("bigint") for n in limits))))
    longer = F.col("n_tokens") > F.col("limit")
    return asked.groupBy("limit").agg(
        F.coalesce(F.sum(F.when(longer, F.col("documents"))), F.lit(0)).alias("documents_cut"),
        F.sum(F.expr("documents * least(n_tokens, limit)")).alias("truncated_tokens"),
    )


def document_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Length histogram of the whole corpus, with what every context limit keeps."""
    return length_histogram(count_tokens(read_corpus(spark, root, "documents", "doc_id", "text")))
