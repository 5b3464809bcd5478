"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import connected
from fleetscope.llm.corpus import read_corpus, spread, stored

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints under one key up to which each is compared with each.
COMPARED_PER_KEY = 1000

_BLOCK = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACES = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of one text, as a signed number.

    A bit is 1 if it is set in over half of the shingles' hashes; a text
    without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros((8, 256), dtype=np.int64)
    for i in range(0, len(shingles), _BLOCK):
        values = np.array([hashed(s, SEED) for s in shingles[i : i + _BLOCK]], dtype=">u8")
        places = values.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
        set_bits += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    majority = 2 * (set_bits @ _BITS_OF_BYTE).ravel() > len(shingles)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit number) of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        of_batches, f"doc_id {kind}, fingerprint bigint"
    )


def _one_wildcard_keys(prints: DataFrame) -> DataFrame:
    """A key for each half of a fingerprint and each bit of it that is left out.

    Of two differing bits, one half holds one at most; leaving that one out, the
    halves are equal.
    """
    half = F.expr("if(bit < 32, fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))")
    left_out = F.expr("~shiftleft(1L, bit % 32)")
    return prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fingerprint", (F.expr("shiftleft(cast(bit as bigint), 32)").bitwiseOR(half.bitwiseAND(left_out))).alias("key")
    )


def _links_by_two_wildcards(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that are equal but for two left-out bits.

    A fingerprint has 2,016 keys here, but at most four fingerprints share one,
    however many are alike.
    """
    pairs = "flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), j -> struct(i, j))))"
    keyed = prints.select("fingerprint", F.explode(F.expr(pairs)).alias("out")).select(
        "fingerprint",
        "out",
        F.expr("fingerprint & ~shiftleft(1L, out.i) & ~shiftleft(1L, out.j)").alias("rest"),
    )
    groups = keyed.groupBy("out", "rest").agg(F.collect_set("fingerprint").alias("alike")).where("size(alike) > 1")
    return groups.select(F.array_min("alike").alias("a"), F.explode("alike").alias("b")).where("a != b").distinct()


def near_links(prints: DataFrame, compared_per_key: int = COMPARED_PER_KEY) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints with two or fewer differing bits.

    ``prints`` has distinct values in ``fingerprint``. Fingerprints that share a
    key with one bit left out are compared with each other. Where a key holds
    more than ``compared_per_key`` of them, they are linked by keys with two bits
    left out instead, which needs no comparisons: links then run through one
    fingerprint of each set of equals, which joins the same components.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _one_wildcard_keys(prints.repartition(tasks, "fingerprint"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(spread(sizes), "key"), "shared-keys")
    few = shared.where(F.col("size") <= compared_per_key)
    near = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(spread(few.select("key", F.col("fingerprint").alias("b"))), "key")
        .where("a < b AND bit_count(a ^ b) <= 2")
        .select("a", "b")
    )
    many = shared.where(F.col("size") > compared_per_key).select("fingerprint").distinct()
    return near.unionByName(_links_by_two_wildcards(many)).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, compared_per_key: int = COMPARED_PER_KEY
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of two or fewer bits.

    Returns ``doc_id``, ``fingerprint`` (a 64-bit number) and ``component_id``,
    the least ``doc_id`` of the group. Every document has a row; repeated rows
    stay repeated. Null, empty and blank texts have fingerprint 0 and form a
    group with others near 0. Other columns of ``docs`` are not used.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_doc"))
    groups = connected(near_links(prints.select("fingerprint"), compared_per_key))
    grouped = prints.join(spread(groups.withColumnRenamed("node", "fingerprint")), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = grouped.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    named = grouped.join(spread(least), "component").select("fingerprint", "component_id")
    return marked.join(spread(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with the fingerprint in hexadecimal."""
    groups = near_duplicates(read_corpus(spark, root, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
