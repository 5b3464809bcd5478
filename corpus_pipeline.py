"""Clean a corpus of documents and weigh it for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept. All but the last return the columns of ``docs``.

Rows are told apart by their id and their text. So rows without an id, and different
texts with one id, are separate documents in every stage; rows that are equal in both
are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.corpus import read_corpus, set_up, side_packed, side_unpacked, spread, stored
from fleetscope.llm.leaks import find_leaks
from fleetscope.llm.line_rules import clean_by_line
from fleetscope.llm.mixing import LANGUAGE_WEIGHTS, mixing_rates
from fleetscope.llm.repeats import cut_repeats
from fleetscope.llm.simhash import near_duplicates


def _with_new_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents again after ``text`` has changed."""
    docs = side_unpacked(df, columns)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs


def _row_key() -> Column:
    """What tells a row from others; in the order of ids, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much text."""
    set_up(spark)
    cleaned = clean_by_line(side_packed(docs, "text")).where("kept")
    return _with_new_text(cleaned.select(F.col("clean_text").alias("text"), "others"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the least id.

    Rows without an id are compared like all others and kept if no row of their
    group has one. Rows that share an id but not their text count as different
    documents; of rows that share both, one can stay.
    """
    set_up(spark)
    key = _row_key()
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id <=> component_id").groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows"))
    first, keyed = stored(first, "first-of-groups"), docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    once = keyed.join(spread(first.where("rows = 1")), "key", "left_semi")
    repeated = keyed.join(spread(first.where("rows > 1")), "key", "left_semi").dropDuplicates(["key"])
    return once.unionByName(repeated).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents that lose all their words go."""
    set_up(spark)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    cut = cut_repeats(docs.select(_row_key().alias("doc_id"), "text", others.alias("others"))).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_new_text(cut.select(text.alias("text"), "others"), docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), read_corpus(spark, sf_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select(F.col("doc_id").alias("leaking")).distinct(), key == F.col("leaking"), "left_anti")


def weigh_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the rate at which to take each document, with its tokens and language parts."""
    set_up(spark)
    keyed = docs.select(_row_key().alias("doc_id"), "text", F.col("lang").alias("domain"))
    rates = mixing_rates(keyed, keyed, LANGUAGE_WEIGHTS).withColumnRenamed("doc_id", "key")
    equal = keyed.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows")).where("rows > 1")
    rates = rates.join(equal, "key", "left").withColumn("n_tokens", F.expr("n_tokens div coalesce(rows, 1)")).drop("rows")
    results = [c for c in rates.columns if c != "key"]
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in results)).alias("row")
    return docs.select(_row_key().alias("key"), row).join(rates, "key").select("row.*", *results)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("language mix", weigh_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weighted training corpus made from ``documents``; each stage reads what the last one wrote."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
