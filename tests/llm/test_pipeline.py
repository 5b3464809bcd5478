"""Every stage on made-up documents with missing, repeated and clashing ids, and the whole run."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm.corpus import set_up
from tests.llm.test_corpus_operators import WORDS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, others int"
ITEM = "which of these seven made up rivers runs through the old town of upper lower middle nowhere"


def prose(rng, n):
    """Lines of ordinary sentences."""
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(10)).capitalize() + "." for _ in range(n // 10))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    set_up(spark)
    rng = random.Random(9)
    shared = " ".join(prose(rng, 60).split())
    texts = {name: prose(rng, 120) for name in ("a", "b", "c", "d", "e", "f", "g")}
    texts |= {"first": f"{shared} {prose(rng, 80)}", "again": f"{prose(rng, 80)} {shared}", "leak": f"{prose(rng, 80)}\n{ITEM}.\n{prose(rng, 60)}"}
    ids = {"a": 1, "b": 2, "c": 2, "d": None, "e": None, "f": 7, "g": 7, "first": 3, "again": None, "leak": None}
    rows = [(i, texts[name], "en", "s", len(texts[name]), name, 1) for name, i in ids.items()]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("i1", ITEM)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, shared


def by_key(rows):
    found = {r.key: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_stages_tell_rows_apart_by_id_and_text(spark, tables):
    root, texts, shared = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    cut = by_key(corpus_pipeline.cut_repeated_passages(spark, docs, root).collect())
    assert set(cut) == set(texts)
    assert cut["again"].text == " ".join(texts["again"].removesuffix(shared).split())
    assert all(cut[k].text == t for k, t in texts.items() if k != "again")

    clean = by_key(corpus_pipeline.remove_benchmark_leaks(spark, docs, root).collect())
    assert set(clean) == set(texts) - {"leak"}

    twice = docs.unionByName(docs.where("key = 'a'"))
    weighed = corpus_pipeline.weigh_languages(spark, twice, root).collect()
    assert sorted((r.key, r.n_tokens) for r in weighed) == sorted((k, len(texts[k].split())) for k in [*texts, "a"])


def test_whole_run_and_empty_tables(spark, tables):
    root, texts, _ = tables
    kept = by_key(corpus_pipeline.run(spark, root).collect())
    assert set(kept) == set(texts) - {"leak"}
    assert {r.doc_id for r in kept.values()} == {1, 2, 3, 7, None} and all(r.rate > 0 for r in kept.values())
    none = spark.read.parquet(f"{root}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).collect() == []


def test_kept_rows_are_not_gathered_on_the_driver(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "another one")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
