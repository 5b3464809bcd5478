"""Vector codes against a plain version in whole numbers, on made-up vectors."""

import random
from math import floor, isfinite

import pytest

from fleetscope.llm import vector_codes
from fleetscope.llm.corpus import set_up

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, dictionary int"


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, and code and error of every vector, one number at a time."""
    kept = sorted((i, [floor(4096 * x) for x in v]) for i, v in vectors)
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v in kept:
                members[nearest(cut(v, p), book)[0]].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = [[nearest(cut(v, p), books[p]) for p in range(parts)] for _, v in kept]
    return books, sorted((i, [c for c, _ in f], sum(e for _, e in f)) for (i, _), f in zip(kept, found))


@pytest.mark.parametrize("parts, entries, rounds", [(4, 5, 3), (2, 60, 1)])
def test_codes_are_those_of_plain_arithmetic(spark, parts, entries, rounds):
    set_up(spark)
    rng = random.Random(3)
    made = [[round(rng.gauss(0, 0.2), 3) for _ in range(8)] for _ in range(30)]
    made += made[:8] + [[0.0] * 8, [-0.0001] * 8, [0.25, 0.5] * 4]
    rows = [(i % 37, v, i % 3 or None, "x", 1) for i, v in enumerate(made)]
    odd = [None, [], [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] * 8, [0.5] * 4]
    vectors = spark.createDataFrame(rows + [(100 + i, v, 0, "x", 1) for i, v in enumerate(odd)], SCHEMA)
    usable = [(r["vec_id"], r["embedding"]) for r in vectors.collect() if r["embedding"] and len(r["embedding"]) == 8]
    usable = [(i, v) for i, v in usable if all(x is not None and isfinite(x) for x in v)]

    found, books = vector_codes.compress_vectors(vectors.repartition(3), "label", parts=parts, entries=entries, rounds=rounds)
    plain_books, plain = plain_codes(usable, parts, entries, rounds)
    assert books.tolist() == plain_books
    assert sorted((r.vec_id, r.codes, r.error) for r in found.collect()) == plain
    assert sorted((r.vec_id, r.label or 0) for r in found.collect()) == sorted((r[0], r[2] or 0) for r in rows)


def test_no_vectors_give_no_codes(spark):
    set_up(spark)
    for rows in ([], [(1, None, 1, "x", 1)]):
        found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert found.collect() == [] and books.size == 0


def test_registered_form_sums_errors_by_label(spark, scratch):
    vectors = [(i, [0.01 * ((i * k) % 7) for k in range(16)], None if i % 2 else i % 3) for i in range(40)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    rows = vector_codes.embedding_codes(spark, scratch).collect()
    label = {i: x for i, _, x in vectors}
    for r in rows:
        assert r.label_error == sum(o.error for o in rows if label[o.vec_id] == label[r.vec_id])
        assert len(r.code) == 16 and int(r.code, 16) >= 0
    assert len(rows) == 40 and {len(r.codebooks_sha256) for r in rows} == {64}
