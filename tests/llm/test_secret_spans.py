"""Secret spans on invented texts. All credentials here are made up for the tests."""

import random
import re
from hashlib import md5, sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fleetscope.llm import secret_spans
from fleetscope.llm.corpus import set_up
from fleetscope.llm.secret_spans import BUCKETS, Tagger, pieces_of

WORDS = "the river runs under old bridges and über café walls near 1999 or 24 towns, (see maps) - then on.".split()


def made_key(seed, size=40):
    return md5(str(seed).encode()).hexdigest().ljust(size, "7")[:size]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    made = [say(rng.choice([4, 40, 120])) for _ in range(150)]
    made += [f'{say(30)} token = "{made_key(i)}" {say(20)}' for i in range(60)]
    made += [f"é {say(9)} API_KEY: '{made_key(i, 9)}'\nPasswd={i}{i} secret : short Password:x token: token: abcdefgh" for i in range(9)]
    made += ["AKIA" + "Q7" * 9 + " AKIAQ7 " + made_key(1, 23) + " x" + made_key(2, 24), "ſecret=abcdefgh", "", " \n", None, say(30_000)]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    set_up(spark)
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, spans string, tags int")


@pytest.fixture(scope="module")
def tagger(docs):
    return secret_spans.learn_tagger(docs)


def plain_matches(text):
    found = []
    name = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    for m in re.finditer(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, "assign", m.end())] * (len(m[1]) >= 6)
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_all_matches_of_the_patterns_are_found(docs, texts, tagger):
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans.find_secrets(docs, tagger).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        assert [s for s in found[i] if s[0] != "tagged"] == plain_matches(text or ""), text
        assert found[i] == sorted(found[i], key=lambda s: s[1])


def test_tagger_finds_other_names_and_alphabets_and_leaves_prose_alone(spark, tagger):
    rng = random.Random(7)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    keys = [made_key(i + 500).upper() for i in range(20)]
    rows = [(i, f"ça {say(12)} credential = \"{key}\" {say(12)}") for i, key in enumerate(keys)]
    rows += [(100 + i, say(80)) for i in range(40)]
    found = {r.doc_id: r.spans for r in secret_spans.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()}
    assert sum(any(text[s.start : s.end] == key for s in found[i]) for (i, text), key in zip(rows, keys)) >= 18
    assert sum(bool(found[100 + i]) for i in range(40)) == 0


def test_tags_are_the_best_of_all(texts):
    rng = np.random.default_rng(1)
    tagger = Tagger(rng.normal(0, 1, (BUCKETS, 3)).astype(np.float32), rng.normal(0, 1.5, (3, 3)))
    short = [" ".join(texts[i].split()[:5]) for i in range(12)] + ["", "word"]
    pieces = pieces_of(pa.array([t.encode() for t in short], pa.binary()))
    tags = tagger.tags(pieces)
    for row in range(len(short)):
        own = pieces.row == row
        score = sum(tagger.weights[c] for c in pieces.features[own].T) if own.any() else np.zeros((0, 3))
        value = lambda y: sum(score[i, t] for i, t in enumerate(y)) + sum(tagger.moves[a, b] for a, b in zip(y, y[1:]))
        best = max(product(range(3), repeat=int(own.sum())), key=value)
        assert value(tags[own].tolist()) == pytest.approx(value(best))


def test_slope_is_that_of_the_likelihood():
    rng = np.random.default_rng(2)
    n, features = secret_spans.WINDOW, rng.integers(1, 4, (2, secret_spans.WINDOW, 3)).astype(np.uint16)
    tags = rng.integers(0, 3, (2, n))
    weights, moves = np.zeros((BUCKETS, 3)), rng.normal(0, 1, (3, 3))
    weights[:4] = rng.normal(0, 1, (4, 3))

    def likelihood():
        total = 0.0
        for own, y in zip(features, tags):
            score = weights[own].sum(axis=1)
            ways = score[0]
            for i in range(1, n):
                ways = np.log(np.exp(ways[:, None] + moves).sum(axis=0)) + score[i]
            total += score[range(n), y].sum() + moves[y[:-1], y[1:]].sum() - np.log(np.exp(ways).sum())
        return total

    found = secret_spans._slope(Tagger(weights, moves), features, tags)
    for table, slope in zip((weights, moves), found):
        for cell in ((0, 1), (1, 0), (2, 2)):
            table[cell] += 1e-4
            high = likelihood()
            table[cell] -= 2e-4
            assert slope[cell] == pytest.approx((high - likelihood()) / 2e-4, abs=1e-3)
            table[cell] += 1e-4


def test_registered_form_counts_and_spells_out_spans(spark, docs, texts, scratch):
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    rows = secret_spans.document_secrets(spark, scratch).collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = plain_matches(texts[r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in known) for kind in ("assign", "access", "hex"))
        spelled = [f"{kind}:{start}:{end}" for kind, start, end in known]
        assert r.base_sha256 == sha256(",".join(spelled).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged")] == spelled


def test_without_secrets_nothing_is_tagged(spark, scratch):
    set_up(spark)
    rows = [(1, "plain words 12345 and more"), (2, None), (2, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    none = sha256(b"").hexdigest()
    assert sorted(map(tuple, secret_spans.document_secrets(spark, scratch).collect())) == [(i, 0, 0, 0, none, "") for i in (1, 2, 2)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_spans.find_secrets(empty, secret_spans.learn_tagger(empty)).collect() == []
