"""Hand-computed values for the metric, weighting and resampling operators."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleetscope.operators import imbalance


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-9)


def _labelled_970_30(spark, dim=10):
    import random

    rnd = random.Random(7)
    rows = [([rnd.gauss(0, 1) for _ in range(dim)], 0) for _ in range(970)]
    rows += [([rnd.gauss(2, 1) for _ in range(dim)], 1) for _ in range(30)]
    return spark.createDataFrame(rows, "features array<double>, label int")


def test_class_weights(spark):
    w = {(r["method"], r["label"]): r["weight"]
         for r in imbalance.class_weights(_labelled_970_30(spark)).collect()}
    assert w[("balanced", 0)] == approx(0.515464, 1e-5)
    assert w[("balanced", 1)] == approx(16.666667, 1e-6)
    assert w[("inverse_frequency", 0)] == approx(0.03, 1e-6)
    assert w[("inverse_frequency", 1)] == approx(0.97, 1e-6)
    assert w[("log", 0)] == approx(0.332999, 1e-5)
    assert w[("log", 1)] == approx(0.667001, 1e-5)
    with pytest.raises(ValueError):
        imbalance.class_weights(_labelled_970_30(spark), method="median")


def test_smote_adds_expected_rows_on_segments(spark):
    df = _labelled_970_30(spark)
    out = imbalance.smote(df, seed=1)
    syn = out.filter("synthetic")
    assert syn.count() == 455
    assert out.filter(~F.col("synthetic")).count() == 1000
    assert syn.filter(F.col("label") != 1).count() == 0
    # Same seed, same rows.
    again = imbalance.smote(df, seed=1).filter("synthetic")
    assert again.exceptAll(syn).count() == 0


def test_smote_needs_enough_minority_rows(spark):
    rows = [([float(i)], 0) for i in range(20)] + [([float(i)], 1) for i in range(3)]
    df = spark.createDataFrame(rows, "features array<double>, label int")
    with pytest.raises(ValueError):
        imbalance.smote(df, k=5).count()


def test_knn_exact_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    pts = [(i, [rnd.random(), rnd.random() * 5, rnd.random()]) for i in range(150)]
    pts += [(150, [0.5, 0.5, 0.5]), (151, [0.5, 0.5, 0.5])]  # duplicate points
    df = spark.createDataFrame(pts, "pid long, v array<double>")
    got = {(r["pid"], r["rank"]): r["nv"] for r in imbalance.knn_exact(df, 4).collect()}

    def d(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5

    for pid, v in pts:
        dists = sorted(d(v, w) for q, w in pts if q != pid)[:4]
        mine = sorted(d(v, got[(pid, k)]) for k in range(1, 5))
        assert mine == pytest.approx(dists, abs=1e-12)


def test_smote_rows_do_not_depend_on_partitions_or_copies(spark):
    # Made-up points on very different scales, a third of the minority being copies of one point.
    rows = [([(i * 37 % 101) / 101, (i * 53 % 97) / 97, float(i * 29 % 89)], int(i % 10 == 0)) for i in range(900)]
    rows += [([0.5, 0.5, 50.0], 1)] * 40
    df = spark.createDataFrame(rows, "features array<double>, label int")
    runs = [sorted(r.features for r in imbalance.smote(df.repartition(n)).where("synthetic").collect()) for n in (1, 7)]
    assert runs[0] == runs[1] and len(runs[0]) == 810 // 2 - 130
