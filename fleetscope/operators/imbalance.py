"""Class imbalance: class weights, per-row weights and SMOTE oversampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHT_METHODS = ("balanced", "inverse_frequency", "log")
#: Halvings of the widest dimension that the neighbour search tells apart.
GRID_LEVELS = 24


def class_weights(labelled: DataFrame, label: str = "label", method: str | None = None) -> DataFrame:
    """Weights per label by ``balanced``, ``inverse_frequency`` and ``log``.

    ``balanced`` is ``n / (C n_c)``; the other two are ``1 / n_c`` and
    ``1 / ln(n_c + 1)`` scaled to sum to 1. Counting is one aggregate; the
    per-label table has as many rows as labels.
    """
    methods = WEIGHT_METHODS if method is None else (method,)
    for m in methods:
        if m not in WEIGHT_METHODS:
            raise ValueError(f"unknown class weight method: {m!r}")
    counts = labelled.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_c"))
    every = Window.partitionBy(F.lit(0))
    n = F.sum("n_c").over(every)
    classes = F.count(F.lit(1)).over(every)
    inv = F.lit(1.0) / F.col("n_c")
    lg = F.lit(1.0) / F.log(F.col("n_c") + 1)
    formulas = {
        "balanced": n / (classes * F.col("n_c")),
        "inverse_frequency": inv / F.sum(inv).over(every),
        "log": lg / F.sum(lg).over(every),
    }
    wide = counts.select(F.col("label").cast("int").alias("label"),
                         *[formulas[m].alias(f"_w_{m}") for m in methods])
    rows = F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(f"_w_{m}").alias("weight")) for m in methods
    ]))
    return wide.select("label", rows).select("method", "label", "weight")


def sample_weights(labelled: DataFrame, label: str = "label", method: str = "balanced") -> DataFrame:
    """Attach each row's class weight (a per-label table, broadcast)."""
    w = class_weights(labelled, label, method).select(F.col("label").alias("_l"), "weight")
    return labelled.join(F.broadcast(w), F.col(label) == F.col("_l")).drop("_l")


def smote(
    labelled: DataFrame,
    label: str = "label",
    features: str = "features",
    sampling_strategy: float = 0.5,
    k: int = 5,
    seed: int = 42,
    minority: int = 1,
) -> DataFrame:
    """Synthetic minority rows on segments to nearest minority neighbours.

    Appends ``max(0, floor(sampling_strategy * M - m))`` rows, spread evenly
    over minority points (each point seeds ``floor(s / m)`` or one more). A
    synthetic row is ``x + u (y - x)`` with ``y`` drawn from ``x``'s ``k``
    nearest other minority points and ``u`` in [0, 1), both from hashes of the
    seed and the point's rank in the order of all minority points. The same
    seed therefore gives the same rows, however the input is partitioned.
    """
    sizes = labelled.groupBy(F.col(label) == minority).count().collect()
    m = sum(r["count"] for r in sizes if r[0])
    big = sum(r["count"] for r in sizes if not r[0])
    s = max(0, math.floor(sampling_strategy * big - m))
    base = labelled.select(F.col(features).alias("features"), F.col(label).cast("int").alias("label"),
                           F.lit(False).alias("synthetic"))
    if s == 0:
        return base
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, got {m}")
    pts = _ranked(labelled.filter(F.col(label) == minority).select(F.col(features).alias("v"))).checkpoint(eager=True)
    per, extra = divmod(s, m)
    quota = F.expr(f"{per} + ((pid + 1) * {extra} DIV {m}) - (pid * {extra} DIV {m})")
    draws = pts.withColumn("_q", quota).filter("_q > 0").select(
        "pid", "v", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_q"))).alias("_j"))
    draws = draws.withColumns({
        "rank": (F.pmod(F.xxhash64(F.lit(seed), "pid", "_j", F.lit(1)), F.lit(k)) + 1).cast("int"),
        "_u": F.pmod(F.xxhash64(F.lit(seed), "pid", "_j", F.lit(2)), F.lit(1 << 53)).cast("double")
        / F.lit(float(1 << 53)),
    })
    syn = draws.join(knn_exact(pts, k), ["pid", "rank"]).select(
        F.zip_with("v", "nv", lambda a, b: a + F.col("_u") * (b - a)).alias("features"),
        F.lit(minority).cast("int").alias("label"), F.lit(True).alias("synthetic"))
    return base.unionByName(syn)


def _ranked(pts: DataFrame) -> DataFrame:
    """Number the points ``v`` from 0 in their sort order (``pid``), without a one-task window."""
    placed = pts.orderBy("v").withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", 33)
    # One row per partition: bounded, broadcast.
    sizes = placed.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_p", part).join(F.broadcast(starts), "_p").select(
        (F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("pid"), "v")


def knn_exact(pts: DataFrame, k: int) -> DataFrame:
    """Exact k nearest other points for every point ``(pid, v)``, by grid search.

    Equal points are searched once, with their number of copies. Cells of a grid
    are halved again and again. A few points of the finest cell around a point
    that still has enough of them bound how far its ``k`` nearest can be; it then
    meets only the points in cells that this distance reaches, on a grid as coarse
    as the distance. The latter grid cuts the (at most) three widest dimensions.
    Returns ``pid, rank, nv``; ties go to the smaller vector.
    """
    different = pts.groupBy("v").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    if different.agg(F.sum("n")).first()[0] <= k:
        raise ValueError(f"{k} neighbours need at least {k + 1} points")
    spans = different.select(F.posexplode("v").alias("d", "x")).groupBy("d").agg(
        (F.max("x") - F.min("x")).alias("span")).orderBy(F.desc("span"), "d").collect()
    widest = spans[0]["span"] or 1.0
    gap = F.sqrt(F.aggregate(F.zip_with("v", "nv", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x))
    reach = _reach(different.select("v"), k, widest, widest * 1.001 * math.sqrt(len(spans)))

    level = F.least(F.greatest(F.floor(F.log2(F.lit(widest) / F.col("reach"))), F.lit(0)), F.lit(GRID_LEVELS))
    reach = reach.withColumn("level", level.cast("int")).checkpoint(eager=True)
    # At most GRID_LEVELS + 1 numbers.
    levels = [r["level"] for r in reach.select("level").distinct().collect()]
    size = F.lit(widest) / F.pow(F.lit(2.0), "level")
    cut = [r["d"] for r in spans[:3]]
    asked, held = reach, different.select(F.col("v").alias("nv"), "n", F.explode(F.array(*map(F.lit, levels))).alias("level"))
    for i, d in enumerate(cut):
        x, far = F.col("v")[d], F.col("reach") * (1 + 1e-9)
        asked = asked.withColumn(f"c{i}", F.explode(F.sequence(F.floor((x - far) / size), F.floor((x + far) / size))))
        held = held.withColumn(f"c{i}", F.floor(F.col("nv")[d] / size))
    near = asked.join(held, ["level", *(f"c{i}" for i in range(len(cut)))]).withColumn("dist", gap)
    nearest = Window.partitionBy("v").orderBy("dist", "nv")
    top = near.filter(F.col("dist") <= F.col("reach")).withColumn("_r", F.row_number().over(nearest)).filter(F.col("_r") <= k + 1)
    others = F.flatten(F.transform("near", lambda p: F.array_repeat(
        p["nv"], F.least(p["n"] - F.when(p["nv"] == F.col("v"), 1).otherwise(0), F.lit(k)).cast("int"))))
    found = top.groupBy("v").agg(F.sort_array(F.collect_list(F.struct("dist", "nv", "n"))).alias("near"))
    return pts.join(found.select("v", F.slice(others, 1, k).alias("others")), "v").select(
        "pid", F.posexplode("others").alias("_at", "nv")).select("pid", (F.col("_at") + 1).alias("rank"), "nv")


def _reach(points: DataFrame, k: int, widest: float, farthest: float) -> DataFrame:
    """For each different point ``v``, a distance within which ``k`` others lie for certain.

    Every cell names a few of its points, one for each value of a checksum. The
    finest cell of a point that names more than ``k`` gives the distance; where
    none does, it is ``farthest``.
    """
    named = 4 * (k + 1)
    cells = points.select("v", F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS))).alias("level")).withColumn(
        "cell", F.transform("v", lambda x: F.floor(x * F.pow(F.lit(2.0), "level") / F.lit(widest))))
    slots = cells.groupBy("level", "cell", F.pmod(F.xxhash64("v"), F.lit(named)).alias("slot")).agg(F.min("v").alias("nv"))
    full = slots.groupBy("level", "cell").agg(F.collect_list("nv").alias("some")).filter(F.size("some") > k)
    finest = cells.join(full, ["level", "cell"]).groupBy("v").agg(F.max_by("some", "level").alias("some"))
    gaps = F.array_sort(F.transform(F.filter("some", lambda y: y != F.col("v")), lambda y: F.sqrt(F.aggregate(
        F.zip_with("v", y, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x))))
    return points.join(finest.select("v", gaps[k - 1].alias("reach")), "v", "left").withColumn(
        "reach", F.coalesce("reach", F.lit(farthest)))
