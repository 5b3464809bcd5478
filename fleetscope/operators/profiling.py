"""Profiling tables of raw telemetry: the numbers behind exploratory plots.

Profiles read the table as delivered: every row counts, repeats included,
and NaN counts as NULL. Per-measure statistics are computed for all measures
in one pass by turning rows into ``(measure, value)`` pairs, so a profile of
four measures is one scan and one small shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.columns import day_of_week, round_half
from fleetscope.functions.ordered import exact_quantiles
from fleetscope.operators.readings import clean_metrics
from fleetscope.schemas import MEASURES

DESCRIBED = MEASURES + ("scale_event",)


def _long(df: DataFrame, cols, extra: list[str] | None = None) -> DataFrame:
    """Unpivot ``cols`` into ``(measure, value)`` rows with non-null values."""
    extra = extra or []
    pairs = F.inline(
        F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
            for c in cols
        ])
    )
    return df.select(*extra, pairs).filter(F.col("value").isNotNull())


def describe_metrics(raw: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column, also of columns without values."""
    long = _long(clean_metrics(raw), DESCRIBED)
    agg = long.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = _quartiles(long, ["measure"])
    names = raw.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in DESCRIBED])).alias("measure"))
    return names.join(agg, "measure", "left").join(q, "measure", "left").select(
        F.col("measure").alias("column"), F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def _quartiles(long: DataFrame, groups: list[str]) -> DataFrame:
    """Exact quartiles per group from distributed running counts (no one-task merge)."""
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], groups)
    return q.groupBy(*groups).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
    )


def _null_flag(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def missing_profile(raw: DataFrame) -> DataFrame:
    """Null count and share of rows for each column that has nulls."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_null_flag(raw, c)).alias(c) for c in raw.columns],
    )
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in raw.columns
    ]))
    return counts.select("_rows", pairs).filter(F.col("null_count") > 0).select(
        "column", "null_count",
        round_half(F.lit(100.0) * F.col("null_count") / F.col("_rows"), 2).alias("null_percent"),
    )


def histograms(raw: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins per measure, empty bins included; the last bin is closed."""
    long = _long(clean_metrics(raw), MEASURES)
    rng = long.groupBy("measure").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    rng = rng.select(
        "measure",
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("lo"),
        F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.col("lo") + (i - F.lit(1)) * F.col("w")

    # One row per measure: a handful of rows, safe to broadcast.
    j = long.join(F.broadcast(rng), "measure")
    guess = F.least(
        F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)),
        F.lit(bins),
    )
    j = j.withColumn("_g", guess)
    # Snap to the reported edges so a value on an edge lands in the bin that starts there.
    j = j.withColumn(
        "bin",
        F.when((F.col("_g") > 1) & (F.col("value") < edge(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < bins) & (F.col("value") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g")),
    )
    counts = j.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("measure", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def box_stats(raw: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts, overall and by scale event."""
    df = clean_metrics(raw).select(
        *MEASURES,
        F.explode(
            F.when(
                F.col("scale_event").isNull(), F.array(F.lit("all"))
            ).otherwise(F.array(F.lit("all"), F.col("scale_event").cast("string")))
        ).alias("group"),
    )
    long = _long(df, MEASURES, ["group"])
    q = _quartiles(long, ["measure", "group"]).select(
        "measure", "group", F.col("p25").alias("q1"), F.col("p50").alias("median"), F.col("p75").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "_hi", F.col("q3") + 1.5 * F.col("iqr")
    )
    # At most 4 measures x 3 groups: a bounded table, broadcast.
    j = long.join(F.broadcast(fences.select("measure", "group", "_lo", "_hi")), ["measure", "group"])
    w = j.groupBy("measure", "group").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("outliers"),
    )
    return q.join(w, ["measure", "group"]).select(
        "measure", "group", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def correlation_matrix(raw: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of measures on pairwise-complete rows.

    Each unordered pair is computed once and mirrored, so ``r(x, y) == r(y, x)``
    exactly; the diagonal is 1 unless the column is constant or too short.
    """
    df = clean_metrics(raw)
    cols = list(MEASURES)
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            tag = f"{x}__{y}"
            aggs += [
                F.regr_count(F.col(y), F.col(x)).alias(f"n_{tag}"),
                F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy_{tag}"),
                F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx_{tag}"),
                F.regr_syy(F.col(y), F.col(x)).alias(f"syy_{tag}"),
            ]
    stats = df.agg(*aggs)
    rows = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (x, y) if i <= j else (y, x)
            tag = f"{a}__{b}"
            n, sxy, sxx, syy = (F.col(f"{p}_{tag}") for p in ("n", "sxy", "sxx", "syy"))
            valid = (n >= 2) & (sxx > 0) & (syy > 0)
            if x == y:
                r = F.when(valid, F.lit(1.0))
            else:
                r = F.when(
                    valid,
                    F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)),
                )
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    return stats.select(F.inline(F.array(*rows)))


def _calendar_groups(df: DataFrame, weekend: bool) -> DataFrame:
    hour = F.hour("timestamp")
    dow = day_of_week("timestamp")
    parts = [
        F.struct(F.lit("hour").alias("grouping"), hour.alias("bucket")),
        F.struct(F.lit("day_of_week").alias("grouping"), dow.alias("bucket")),
    ]
    if weekend:
        parts.append(
            F.struct(F.lit("weekend").alias("grouping"), F.when(dow >= 5, 1).otherwise(0).alias("bucket"))
        )
    return df.select("*", F.inline(F.array(*parts)))


def seasonal_profile(raw: DataFrame) -> DataFrame:
    """Mean usage and cost by hour of day, day of week, and weekend."""
    df = _calendar_groups(clean_metrics(raw), weekend=True)
    return df.groupBy("grouping", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("cpu_utilization").alias("avg_cpu"),
        F.avg("memory_utilization").alias("avg_memory"),
        F.avg("network_utilization").alias("avg_network"),
        F.avg("cost").alias("avg_cost"),
    ).select("grouping", F.col("bucket").cast("int").alias("bucket"), "rows",
             "avg_cpu", "avg_memory", "avg_network", "avg_cost")


def class_profile(raw: DataFrame) -> DataFrame:
    """Size, share and usage statistics of scaling and non-scaling readings."""
    df = clean_metrics(raw)
    names = {"cpu_utilization": "cpu", "memory_utilization": "memory",
             "network_utilization": "network", "cost": "cost"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, n in names.items():
        aggs += [F.avg(c).alias(f"{n}_mean"), F.stddev_samp(c).alias(f"{n}_std"),
                 F.min(c).alias(f"{n}_min"), F.max(c).alias(f"{n}_max")]
    g = df.groupBy("scale_event").agg(*aggs)
    # At most a few label values: the total is a window over a tiny table.
    total = F.sum("rows").over(_all_rows())
    return g.select("scale_event", "rows", (F.col("rows") / total).alias("share"),
                    *[c for c in g.columns if c not in ("scale_event", "rows")])


def _all_rows():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def scale_event_timing(raw: DataFrame) -> DataFrame:
    """Scale events by hour of day and by day of week."""
    df = _calendar_groups(raw.filter(F.col("scale_event") == 1), weekend=False)
    return df.groupBy("grouping", "bucket").agg(
        F.count(F.lit(1)).alias("scale_events")
    ).select("grouping", F.col("bucket").cast("int").alias("bucket"), "scale_events")


def service_profile(raw: DataFrame, top: int = 10) -> DataFrame:
    """Costliest services with usage and events, and the top five's share of cost.

    The ranking is a distributed top-k (``orderBy().limit()``); only the kept
    rows are numbered, so no single task sees every service.
    """
    df = clean_metrics(raw)
    per = df.groupBy("service_id").agg(
        F.avg("cpu_utilization").alias("avg_cpu"),
        F.avg("memory_utilization").alias("avg_memory"),
        F.sum("cost").alias("total_cost"),
        F.sum("scale_event").cast("bigint").alias("scale_events"),
    )
    k = max(top, 5)
    head = per.orderBy(F.col("total_cost").desc_nulls_last(), F.col("service_id").asc_nulls_first()).limit(k)
    total = df.agg(F.sum("cost")).scalar()
    ranked = head.withColumn(
        "rank",
        F.row_number().over(
            _all_rows().orderBy(F.col("total_cost").desc_nulls_last(), F.col("service_id").asc_nulls_first())
        ).cast("int"),
    )
    top5 = F.sum(F.when(F.col("rank") <= 5, F.col("total_cost"))).over(_all_rows())
    out = ranked.withColumn("top5_cost_share", round_half(top5 / total, 4))
    return out.filter(F.col("rank") <= top).select(
        "rank", "service_id",
        round_half("avg_cpu", 4).alias("avg_cpu"),
        round_half("avg_memory", 4).alias("avg_memory"),
        round_half("total_cost", 4).alias("total_cost"),
        "scale_events", "top5_cost_share",
    ).orderBy("rank")


def cluster_profile(raw: DataFrame) -> DataFrame:
    """Per-cluster mean utilization, total cost and scale events."""
    df = clean_metrics(raw)
    return df.groupBy("cluster_id").agg(
        round_half(F.avg("cpu_utilization"), 4).alias("avg_cpu"),
        round_half(F.avg("memory_utilization"), 4).alias("avg_memory"),
        round_half(F.avg("network_utilization"), 4).alias("avg_network"),
        round_half(F.sum("cost"), 4).alias("total_cost"),
        F.sum("scale_event").cast("bigint").alias("scale_events"),
    )


def dataset_summary(raw: DataFrame) -> DataFrame:
    """One-row overview: size, coverage, class balance, usage, cost and quality."""
    df = clean_metrics(raw)
    null_cells = sum(
        (F.when(_null_flag(raw, c), 1).otherwise(0) for c in raw.columns), F.lit(0)
    )
    stats = df.withColumn("_nulls", null_cells).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("service_id").alias("services"),
        F.count_distinct("cluster_id").alias("clusters"),
        F.expr("(unix_micros(max(timestamp)) - unix_micros(min(timestamp))) div 86400000000")
        .alias("span_days"),
        F.sum("scale_event").cast("bigint").alias("scale_events"),
        F.avg("cpu_utilization").alias("cpu_mean"),
        F.stddev_samp("cpu_utilization").alias("cpu_std"),
        F.avg("memory_utilization").alias("memory_mean"),
        F.stddev_samp("memory_utilization").alias("memory_std"),
        F.avg("network_utilization").alias("network_mean"),
        F.stddev_samp("network_utilization").alias("network_std"),
        F.sum("cost").alias("total_cost"),
        F.avg("cost").alias("mean_cost"),
        F.count_distinct("timestamp").alias("_timestamps"),
        F.sum("_nulls").cast("bigint").alias("null_cells"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1))).scalar()
    s = stats.withColumn("_distinct", distinct_rows)
    events = F.coalesce(F.col("scale_events"), F.lit(0))
    return s.select(
        "rows", "services", "clusters", F.col("span_days").cast("bigint").alias("span_days"),
        "scale_events",
        (F.col("scale_events") / F.col("rows")).alias("event_rate"),
        F.floor(F.col("rows") / (events + 1)).cast("bigint").alias("imbalance_ratio"),
        "cpu_mean", "cpu_std", "memory_mean", "memory_std", "network_mean", "network_std",
        "total_cost", "mean_cost",
        (F.col("total_cost") / F.col("_timestamps")).alias("mean_cost_per_timestamp"),
        "null_cells",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
    )
