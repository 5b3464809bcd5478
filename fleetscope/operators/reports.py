"""Analytical usage reports over current readings.

Each report is one declarative aggregation: the time filter goes into the
Parquet scan, the dedupe shuffles on the full natural key, and the report's
own ``groupBy`` runs as a partial aggregate before its shuffle. Exact
percentiles are asked for as one array per column so each column keeps a
single buffer per group.

Trailing windows take ``as_of`` (default 2024-04-01 00:00 UTC) and ``days``
and keep ``timestamp >= as_of - days`` with no upper bound. Top-k reports
break ties on the group keys so their output is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import as_of_bound, hour_start, round_half, utc_date
from fleetscope.functions.ordered import group_percentiles
from fleetscope.operators.readings import current_predictions, current_readings, scored_readings



def _quantiles(col: Column, qs: list[float], accuracy: int | None = None) -> Column:
    """Exact interpolated percentiles as one array, or approximate ones when ``accuracy`` is set."""
    if accuracy:
        return F.percentile_approx(col, qs, accuracy)
    return F.percentile(col, qs)


def _window(raw: DataFrame, as_of, days: float | None, grain=None) -> DataFrame:
    since = None if days is None else as_of_bound(as_of, days)
    return current_readings(raw, since=since, grain=grain)


def _hourly(keys=("service_id", "cluster_id")):
    """Dedupe laid out for an hourly report over ``keys`` (see ``current_readings``)."""
    return ("hour", hour_start(), list(keys))


def hourly_metrics(
    raw: DataFrame, days: float = 30, as_of: dt.datetime | str | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Hourly cpu distribution, memory, network, cost and scale events per series."""
    df = _window(raw, as_of, days, _hourly())
    cpu_q = _quantiles(F.col("cpu_utilization"), [0.25, 0.5, 0.75, 0.95], accuracy)
    mem_q = _quantiles(F.col("memory_utilization"), [0.95], accuracy)
    agg = df.groupBy("hour", "service_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.min(F.col("cpu_utilization")).alias("min_cpu"),
        F.max(F.col("cpu_utilization")).alias("max_cpu"),
        cpu_q.alias("_cq"),
        F.stddev_samp(F.col("cpu_utilization")).alias("stddev_cpu"),
        F.avg(F.col("memory_utilization")).alias("avg_memory"),
        F.max(F.col("memory_utilization")).alias("max_memory"),
        mem_q.alias("_mq"),
        F.avg(F.col("network_utilization")).alias("avg_network"),
        F.max(F.col("network_utilization")).alias("max_network"),
        F.sum(F.col("cost")).alias("total_cost"),
        F.avg(F.col("cost")).alias("avg_cost"),
        F.count_if(F.col("scale_event") == 1).alias("scale_events"),
    )
    return agg.select(
        "hour", "service_id", "cluster_id", "record_count",
        "avg_cpu", "min_cpu", "max_cpu",
        F.col("_cq")[0].alias("q1_cpu"),
        F.col("_cq")[1].alias("median_cpu"),
        F.col("_cq")[2].alias("q3_cpu"),
        F.col("_cq")[3].alias("p95_cpu"),
        "stddev_cpu", "avg_memory", "max_memory",
        F.col("_mq")[0].alias("p95_memory"),
        "avg_network", "max_network", "total_cost", "avg_cost", "scale_events",
    ).orderBy(F.col("hour").desc(), "service_id", "cluster_id")


def top_consumers(
    raw: DataFrame, days: float = 7, limit: int = 50, as_of=None
) -> DataFrame:
    """The costliest series of the trailing window with usage peaks."""
    df = _window(raw, as_of, days)
    agg = df.groupBy("service_id", "cluster_id").agg(
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.max(F.col("cpu_utilization")).alias("peak_cpu"),
        F.avg(F.col("memory_utilization")).alias("avg_memory"),
        F.max(F.col("memory_utilization")).alias("peak_memory"),
        F.sum(F.col("cost")).alias("total_cost"),
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if(F.col("scale_event") == 1).alias("scaling_events"),
    ).withColumn("cost_per_observation", F.col("total_cost") / F.col("observation_count"))
    return agg.orderBy(
        F.col("total_cost").desc_nulls_last(),
        F.col("service_id").asc_nulls_last(),
        F.col("cluster_id").asc_nulls_last(),
    ).limit(limit)


def prediction_vs_actual(
    raw: DataFrame, predictions: DataFrame, days: float = 7, as_of=None
) -> DataFrame:
    """Hourly forecast error per service; actual means use every reading."""
    since = as_of_bound(as_of, days)
    readings = current_readings(raw, since=since)
    preds = current_predictions(predictions.filter(F.col("timestamp") >= since)).select(
        "timestamp", "service_id", "cluster_id", "id", "predicted_cpu", "predicted_memory"
    )
    j = readings.join(preds, ["timestamp", "service_id", "cluster_id"], "left")
    err_cpu = F.col("cpu_utilization") - F.col("predicted_cpu")
    err_mem = F.col("memory_utilization") - F.col("predicted_memory")
    agg = j.groupBy(hour_start().alias("hour"), "service_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("cpu_utilization")).alias("avg_actual_cpu"),
        F.avg("predicted_cpu").alias("avg_predicted_cpu"),
        F.avg(F.col("memory_utilization")).alias("avg_actual_memory"),
        F.avg("predicted_memory").alias("avg_predicted_memory"),
        round_half(F.avg(F.abs(err_cpu)), 4).alias("mae_cpu"),
        round_half(F.sqrt(F.avg(err_cpu * err_cpu)), 4).alias("rmse_cpu"),
        round_half(F.avg(F.abs(err_mem)), 4).alias("mae_memory"),
        F.count("id").alias("predictions_available"),
    )
    return agg.orderBy(F.col("hour").desc(), F.col("mae_cpu").desc_nulls_first(), "service_id")


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys that may be null."""
    right = right.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    return left.join(right, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left").drop(*(f"_k_{k}" for k in keys))


def _savings_stats(df: DataFrame, min_avg_cpu: float) -> DataFrame:
    """Usage and cost per series, all from one table of its different cpu values."""
    cpu, series = F.col("cpu_utilization"), ["service_id", "cluster_id"]
    counts = df.groupBy(*series, "cpu_utilization").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost")).checkpoint(eager=True)
    stats = counts.groupBy(*series).agg(
        (F.sum(cpu * F.col("n")) / F.sum(F.when(cpu.isNotNull(), F.col("n")))).alias("avg_cpu"),
        F.max(cpu).alias("max_cpu"),
        F.sum("cost").alias("total_cost"),
        F.sum("n").alias("observation_count"),
    ).filter(F.col("avg_cpu") > min_avg_cpu)
    return _join_groups(stats, group_percentiles(counts, series, "cpu_utilization", [0.95, 0.05]), series).withColumns({
        "p95_cpu": F.col("percentiles")[0],
        "p5_cpu": F.col("percentiles")[1],
        "_f": F.lit(1.0) - F.col("percentiles")[0] / F.greatest(F.col("avg_cpu"), F.lit(0.1)),
    })


def cost_opportunities(raw: DataFrame, days: float = 30, limit: int = 100, as_of=None) -> DataFrame:
    """Series ranked by the rightsizing savings formula.

    ``f = 1 - p95 / max(avg, 0.1)``; savings are negative whenever the 95th
    percentile exceeds that divisor, which is the common case, and are kept.
    """
    s = _savings_stats(_window(raw, as_of, days), 0.05)
    out = s.select(
        "service_id", "cluster_id", "avg_cpu", "p95_cpu", "p5_cpu", "max_cpu",
        "total_cost", "observation_count",
        round_half(F.lit(100.0) * F.col("_f"), 2).alias("potential_optimization_percent"),
        round_half(F.col("total_cost") * F.col("_f"), 2).alias("potential_savings"),
    )
    return out.orderBy(
        F.col("potential_savings").desc_nulls_last(),
        F.col("service_id").asc_nulls_last(),
        F.col("cluster_id").asc_nulls_last(),
    ).limit(limit)


def anomalous_hours(
    raw: DataFrame, days: float = 7, as_of=None, accuracy: int | None = None
) -> DataFrame:
    """Hours in which a series scaled or ran hot (max above 0.85)."""
    df = _window(raw, as_of, days, _hourly())
    q = _quantiles(F.col("cpu_utilization"), [0.95], accuracy)
    agg = df.groupBy("hour", "service_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_if(F.col("scale_event") == 1).alias("scale_events"),
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.max(F.col("cpu_utilization")).alias("max_cpu"),
        q.alias("_q"),
        F.avg(F.col("memory_utilization")).alias("avg_memory"),
        F.max(F.col("memory_utilization")).alias("max_memory"),
        F.count_if(F.col("cpu_utilization") > 0.8).alias("high_cpu_count"),
        F.count_if(F.col("memory_utilization") > 0.8).alias("high_memory_count"),
    )
    out = agg.filter(
        (F.col("scale_events") > 0) | (F.col("max_cpu") > 0.85) | (F.col("max_memory") > 0.85)
    ).select(
        "hour", "service_id", "cluster_id", "total_observations", "scale_events",
        round_half(F.lit(100.0) * F.col("scale_events") / F.col("total_observations"), 2)
        .alias("scale_event_rate"),
        "avg_cpu", "max_cpu", F.col("_q")[0].alias("p95_cpu"), "avg_memory", "max_memory",
        "high_cpu_count", "high_memory_count",
    )
    return out.orderBy(F.col("hour").desc(), F.col("scale_events").desc(), "service_id", "cluster_id")


def _daily_p95(df: DataFrame) -> DataFrame:
    """95th percentiles of cpu and memory per day and service, counted in one pass."""
    groups, measures = ["date", "service_id"], ("cpu", "memory")
    long = df.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_utilization").alias("value")) for m in measures])))
    counts = long.groupBy(*groups, "measure", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    found = group_percentiles(counts, [*groups, "measure"], "value", [0.95])
    return found.groupBy(*groups).agg(*(
        F.max(F.when(F.col("measure") == m, F.col("percentiles")[0])).alias(f"p95_{m}") for m in measures))


def daily_summary(raw: DataFrame, days: float = 30, as_of=None) -> DataFrame:
    """Daily per-service roll-up of records, clusters, usage and cost."""
    df = _window(raw, as_of, days).withColumn("date", utc_date())
    agg = df.groupBy("date", "service_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("cluster_id").alias("unique_clusters"),
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.max(F.col("cpu_utilization")).alias("max_cpu"),
        F.avg(F.col("memory_utilization")).alias("avg_memory"),
        F.avg(F.col("network_utilization")).alias("avg_network"),
        F.sum(F.col("cost")).alias("total_cost"),
        F.sum("scale_event").cast("bigint").alias("total_scale_events"),
        F.count_if(F.col("cpu_utilization") > 0.85).alias("high_cpu_events"),
        F.count_if(F.col("memory_utilization") > 0.85).alias("high_memory_events"),
    )
    out = _join_groups(agg, _daily_p95(df), ["date", "service_id"]).select(
        "date", "service_id", "total_records", "unique_clusters",
        round_half("avg_cpu", 4).alias("avg_cpu"),
        round_half("max_cpu", 4).alias("max_cpu"),
        round_half("p95_cpu", 4).alias("p95_cpu"),
        round_half("avg_memory", 4).alias("avg_memory"),
        round_half("p95_memory", 4).alias("p95_memory"),
        round_half("avg_network", 4).alias("avg_network"),
        round_half("total_cost", 2).alias("total_cost"),
        round_half(F.col("total_cost") / F.col("total_records"), 4).alias("avg_cost_per_record"),
        "total_scale_events", "high_cpu_events", "high_memory_events",
    )
    return out.orderBy(F.col("date").desc(), F.col("total_cost").desc(), "service_id")


def model_performance_trend(evaluations: DataFrame) -> DataFrame:
    """Daily evaluation trend per model name."""
    agg = evaluations.groupBy(
        utc_date("evaluation_date").alias("date"), "model_name"
    ).agg(
        F.count(F.lit(1)).alias("evaluations"),
        round_half(F.avg("mae"), 6).alias("avg_mae"),
        round_half(F.min("mae"), 6).alias("best_mae"),
        round_half(F.max("mae"), 6).alias("worst_mae"),
        round_half(F.avg("rmse"), 6).alias("avg_rmse"),
        round_half(F.avg("mape"), 2).alias("avg_mape"),
        round_half(F.avg("f1_score"), 4).alias("avg_f1"),
        round_half(F.avg("auc_roc"), 4).alias("avg_auc"),
        round_half(F.avg("training_time_seconds"), 2).alias("avg_training_time"),
        round_half(F.avg("data_size"), 0).alias("avg_data_size"),
    )
    return agg.orderBy(F.col("date").desc(), "model_name")


def recommendation_impact(recommendations: DataFrame) -> DataFrame:
    """Outcome of executed advice per execution day and action."""
    df = recommendations.filter(F.col("execution_timestamp").isNotNull())
    agg = df.groupBy(
        utc_date("execution_timestamp").alias("execution_date"), "action_type"
    ).agg(
        F.count(F.lit(1)).alias("total_recommendations"),
        F.count_if(F.col("executed")).alias("executed"),
        F.sum("estimated_cost_savings").alias("_sum"),
        F.avg("estimated_cost_savings").alias("_avg"),
        F.avg("estimated_improvement").alias("_imp"),
        F.avg("impact_achieved").alias("_ach"),
        F.count_if(F.col("impact_achieved") > 0).alias("successful_implementations"),
    )
    out = agg.select(
        "execution_date", "action_type", "total_recommendations", "executed",
        round_half(F.lit(100.0) * F.col("executed") / F.col("total_recommendations"), 2)
        .alias("execution_rate"),
        round_half("_sum", 2).alias("total_estimated_savings"),
        round_half("_avg", 2).alias("avg_estimated_savings"),
        round_half("_imp", 4).alias("avg_estimated_improvement"),
        round_half("_ach", 4).alias("avg_impact_achieved"),
        "successful_implementations",
    )
    return out.orderBy(F.col("execution_date").desc(), "action_type")


def cluster_efficiency(raw: DataFrame, days: float = 7, as_of=None) -> DataFrame:
    """Hourly cluster health: services, load and spread, cost, hot readings."""
    df = _window(raw, as_of, days)
    both = F.when(F.col("cpu_utilization").isNotNull() & F.col("memory_utilization").isNotNull(), F.col("cpu_utilization") + F.col("memory_utilization"))
    agg = df.groupBy(hour_start().alias("hour"), "cluster_id").agg(
        F.count_distinct("service_id").alias("active_services"),
        F.count(F.lit(1)).alias("total_observations"),
        round_half(F.avg(F.col("cpu_utilization")), 4).alias("cluster_avg_cpu"),
        round_half(F.stddev_samp(F.col("cpu_utilization")), 4).alias("cpu_stddev"),
        round_half(F.avg(F.col("memory_utilization")), 4).alias("cluster_avg_memory"),
        round_half(F.stddev_samp(F.col("memory_utilization")), 4).alias("memory_stddev"),
        round_half(F.sum(F.col("cost")), 2).alias("cluster_cost"),
        F.count_if(F.col("cpu_utilization") > 0.8).alias("high_cpu_observations"),
        F.count_if(F.col("scale_event") == 1).alias("scaling_events"),
        round_half(F.avg(both) / F.lit(2.0), 4).alias("avg_resource_utilization"),
    )
    return agg.orderBy(F.col("hour").desc(), "cluster_id")


def hourly_aggregates(
    raw: DataFrame, service_id: str | None = None, cluster_id: str | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Hourly usage per series over all time, optionally for one service/cluster."""
    df = raw
    if service_id is not None:
        df = df.filter(F.col("service_id") == F.lit(service_id))
    if cluster_id is not None:
        df = df.filter(F.col("cluster_id") == F.lit(cluster_id))
    df = current_readings(df, grain=_hourly())
    cq = _quantiles(F.col("cpu_utilization"), [0.95], accuracy)
    mq = _quantiles(F.col("memory_utilization"), [0.95], accuracy)
    agg = df.groupBy("hour", "service_id", "cluster_id").agg(
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.max(F.col("cpu_utilization")).alias("max_cpu"),
        cq.alias("_cq"),
        F.avg(F.col("memory_utilization")).alias("avg_memory"),
        F.max(F.col("memory_utilization")).alias("max_memory"),
        mq.alias("_mq"),
        F.avg(F.col("network_utilization")).alias("avg_network"),
        F.max(F.col("network_utilization")).alias("max_network"),
        F.sum(F.col("cost")).alias("total_cost"),
        F.count(F.lit(1)).alias("record_count"),
        F.sum("scale_event").cast("bigint").alias("scale_events"),
    )
    return agg.select(
        "hour", "service_id", "cluster_id", "avg_cpu", "max_cpu",
        F.col("_cq")[0].alias("p95_cpu"), "avg_memory", "max_memory",
        F.col("_mq")[0].alias("p95_memory"), "avg_network", "max_network",
        "total_cost", "record_count", "scale_events",
    ).orderBy(F.col("hour").desc(), "service_id", "cluster_id")


def top_resource_consumers(
    raw: DataFrame, days: float = 7, limit: int = 20, as_of=None
) -> DataFrame:
    """The costliest series of the trailing window with mean usage."""
    df = _window(raw, as_of, days)
    agg = df.groupBy("service_id", "cluster_id").agg(
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.avg(F.col("memory_utilization")).alias("avg_memory"),
        F.avg(F.col("network_utilization")).alias("avg_network"),
        F.sum(F.col("cost")).alias("total_cost"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return agg.orderBy(
        F.col("total_cost").desc_nulls_last(),
        F.col("service_id").asc_nulls_last(),
        F.col("cluster_id").asc_nulls_last(),
    ).limit(limit)


def prediction_accuracy(
    raw: DataFrame, predictions: DataFrame, days: float = 30, as_of=None
) -> DataFrame:
    """Hourly forecast accuracy per service, joining on service and time only.

    A reading meets the forecasts of every cluster of its service at that
    instant (a fan-out kept on purpose); ``prediction_vs_actual`` joins on
    the full key instead.
    """
    since = as_of_bound(as_of, days)
    readings = current_readings(raw, since=since).select(
        "timestamp", "service_id", "cpu_utilization", "memory_utilization"
    )
    preds = current_predictions(predictions.filter(F.col("timestamp") >= since)).select(
        "timestamp", "service_id", "predicted_cpu", "predicted_memory"
    )
    j = readings.join(preds, ["service_id", "timestamp"], "left")
    agg = j.groupBy(hour_start().alias("hour"), "service_id").agg(
        F.avg(F.col("cpu_utilization")).alias("actual_cpu"),
        F.avg("predicted_cpu").alias("predicted_cpu"),
        F.avg(F.abs(F.col("cpu_utilization") - F.col("predicted_cpu"))).alias("mae_cpu"),
        F.avg(F.col("memory_utilization")).alias("actual_memory"),
        F.avg("predicted_memory").alias("predicted_memory"),
        F.avg(F.abs(F.col("memory_utilization") - F.col("predicted_memory"))).alias("mae_memory"),
        F.count(F.lit(1)).alias("samples"),
    )
    return agg.orderBy(F.col("hour").desc(), "service_id")


def cost_optimization_potential(raw: DataFrame, days: float = 30, as_of=None) -> DataFrame:
    """Every series with mean cpu above 0.1, with the unrounded savings estimate."""
    s = _savings_stats(_window(raw, as_of, days), 0.1)
    return s.select(
        "service_id", "cluster_id", "avg_cpu", "p95_cpu", "p5_cpu", "total_cost",
        (F.col("total_cost") * F.col("_f")).alias("potential_savings"),
    ).orderBy(F.col("potential_savings").desc_nulls_last(), "service_id", "cluster_id")


def scaling_hours(raw: DataFrame, days: float = 7, as_of=None) -> DataFrame:
    """Hours in which a service scaled, across its clusters.

    ``scale_events`` counts every reading of the group (a historical label
    kept for compatibility); ``scaling_instances`` counts the scaling ones.
    """
    df = _window(raw, as_of, days, _hourly(["service_id"]))
    agg = df.groupBy("hour", "service_id").agg(
        F.count(F.lit(1)).alias("scale_events"),
        F.avg(F.col("cpu_utilization")).alias("avg_cpu"),
        F.max(F.col("cpu_utilization")).alias("max_cpu"),
        F.count_if(F.col("scale_event") == 1).alias("scaling_instances"),
    )
    return agg.filter(F.col("scaling_instances") > 0).orderBy(
        F.col("hour").desc(), "service_id"
    )


def model_version_accuracy(raw: DataFrame, predictions: DataFrame) -> DataFrame:
    """Daily forecast accuracy of each model version against actual cpu."""
    s = scored_readings(raw, predictions).filter(
        F.col("cpu_utilization").isNotNull() & F.col("predicted_cpu").isNotNull()
    )
    err = F.col("predicted_cpu") - F.col("cpu_utilization")
    return s.groupBy("model_version", utc_date().alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae_cpu"),
        F.avg(err).alias("bias_cpu"),
    ).orderBy(F.col("date").desc(), "model_version")


def late_arrivals(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Collector lag per cluster and UTC day of reading time.

    Every delivered row counts (resends included, since each one travelled).
    A row is late when it was ingested more than ``late_after_seconds``
    after the reading; the share of late rows and the worst delay show how
    long streaming jobs must wait before closing an hour.
    """
    delay = (F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    return raw.groupBy("cluster_id", utc_date().alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > late_after_seconds).alias("late_readings"),
        (F.count_if(delay > late_after_seconds) / F.count(F.lit(1))).alias("late_share"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
