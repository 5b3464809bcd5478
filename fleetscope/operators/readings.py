"""The cleaned inputs every report starts from.

*Current readings* are raw telemetry with NaN turned into NULL and one row per
natural key ``(timestamp, service_id, cluster_id)``: a resent or corrected
reading replaces the earlier one, the winner being the latest ``ingested_at``
and then the highest ``reading_id``. Keys are compared exactly as stored
(case, blanks and look-alike dashes matter) and a null cluster is its own
value.

*Current forecasts* keep one prediction per key, the latest ``created_at`` and
then the highest ``id``. *Scored readings* join the two on the full key.

The dedupe is a ``row_number() == 1`` filter over a window partitioned by the
full natural key. Natural keys are almost unique, so the shuffle is spread
evenly even when one service carries a large share of all rows, and Spark
inserts a partial per-key limit before the exchange. Time filters are applied
before the dedupe (the timestamp is part of the key) so they reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import nan_to_null
from fleetscope.schemas import METRICS, READING_KEY

_RN = "_fs_rank"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (null keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def clean_metrics(raw: DataFrame) -> DataFrame:
    """Raw telemetry with NaN utilizations (and cost) turned into NULL."""
    cols = {c: nan_to_null(c) for c in METRICS + ("cost",) if c in raw.columns}
    return raw.withColumns(cols)


def current_readings(
    raw: DataFrame,
    since: Column | None = None,
    until: Column | None = None,
    keep_ingest: bool = False,
    grain: tuple[str, Column, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per natural key, the latest correction winning.

    ``since``/``until`` are optional timestamp bounds (inclusive/exclusive)
    applied before the dedupe so they are pushed into the scan.

    ``grain`` = ``(name, time_expr, keys)`` lays the dedupe out for a report
    grouped by ``(name, *keys)``: the rows are hash-partitioned on that
    grouping (a function of the natural key, so duplicates still meet) and the
    column ``name`` is kept, so the report's aggregate reuses the partitioning
    instead of shuffling every value a second time.
    """
    df = raw
    if since is not None:
        df = df.filter(F.col("timestamp") >= since)
    if until is not None:
        df = df.filter(F.col("timestamp") < until)
    df = clean_metrics(df)
    order = [F.col("ingested_at").desc(), F.col("reading_id").desc()]
    if grain is not None:
        name, expr, keys = grain
        df = df.withColumn(name, expr).repartition(F.col(name), *[F.col(k) for k in keys])
        out = latest_per_key(df, (*READING_KEY, name), order)
    else:
        out = latest_per_key(df, READING_KEY, order)
    if not keep_ingest:
        out = out.drop("ingested_at")
    return out


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One forecast per reading key: latest ``created_at``, then highest ``id``."""
    return latest_per_key(
        predictions, READING_KEY, [F.col("created_at").desc(), F.col("id").desc()]
    )


def scored_readings(
    raw: DataFrame,
    predictions: DataFrame,
    since: Column | None = None,
) -> DataFrame:
    """Current readings inner-joined to current forecasts on the full key.

    Both sides are already hash-partitioned on the key by their dedupe, so
    the join reuses that partitioning instead of shuffling again.
    """
    readings = current_readings(raw, since=since)
    preds = predictions
    if since is not None:
        preds = preds.filter(F.col("timestamp") >= since)
    preds = current_predictions(preds).select(
        *READING_KEY,
        "predicted_cpu",
        "predicted_memory",
        "predicted_network",
        "model_version",
    )
    return readings.join(preds, list(READING_KEY), "inner")


def labelled_vectors(raw: DataFrame) -> DataFrame:
    """Current readings with all three utilizations and a label.

    ``features`` is ``[cpu, memory, network]`` and ``label`` the scale event.
    """
    cur = current_readings(raw)
    return cur.filter(
        F.col("cpu_utilization").isNotNull()
        & F.col("memory_utilization").isNotNull()
        & F.col("network_utilization").isNotNull()
        & F.col("scale_event").isNotNull()
    ).select(
        *READING_KEY,
        F.array(*[F.col(c) for c in METRICS]).alias("features"),
        F.col("scale_event").cast("int").alias("label"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Monitoring events with exact copies counted once."""
    return events.dropDuplicates()
