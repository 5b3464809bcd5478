"""Percentiles of any span of hours from small stored summaries.

An hour of a service is summed up by a quantile sketch per measure. Sketches can be
merged, and the merged one is as exact as one over all values, so telemetry is read once
and every later question reads the sketches alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import hour_start, instant

SUMMARISED = {"cpu": "cpu_utilization", "memory": "memory_utilization"}
#: Size of a sketch; ranks are off by less than a hundredth, in merged sketches too.
SKETCH_SIZE = 800
PERCENTILES = (0.5, 0.95, 0.99)


def hourly_summaries(readings: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """For each service and UTC hour, the count and a sketch of the values of each measure.

    ``readings`` are current readings; all clusters of a service count together.
    """
    return readings.groupBy("service_id", hour_start().alias("hour")).agg(*[
        column for name, c in SUMMARISED.items() for column in (
            F.count(c).alias(f"{name}_readings"), F.kll_sketch_agg_double(F.col(c), F.lit(sketch_size)).alias(f"{name}_sketch"))])


def usage_percentiles(
    summaries: DataFrame, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None,
) -> DataFrame:
    """Percentiles of cpu and memory per service from ``start`` to before ``end``, both whole hours.

    At most a hundredth more or fewer of the values than asked for lie below a result.
    Measures without values have no percentiles.
    """
    for bound in (start, end):
        if bound is not None and dt.datetime.fromisoformat(str(bound)).replace(minute=0, second=0, microsecond=0) != dt.datetime.fromisoformat(str(bound)):
            raise ValueError(f"{bound} is not a whole hour")
    if start is not None:
        summaries = summaries.filter(F.col("hour") >= instant(start))
    if end is not None:
        summaries = summaries.filter(F.col("hour") < instant(end))
    merged = summaries.groupBy("service_id").agg(*[
        column for name in SUMMARISED for column in (
            F.sum(f"{name}_readings").alias(f"{name}_readings"),
            F.kll_merge_agg_double(F.when(F.col(f"{name}_readings") > 0, F.col(f"{name}_sketch"))).alias(f"{name}_sketch"))])
    return merged.select("service_id", *[
        column for name in SUMMARISED for column in (
            F.col(f"{name}_readings"),
            *[F.when(F.col(f"{name}_readings") > 0, F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(p)))
              .alias(f"p{round(100 * p)}_{name}") for p in PERCENTILES])])
