"""Row-count windows over long series, split into bounded chunks.

A window partitioned by series runs each series in one task; a series that
holds a third of all rows would then be a third of the job in one task. So
series of more than ``chunk_rows`` readings are cut between two hours:

1. count readings per (series, hour) and keep the hours of long series;
2. running totals over them say where each chunk starts, and how far back it
   must reach for ``lookback`` earlier readings;
3. this table has one row per chunk, so it is broadcast and gives each reading
   its chunk, and also the next one if it is among the readings before it.

Other series stay whole and pass through without a copy. A window over
(series, chunk) with frames reaching at most ``lookback`` rows back then
gives every owned row exactly the frame it would have in the whole series.

``with_positions`` numbers the readings of each series, also in parallel over
the hours of a series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.schemas import SERIES


def _join_small(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Join a per-(series, bucket) table on keys that may be null; Spark picks the join by its size."""
    small = small.withColumnsRenamed({c: f"_k_{c}" for c in on})
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in on]
    return big.join(small, cond).drop(*[f"_k_{c}" for c in on])


def with_positions(df: DataFrame, bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Add ``_pos``: the 0-based position of each reading in its series by timestamp."""
    width = int(bucket.total_seconds() * 1_000_000)
    b = df.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / F.lit(width)))
    counts = b.groupBy(*SERIES, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*SERIES).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*SERIES, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*SERIES, "_bucket").orderBy("timestamp")
    b = b.withColumn("_rn", F.row_number().over(inner))
    j = _join_small(b, offsets, [*SERIES, "_bucket"])
    return j.withColumn("_pos", F.col("_off") + F.col("_rn") - 1).drop("_off", "_rn", "_bucket")


def _chunks(df: DataFrame, lookback: int, chunk_rows: int) -> DataFrame:
    """The chunks of each series of more than ``chunk_rows`` rows: first hour of context, first and last own hour."""
    series = Window.partitionBy(*SERIES)
    by_hour = series.orderBy("_hour")
    hours = df.groupBy(*SERIES, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    hours = hours.select("*", F.sum("_n").over(series).alias("_rows"), F.min("_hour").over(series).alias("_oldest"),
                         (F.sum("_n").over(by_hour) - F.col("_n")).alias("_before")).filter(F.col("_rows") > chunk_rows)
    reach = F.max("_hour").over(series.orderBy("_before").rangeBetween(Window.unboundedPreceding, -lookback))
    hours = hours.select(*SERIES, "_hour", F.floor(F.col("_before") / F.lit(chunk_rows)).alias("_chunk"),
                         F.coalesce(reach, "_oldest").alias("_reach"))
    return hours.groupBy(*(F.col(c).alias(f"_k_{c}") for c in SERIES), "_chunk").agg(
        F.min("_reach").alias("_reach"), F.min("_hour").alias("_from"), F.max("_hour").alias("_until"))


def chunked(df: DataFrame, lookback: int, chunk_rows: int = 200_000,
            bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Rows with ``_chunk`` (null in series that stay whole) and ``_owner``; rows that are not owned are context.

    A chunk has whole buckets of time, so it may exceed ``chunk_rows`` by less than one of them.
    """
    if lookback >= chunk_rows:
        raise ValueError("chunk_rows must exceed the look-back")
    width = int(bucket.total_seconds() * 1_000_000)
    timed = df.withColumn("_hour", F.floor(F.unix_micros("timestamp") / F.lit(width)))
    chunks = _chunks(timed, lookback, chunk_rows)
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in SERIES]
    placed = timed.join(F.broadcast(chunks), [*same, F.col("_hour").between(F.col("_reach"), F.col("_until"))], "left")
    return placed.select(*df.columns, "_chunk", F.coalesce(F.col("_hour") >= F.col("_from"), F.lit(True)).alias("_owner"))


def chunk_window() -> Window:
    return Window.partitionBy(*SERIES, "_chunk").orderBy("timestamp")
