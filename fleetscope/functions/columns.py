"""Column expressions used across the library.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def nan_to_null(col: str | Column) -> Column:
    """NaN marks a missing reading; turn it into SQL NULL.

    In Spark ``NaN > 0.85`` is true and NaN poisons sums and means, so raw
    values are cleaned before any comparison or aggregate.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half(col: str | Column, digits: int) -> Column:
    """Round half away from zero, as decimal arithmetic would.

    A mean such as ``(0.151 + 0.0137) / 2`` lands a hair below the half
    ``0.08235`` in binary floating point; snapping to 12 decimals first makes
    such values round as their decimal counterparts do, whatever order the
    engine summed in.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")


def hour_start(col: str | Column = "timestamp") -> Column:
    """Timestamp truncated to its UTC hour (the session zone is UTC)."""
    return F.date_trunc("hour", F.col(col) if isinstance(col, str) else col)


def utc_date(col: str | Column = "timestamp") -> Column:
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def day_of_week(col: str | Column = "timestamp") -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(F.col(col) if isinstance(col, str) else col)


def to_utc(value: dt.datetime | str | None) -> dt.datetime:
    """Parse an instant; naive values are taken as UTC."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def as_of_bound(as_of: dt.datetime | str | None, days: float) -> Column:
    """Lower bound ``as_of - days`` of a trailing window, as a literal.

    A literal keeps the predicate pushable into the Parquet scan.
    """
    start = to_utc(as_of) - dt.timedelta(days=days)
    return F.lit(start).cast("timestamp")


def instant(value: dt.datetime | str) -> Column:
    return F.lit(to_utc(value)).cast("timestamp")


def mape_term(actual: Column, predicted: Column) -> Column:
    """Absolute percentage error term ``|(y - p) / (y + 1e-6)|``."""
    return F.abs((actual - predicted) / (actual + F.lit(1e-6)))


def sigmoid(col: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))


def two_pi_ratio(col: Column, period: int) -> Column:
    return F.lit(2.0 * math.pi) * col / F.lit(float(period))
