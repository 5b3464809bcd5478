"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fleetscope.functions.columns import (
    as_of_bound,
    day_of_week,
    hour_start,
    nan_to_null,
    round_half,
    utc_date,
)

__all__ = ["as_of_bound", "day_of_week", "hour_start", "nan_to_null", "round_half", "utc_date"]
