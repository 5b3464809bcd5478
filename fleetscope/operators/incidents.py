"""Reports that lead to action: hot incidents, cost spikes, gaps in forecasts, advice that worked, retraining.

All start from current readings. A series with a large share of all readings is cut into
hours that are worked on apart; only a small row or two per hour is then put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import hour_start, instant, utc_date
from fleetscope.functions.ordered import running_totals
from fleetscope.operators.monitoring import ks_p_value
from fleetscope.operators.readings import current_readings, scored_readings
from fleetscope.schemas import MEASURES, READING_KEY, SERIES


def high_cpu_incidents(raw: DataFrame, predictions: DataFrame, hot_above: float = 0.85, warned_above: float = 0.8) -> DataFrame:
    """Unbroken runs of hot readings per series, with their start, recovery, peak and cost.

    Readings without cpu are passed over. ``recovered_at`` is the time of the next reading
    of the series, null while there is none. An incident was ``warned`` of if a forecast
    above ``warned_above`` for one of its readings was made before it began.
    """
    warnings = predictions.filter(F.col("predicted_cpu") > warned_above).groupBy(*READING_KEY).agg(F.min("created_at").alias("warned_at"))
    readings = current_readings(raw).filter(F.col("cpu_utilization").isNotNull()).join(warnings, list(READING_KEY), "left")
    hot = F.col("cpu_utilization") > hot_above
    hours = Window.partitionBy(*SERIES, "hour").orderBy("timestamp")
    readings = readings.withColumns({"hour": hour_start(), "hot": hot})
    turns = (F.col("hot") != F.lag("hot").over(hours)).cast("int")
    readings = readings.withColumns({"turn": F.coalesce(turns, F.lit(0)), "next_at": F.lead("timestamp").over(hours)})
    runs = readings.withColumn("run", F.sum("turn").over(hours)).groupBy(*SERIES, "hour", "run", "hot").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("last_hot_at"),
        F.max_by("next_at", "timestamp").alias("next_at"),
        F.count(F.lit(1)).alias("hot_readings"),
        F.max("cpu_utilization").alias("peak_cpu"),
        F.sum("cost").alias("cost"),
        F.min("warned_at").alias("warned_at"),
        F.coalesce(F.max(F.col("scale_event") == 1), F.lit(False)).alias("scaled"),
    ).checkpoint(eager=True)

    # The first and the last run of an hour may go on in the hours beside it.
    at_edge = (F.col("run") == 0) | F.col("next_at").isNull()
    series = Window.partitionBy(*SERIES).orderBy("hour", "run")
    edges = runs.filter(at_edge)
    apart = (F.col("run") > 0) | F.coalesce(F.lag("hot").over(series) != F.col("hot"), F.lit(True))
    edges = edges.withColumns({
        "apart": apart.cast("int"), "next_at": F.coalesce("next_at", F.lead("started_at").over(series))})
    edges = edges.withColumn("incident", F.sum("apart").over(series)).filter("hot").groupBy(*SERIES, "incident").agg(
        F.min("started_at").alias("started_at"),
        F.max_by("next_at", "last_hot_at").alias("next_at"),
        F.max("last_hot_at").alias("last_hot_at"),
        F.sum("hot_readings").alias("hot_readings"),
        F.max("peak_cpu").alias("peak_cpu"),
        F.sum("cost").alias("cost"),
        F.min("warned_at").alias("warned_at"),
        F.max("scaled").alias("scaled"),
    )
    inside = runs.filter(F.col("hot") & ~at_edge).select([c for c in edges.columns if c != "incident"])
    return inside.unionByName(edges.drop("incident")).select(
        *SERIES, "started_at", "last_hot_at", F.col("next_at").alias("recovered_at"), "hot_readings", "peak_cpu", "cost",
        F.coalesce(F.col("warned_at") < F.col("started_at"), F.lit(False)).alias("warned"), "scaled")


def advice_outcomes(raw: DataFrame, recommendations: DataFrame, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Mean cpu and cost of a series in the time before and after advice was executed.

    Running totals of each series answer every window by the difference of two of them, so
    overlapping windows cost nothing extra. Totals are kept as decimals, which makes the
    differences exact.
    """
    done = recommendations.filter(F.col("executed") & F.col("execution_timestamp").isNotNull())
    instants = [("before", -window), ("at", dt.timedelta(0)), ("after", window)]
    asked = done.select("id", *SERIES, F.inline(F.array(*[
        F.struct(F.lit(name).alias("point"), (F.col("execution_timestamp") + F.lit(shift)).alias("timestamp")) for name, shift in instants])))
    counted = {"n": F.lit(1), "n_cpu": F.col("cpu_utilization").isNotNull().cast("int"), "n_cost": F.col("cost").isNotNull().cast("int")}
    summed = {m: F.coalesce(F.col(c).cast("decimal(28,15)"), F.lit(0)) for m, c in (("cpu", "cpu_utilization"), ("cost", "cost"))}
    totals = [*counted, *summed]
    readings = current_readings(raw).select(*SERIES, "timestamp", *[c.alias(name) for name, c in (counted | summed).items()])
    rows = readings.unionByName(asked, allowMissingColumns=True).withColumn("hour", hour_start())
    # A window holds readings from its start on, so a question comes before readings of the same instant.
    upto = Window.partitionBy(*SERIES, "hour").orderBy("timestamp", F.col("id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    hours = rows.groupBy(*SERIES, "hour").agg(*[F.sum(t).alias(f"_{t}") for t in totals])
    earlier = Window.partitionBy(*SERIES).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*[F.col(c).alias(f"_{c}") for c in (*SERIES, "hour")], *[F.sum(f"_{t}").over(earlier).alias(f"_{t}") for t in totals])
    points = rows.select("id", "point", *SERIES, "hour", *[F.sum(t).over(upto).alias(t) for t in totals]).filter("id IS NOT NULL")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*SERIES, "hour")]
    points = points.join(hours, same).select("id", "point", *[(F.coalesce(t, F.lit(0)) + F.coalesce(f"_{t}", F.lit(0))).alias(t) for t in totals])
    by_id = points.groupBy("id").agg(*[F.max(F.when(F.col("point") == p, F.col(t))).alias(f"{t}_{p}") for p, _ in instants for t in totals])

    def between(total: str, start: str, end: str) -> Column:
        return F.col(f"{total}_{end}") - F.col(f"{total}_{start}")

    def mean(measure: str, start: str, end: str) -> Column:
        n = between(f"n_{measure}", start, end)
        return F.when(n > 0, between(measure, start, end).cast("double") / n)

    sides = (("before", "before", "at"), ("after", "at", "after"))
    found = by_id.select(
        "id", *[between("n", *ends).cast("bigint").alias(f"readings_{side}") for side, *ends in sides],
        *[mean(m, *ends).alias(f"avg_{m}_{side}") for m in ("cpu", "cost") for side, *ends in sides])
    return done.select("id", "action_type").join(found, "id").withColumn("cost_change", F.col("avg_cost_after") - F.col("avg_cost_before"))


def cost_anomalies(raw: DataFrame, threshold: float = 3.0, days: int = 7) -> DataFrame:
    """Daily cost of each series against the ``days`` calendar days before, to flag spikes.

    Days without readings count as 0 without having rows. The first ``days`` days of a
    series have nothing to be compared with.
    """
    daily = current_readings(raw).groupBy(*SERIES, utc_date().alias("date")).agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("daily_cost"))
    series = Window.partitionBy(*SERIES)
    day = F.unix_date("date")
    before = series.orderBy("day").rangeBetween(-days, -1)
    daily = daily.withColumn("day", day).withColumns({
        "first_day": F.min("day").over(series), "earlier": F.collect_list("daily_cost").over(before)})
    known = F.concat("earlier", F.array_repeat(F.lit(0.0), F.lit(days) - F.size("earlier")))
    complete = F.col("first_day") <= F.col("day") - days
    add = lambda a, x: a + x
    daily = daily.withColumn("known", F.when(complete, known)).withColumn("trailing_mean", F.aggregate("known", F.lit(0.0), add) / days)
    spread = F.aggregate(F.transform("known", lambda x: (x - F.col("trailing_mean")) ** 2), F.lit(0.0), add)
    equal = F.array_max("known") == F.array_min("known")
    daily = daily.withColumn("trailing_std", F.when(equal, 0.0).otherwise(F.sqrt(spread / (days - 1))))
    z = F.when(~equal, (F.col("daily_cost") - F.col("trailing_mean")) / F.col("trailing_std"))
    return daily.withColumn("z_score", z).select(
        *SERIES, "date", "daily_cost", "trailing_mean", "trailing_std", "z_score",
        F.coalesce(F.abs("z_score") > threshold, F.lit(False)).alias("anomalous"))


def forecast_coverage(raw: DataFrame, predictions: DataFrame) -> DataFrame:
    """Share of each service's readings per UTC day that have a forecast, whenever it was made."""
    forecast = predictions.select(*READING_KEY).distinct().withColumn("forecast", F.lit(1))
    both = current_readings(raw).select(*READING_KEY).join(forecast, list(READING_KEY), "left")
    counts = both.groupBy("service_id", utc_date().alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("forecast").alias("forecasts"))
    return counts.withColumn("coverage", F.col("forecasts") / F.col("readings"))


def retraining_check(
    raw: DataFrame, predictions: DataFrame, baseline_until: dt.datetime | str = "2024-01-29", max_mae: float = 0.10,
    max_rmse: float = 0.15, threshold: float = 0.05,
) -> DataFrame:
    """For each week after the baseline, whether telemetry drifted from it or forecasts went wrong.

    Drift is a two-sample Kolmogorov-Smirnov test per measure. All weeks and measures are
    compared in one ordered pass: at each value of a week, its own running count meets that
    of the baseline, with and without the readings at that value.
    """
    cut = instant(baseline_until)
    week = F.when(F.col("timestamp") >= cut, F.to_date(F.date_trunc("week", "timestamp")))
    readings = current_readings(raw).withColumn("week", week)
    values = readings.select("week", F.inline(F.array(*[
        F.struct(F.lit(i).alias("measure"), F.col(m).cast("double").alias("value")) for i, m in enumerate(MEASURES)
    ]))).filter("value IS NOT NULL").withColumn("old", F.col("week").isNull().cast("long"))
    counts = values.groupBy("measure", "value", "week").agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new")).checkpoint(eager=True)
    base = running_totals(counts, "value", ["old"], ["measure"])
    weekly = running_totals(counts.filter("week IS NOT NULL"), "value", ["new"], ["measure", "week"])
    n_old = counts.groupBy("measure").agg(F.sum("old").alias("n_old"))
    n_new = counts.filter("week IS NOT NULL").groupBy("measure", "week").agg(F.sum("new").alias("n_new"))
    met = weekly.join(base, ["measure", "value"]).join(n_old, "measure").join(n_new, ["measure", "week"]).filter("n_old > 0")
    gap = F.greatest(
        F.abs(F.col("cum_old") / F.col("n_old") - F.col("cum_new") / F.col("n_new")),
        F.abs((F.col("cum_old") - F.col("old")) / F.col("n_old") - (F.col("cum_new") - F.col("new")) / F.col("n_new")))
    gaps = met.groupBy("measure", "week", "n_old", "n_new").agg(F.max(gap).alias("gap"))
    scaled = F.col("gap") * F.sqrt(F.col("n_old") * F.col("n_new").cast("double") / (F.col("n_old") + F.col("n_new")))
    drifted = gaps.filter(ks_p_value(scaled) < threshold).groupBy("week").agg(F.sort_array(F.collect_list("measure")).alias("measures"))

    error = F.col("predicted_cpu") - F.col("cpu_utilization")
    errors = scored_readings(raw, predictions).filter(F.col("timestamp") >= cut).groupBy(week.alias("week")).agg(
        F.avg(F.abs(error)).alias("mae_cpu"), F.sqrt(F.avg(error * error)).alias("rmse_cpu"))
    named = F.transform(F.coalesce("measures", F.array().cast("array<int>")), lambda i: F.array(*map(F.lit, MEASURES))[i])
    weeks = readings.filter("week IS NOT NULL").select("week").distinct().join(errors, "week", "left").join(drifted, "week", "left")
    wrong = F.coalesce(F.col("mae_cpu") > max_mae, F.lit(False)) | F.coalesce(F.col("rmse_cpu") > max_rmse, F.lit(False))
    return weeks.select(
        "week", "mae_cpu", "rmse_cpu", named.alias("drifted_features"), (F.col("measures").isNotNull() | wrong).alias("retrain"))
