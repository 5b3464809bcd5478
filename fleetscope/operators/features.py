"""Feature engineering over current readings, per series in time order.

A series is one ``(service_id, cluster_id)``. All window features of one
kind share a single partitioning and ordering, so Spark plans them as one
shuffle and one sort however many columns are asked for.

Row-window features (rolling, lag, sequences) count readings, not time: a
frame of 24 is the reading and the 23 readings before it in its series.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetscope.functions.columns import day_of_week, two_pi_ratio
from fleetscope.operators.series_chunks import chunk_window, chunked
from fleetscope.schemas import METRICS, READING_KEY, SERIES
from fleetscope.session import work_dir

ROLLING_WINDOWS = (6, 24, 168)
# Rows of one series per task for row-count windows (plus the look-back as context).
CHUNK_ROWS = 100_000
N_LAGS = 24
SEQ_LENGTH = 24


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("timestamp")


def _in_series_order(df: DataFrame, add: Callable[[DataFrame, WindowSpec], DataFrame], lookback: int,
                     chunk_rows: int | None) -> DataFrame:
    """Let ``add`` add row-window columns to ``df``, with a window over each series in time order.

    With ``chunk_rows`` longer series are cut into exact chunks with context
    (see ``series_chunks``) so no task holds many more than ``chunk_rows`` plus
    ``lookback`` rows of a series; without it each series is one partition.
    """
    if not chunk_rows:
        return add(df, series_window())
    out = add(chunked(df, lookback, chunk_rows), chunk_window())
    return out.filter("_owner").drop("_chunk", "_owner")


def _row_window_select(df: DataFrame, exprs, lookback: int, chunk_rows: int | None) -> DataFrame:
    """Apply row-window columns (built by ``exprs(window)``) per series."""
    return _in_series_order(df, lambda d, w: d.select("*", *[c.alias(n) for n, c in exprs(w).items()]),
                            lookback, chunk_rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back, for jobs that go over the same rows several times."""
    path = f"{work_dir(df.sparkSession, purpose)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fill_missing(readings: DataFrame, cols: Sequence[str] = METRICS,
                 bucket: dt.timedelta = dt.timedelta(hours=1),
                 chunk_rows: int | None = CHUNK_ROWS) -> DataFrame:
    """Fill gaps per series: carry forward, then backward, then the column mean.

    Series of more than ``chunk_rows`` readings are filled in chunks (see
    ``series_chunks``), with the last and first value of every chunk carried
    to the chunks after and before it. Without ``chunk_rows`` each series is one
    partition. The last resort is the mean of each filled column over all rows.
    The readings are written to the work folder before and after the fills, so
    that they are neither prepared nor filled again for each of these steps.
    """
    upto = (Window.unboundedPreceding, 0)
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)

    def nearest(c: str, w: WindowSpec) -> list[Column]:
        return [F.col(c), F.last(c, ignorenulls=True).over(w.rowsBetween(*upto))]

    def oldest(c: str, w: WindowSpec) -> Column:
        return F.first(c, ignorenulls=True).over(w.rowsBetween(*whole))

    if not chunk_rows:
        w = series_window()
        filled = readings.withColumns({c: F.coalesce(*nearest(c, w), oldest(c, w)) for c in cols})
        return _with_means(stored(filled, "filled"), cols)

    placed = chunked(stored(readings, "readings"), 0, chunk_rows, bucket).drop("_owner")
    ends = placed.filter(F.col("_chunk").isNotNull()).groupBy(*SERIES, "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(f"_last_{c}") for c in cols],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(f"_first_{c}") for c in cols],
    )
    chunks = Window.partitionBy(*SERIES).orderBy("_chunk")
    carry = ends.select(
        *[F.col(c).alias(f"_k_{c}") for c in (*SERIES, "_chunk")],
        *[F.last(f"_last_{c}", ignorenulls=True).over(chunks.rowsBetween(Window.unboundedPreceding, -1))
          .alias(f"_in_{c}") for c in cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(chunks.rowsBetween(1, Window.unboundedFollowing))
          .alias(f"_back_{c}") for c in cols],
    )
    w = chunk_window()
    inside = placed.withColumns({f"_upto_{c}": F.coalesce(*nearest(c, w)) for c in cols}
                                | {f"_from_{c}": oldest(c, w) for c in cols})
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in SERIES]
    j = inside.join(F.broadcast(carry), [*same, F.col("_chunk") == F.col("_k__chunk")], "left")
    filled = j.select(*[F.coalesce(f"_upto_{c}", f"_in_{c}", f"_from_{c}", f"_back_{c}").alias(c) if c in cols else c
                        for c in readings.columns])
    return _with_means(stored(filled, "filled"), cols)


def _with_means(filled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Nulls that are left as the mean of their column; one aggregate gives all means."""
    means = filled.agg(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar()
    return filled.withColumns({c: F.coalesce(F.col(c), means[c]) for c in cols})


def temporal_features(df: DataFrame) -> DataFrame:
    """Ten calendar columns: hour, weekday, day, month, flags and cyclic encodings."""
    hour = F.hour("timestamp")
    dow = day_of_week("timestamp")
    return df.withColumns({
        "hour": hour,
        "day_of_week": dow,
        "day_of_month": F.dayofmonth("timestamp"),
        "month": F.month("timestamp"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "hour_sin": F.sin(two_pi_ratio(hour, 24)),
        "hour_cos": F.cos(two_pi_ratio(hour, 24)),
        "dow_sin": F.sin(two_pi_ratio(dow, 7)),
        "dow_cos": F.cos(two_pi_ratio(dow, 7)),
        "is_peak_hour": F.when((hour >= 8) & (hour <= 18), 1).otherwise(0),
    })


TEMPORAL_COLUMNS = ("hour", "day_of_week", "day_of_month", "month", "is_weekend",
                    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_peak_hour")


def _frame_statistics(cols: Sequence[str], frame: WindowSpec) -> Column:
    """Count, mean, summed squared deviations, least and greatest value of each column in a frame."""
    return F.struct(*[F.struct(
        F.count(c).over(frame).alias("n"), F.avg(c).over(frame).alias("mean"),
        (F.var_pop(c).over(frame) * F.count(c).over(frame)).alias("squares"),
        F.min(c).over(frame).alias("min"), F.max(c).over(frame).alias("max")).alias(c) for c in cols])


def _joined_statistics(cols: Sequence[str], parts: Sequence[str]) -> Column:
    """The same for the frames of several parts together; parts before the start of a series are null."""

    def joined(c: str) -> Column:
        def total(of: Callable[[Column], Column]) -> Column:
            return functools.reduce(operator.add, [F.coalesce(of(F.col(f"{p}.{c}")), F.lit(0)) for p in parts])

        n = total(lambda p: p["n"])
        least, greatest = (f(*[F.col(f"{p}.{c}.{end}") for p in parts]) for f, end in ((F.least, "min"), (F.greatest, "max")))
        mean = F.when(n > 0, total(lambda p: p["n"] * p["mean"]) / n)
        squares = total(lambda p: p["squares"] + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
        return F.struct(n.alias("n"), mean.alias("mean"), squares.alias("squares"), least.alias("min"),
                        greatest.alias("max")).alias(c)

    return F.struct(*[joined(c) for c in cols])


def _with_rolling(df: DataFrame, w: WindowSpec, cols: Sequence[str], windows: Sequence[int]) -> DataFrame:
    """Add the statistics of the last n readings for each n in ``windows``.

    A frame whose length is a multiple of a shorter one is put together from the
    statistics of that one at earlier readings, so that 168 readings cost 7 steps.
    Only means, which are cheap, add up the readings themselves: put together from
    parts they would differ in the last bit, which shows where they are rounded.
    """
    given = df.columns
    done: list[int] = []
    means = {f"_mean_{n}_{c}": F.avg(c).over(w.rowsBetween(1 - n, 0)) for n in windows for c in cols}
    df = df.withColumns(means)
    for n in sorted(set(windows)):
        part = max((m for m in done if n % m == 0), default=None)
        if part is None:
            df = df.withColumn(f"_of_{n}", _frame_statistics(cols, w.rowsBetween(1 - n, 0)))
        else:
            earlier = {f"_part_{k}": F.lag(f"_of_{part}", k).over(w) for k in range(part, n, part)}
            df = df.withColumns(earlier).withColumn(
                f"_of_{n}", _joined_statistics(cols, [f"_of_{part}", *earlier])).drop(*earlier)
        done.append(n)

    def statistic(c: str, stat: str, n: int) -> Column:
        of = F.col(f"_of_{n}.{c}")
        if stat != "std":
            return F.col(f"_mean_{n}_{c}") if stat == "mean" else of[stat]
        # Equal readings leave only the rounding of their means.
        spread = F.when(of["min"] == of["max"], 0.0).otherwise(of["squares"])
        return F.when(of["n"] > 1, F.sqrt(spread / (of["n"] - 1)))

    return df.select(*given, *[statistic(c, stat, n).alias(f"{c}_rolling_{stat}_{n}")
                               for c in cols for stat in ("mean", "std", "min", "max") for n in windows])


def rolling_features(df: DataFrame, cols=METRICS, windows=ROLLING_WINDOWS,
                     chunk_rows: int | None = CHUNK_ROWS) -> DataFrame:
    """Mean, sample std, min and max over the last n readings of each series."""
    return _in_series_order(df, lambda d, w: _with_rolling(d, w, cols, windows), max(windows) - 1, chunk_rows)


def lag_columns(cols=METRICS, n_lags: int = N_LAGS, w: Window | None = None) -> dict[str, Column]:
    w = w or series_window()
    return {f"{c}_lag_{k}": F.lag(c, k).over(w) for c in cols for k in range(1, n_lags + 1)}


def lag_features(df: DataFrame, cols=METRICS, n_lags: int = N_LAGS, chunk_rows: int | None = CHUNK_ROWS) -> DataFrame:
    """Values 1..n readings earlier in the series."""
    return _row_window_select(df, lambda w: lag_columns(cols, n_lags, w), n_lags, chunk_rows)


def interaction_columns() -> dict[str, Column]:
    cpu, mem, net = (F.col(c) for c in METRICS)
    total = F.lit(0.5) * cpu + F.lit(0.3) * mem + F.lit(0.2) * net
    return {
        "total_utilization": total,
        "cpu_memory_ratio": cpu / (mem + F.lit(1e-6)),
        "util_variance": F.abs(cpu - mem),
        "cost_per_util": F.col("cost") / (total + F.lit(1e-6)),
    }


def interaction_features(df: DataFrame) -> DataFrame:
    """Weighted total utilization, cpu-memory ratio and gap, cost per utilization."""
    return df.withColumns(interaction_columns())


INTERACTION_COLUMNS = ("total_utilization", "cpu_memory_ratio", "util_variance", "cost_per_util")


def engineer_features(readings: DataFrame, chunk_rows: int | None = CHUNK_ROWS) -> DataFrame:
    """Filled gaps, calendar, rolling, lag and interaction features (130 columns).

    Each series' first 24 readings, which have no full set of lags, are
    dropped; a missing ``scale_event`` means that nothing scaled. All window
    columns share one shuffle and sort.
    """
    scaled = F.coalesce("scale_event", F.lit(0)).alias("scale_event")
    base = readings.select(*READING_KEY, *METRICS, "cost", scaled)
    filled = fill_missing(base)
    feats = _in_series_order(
        filled, lambda d, w: _with_rolling(d, w, METRICS, ROLLING_WINDOWS).withColumns(lag_columns(w=w)),
        max(ROLLING_WINDOWS) - 1, chunk_rows)
    feats = interaction_features(temporal_features(feats.dropna(subset=[f"{c}_lag_{N_LAGS}" for c in METRICS])))
    added = set(TEMPORAL_COLUMNS)
    return feats.select(*filled.columns, *TEMPORAL_COLUMNS, *[c for c in feats.columns[len(filled.columns):] if c not in added])


def create_sequences(readings: DataFrame, seq_length: int = SEQ_LENGTH,
                     target_col: str = "cpu_utilization", chunk_rows: int | None = CHUNK_ROWS) -> DataFrame:
    """Pairs of the previous ``seq_length`` values of a series and the current one.

    Only readings with a value take part; a series of n such readings yields
    ``max(0, n - seq_length)`` pairs and pairs never cross series.
    """
    df = readings.filter(F.col(target_col).isNotNull()).select(*READING_KEY, target_col)
    seq = _row_window_select(
        df, lambda w: {"sequence": F.collect_list(target_col).over(w.rowsBetween(-seq_length, -1))},
        seq_length, chunk_rows)
    return seq.filter(F.size("sequence") == seq_length).select(
        *READING_KEY, "sequence", F.col(target_col).alias("label")
    )


class Scaler:
    """Z-score scaler: mean and population std fitted once, applied anywhere.

    The fitted statistics are a handful of numbers (two per column), so they
    are brought to the driver and applied as literals; ``save``/``load`` keep
    them with a model. A zero std is replaced by 1.
    """

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.stats: dict[str, tuple[float, float]] | None = None

    def fit(self, df: DataFrame) -> Scaler:
        row = df.agg(
            *[F.avg(c).alias(f"m_{c}") for c in self.cols],
            *[F.stddev_pop(c).alias(f"s_{c}") for c in self.cols],
        ).first()
        stats = {}
        for c in self.cols:
            mean, std = row[f"m_{c}"], row[f"s_{c}"]
            stats[c] = (mean, 1.0 if std is None or std == 0 else std)
        self.stats = stats
        return self

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        if self.stats is None:
            raise RuntimeError("Scaler.transform called before fit")
        exprs = {}
        for c, (mean, std) in self.stats.items():
            z = (F.col(c) - F.lit(mean)) / F.lit(std) if mean is not None else F.lit(None).cast("double")
            exprs[c + suffix] = z
        return df.withColumns(exprs)

    def to_dict(self) -> dict:
        return {"cols": self.cols, "stats": self.stats}

    @classmethod
    def from_dict(cls, d: dict) -> Scaler:
        s = cls(d["cols"])
        s.stats = {k: tuple(v) for k, v in d["stats"].items()} if d.get("stats") else None
        return s


def normalize_features(readings: DataFrame, split_at, cols=METRICS + ("cost",)) -> DataFrame:
    """Z-scores of the four measures with statistics from readings before ``split_at``."""
    from fleetscope.functions.columns import instant

    scaler = Scaler(cols).fit(readings.filter(F.col("timestamp") < instant(split_at)))
    names = {"cpu_utilization": "cpu_z", "memory_utilization": "memory_z",
             "network_utilization": "network_z", "cost": "cost_z"}
    out = scaler.transform(readings, suffix="__z")
    return out.select(*READING_KEY, *[F.col(c + "__z").alias(names.get(c, c + "_z")) for c in cols])


FAMILIES = {
    "temporal": lambda c: c in TEMPORAL_COLUMNS,
    "rolling": lambda c: "_rolling_" in c,
    "lag": lambda c: "_lag_" in c,
    "interaction": lambda c: c in INTERACTION_COLUMNS,
}


def feature_columns(df: DataFrame, target_col: str, groups: Sequence[str] | None = None) -> list[str]:
    """Numeric feature columns except keys and the target, optionally by family."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("double", "integer", "long", "float")
               and f.name not in (target_col, "reading_id", "id")]
    if groups:
        unknown = set(groups) - set(FAMILIES)
        if unknown:
            raise ValueError(f"unknown feature families: {sorted(unknown)}")
        numeric = [c for c in numeric if any(FAMILIES[g](c) for g in groups)]
    return numeric


def feature_matrix(features: DataFrame, target_col: str = "cpu_utilization",
                   groups: Sequence[str] | None = None) -> DataFrame:
    """Keyed feature vectors and label, assembled JVM-side by ``VectorAssembler``."""
    from pyspark.ml.feature import VectorAssembler

    cols = feature_columns(features, target_col, groups)
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    return assembler.transform(features).select(
        *READING_KEY, "features", F.col(target_col).alias("label")
    )
