"""Window features against brute-force computations on small hand-built series."""

import datetime as dt
import math
import random
import re

import pandas as pd
import pytest

from fleetscope.operators import features

T0 = dt.datetime(2024, 1, 5, 6, 0)


def _series(spark):
    """Interleaved series of 1, 24, 25 and 60 readings, with gaps and an all-null column."""
    rnd = random.Random(11)
    rows = []
    for sid, n in (("a", 1), ("b", 24), ("c", 25), ("d", 60)):
        for i in range(n):
            ts = T0 + dt.timedelta(minutes=37 * i + rnd.randint(0, 20))
            cpu = None if rnd.random() < 0.2 else round(rnd.random(), 3)
            mem = None if sid == "b" else round(rnd.random(), 3)
            rows.append((ts, f"service-{sid}", "cluster-00" if sid != "d" else None, cpu, mem,
                         round(rnd.random() * 10, 2), 1.0, 0))
    rnd.shuffle(rows)
    schema = ("timestamp timestamp, service_id string, cluster_id string, cpu_utilization double, "
              "memory_utilization double, network_utilization double, cost double, scale_event int")
    return spark.createDataFrame(rows, schema)


def test_fill_missing_law_and_order(spark):
    df = _series(spark)
    out = features.fill_missing(df).toPandas()
    assert out[["cpu_utilization", "memory_utilization", "network_utilization"]].notna().all().all()
    src = df.toPandas().sort_values(["service_id", "timestamp"])
    for sid, g in src.groupby("service_id"):
        filled = g["cpu_utilization"].ffill().bfill()
        got = out[out.service_id == sid].sort_values("timestamp")["cpu_utilization"].to_numpy()
        if filled.notna().all():
            assert got == pytest.approx(filled.to_numpy())


def test_rolling_and_lags_match_pandas(spark):
    df = features.fill_missing(_series(spark))
    out = features.lag_features(features.rolling_features(df, windows=(6, 24)), n_lags=3).toPandas()
    src = df.toPandas()
    for sid, g in src.groupby("service_id"):
        g = g.sort_values("timestamp")
        o = out[out.service_id == sid].sort_values("timestamp")
        for n in (6, 24):
            r = g["cpu_utilization"].rolling(n, min_periods=1)
            assert o[f"cpu_utilization_rolling_mean_{n}"].to_numpy() == pytest.approx(r.mean().to_numpy())
            assert o[f"cpu_utilization_rolling_max_{n}"].to_numpy() == pytest.approx(r.max().to_numpy())
            std = r.std().to_numpy()
            got = o[f"cpu_utilization_rolling_std_{n}"].to_numpy(dtype=float)
            assert got == pytest.approx(std, nan_ok=True)
        assert o["cpu_utilization_lag_3"].to_numpy(dtype=float) == pytest.approx(
            g["cpu_utilization"].shift(3).to_numpy(dtype=float), nan_ok=True)


def test_long_frames_are_put_together_from_shorter_ones(spark):
    """Only means go through 168 readings; the joined frames equal pandas' own, gaps and equal values included."""
    rnd = random.Random(3)
    values = [None if i % 7 == 0 else 100 * rnd.random() for i in range(300)] + [0.1] * 200 + [None] * 200
    rows = [(T0 + dt.timedelta(minutes=i), "service-a", None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "timestamp timestamp, service_id string, cluster_id string, cpu_utilization double")
    out = features.rolling_features(df, ["cpu_utilization"], chunk_rows=200)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    long_frame = r"(\w+)\([^()]*\) windowspecdefinition\([^()]*specifiedwindowframe\(RowFrame, -167"
    assert set(re.findall(long_frame, plan)) == {"avg"}
    got = out.toPandas().sort_values("timestamp")
    series = pd.Series([math.nan if v is None else v for v in values])
    for n in (6, 24, 168):
        for stat in ("mean", "std", "min", "max"):
            want = getattr(series.rolling(n, min_periods=2 if stat == "std" else 1), stat)().to_numpy()
            assert got[f"cpu_utilization_rolling_{stat}_{n}"].to_numpy(dtype=float) == pytest.approx(
                want, rel=1e-9, abs=1e-7, nan_ok=True)
    assert got["cpu_utilization_rolling_std_168"].to_numpy()[490] == 0


def test_sequences_count_and_content(spark):
    df = _series(spark)
    seq = features.create_sequences(df).toPandas()
    src = df.toPandas().dropna(subset=["cpu_utilization"])
    for sid, g in src.groupby("service_id"):
        g = g.sort_values("timestamp")
        s = seq[seq.service_id == sid].sort_values("timestamp")
        assert len(s) == max(0, len(g) - 24)
        if len(s):
            assert list(s.iloc[0]["sequence"]) == pytest.approx(list(g["cpu_utilization"].iloc[:24]))


def test_normalize_requires_fit(spark):
    s = features.Scaler(["x"])
    with pytest.raises(RuntimeError):
        s.transform(spark.createDataFrame([(1.0,)], "x double"))
    fitted = s.fit(spark.createDataFrame([(2.0,), (2.0,)], "x double"))
    assert fitted.stats["x"] == (2.0, 1.0)  # constant column: std replaced by 1


def test_feature_table_has_130_columns(spark):
    df = _series(spark)
    out = features.engineer_features(df)
    assert len(out.columns) == 130
    pdf = df.toPandas()
    # Every reading past the 24-reading warm-up of its series stays; no nulls remain.
    series = pdf.groupby(["service_id", "cluster_id"], dropna=False).size()
    assert out.count() == sum(max(0, n - 24) for n in series)
    assert pd.isna(out.drop("cluster_id").toPandas()).sum().sum() == 0


def test_chunked_row_windows_equal_whole_series(spark):
    """Tiny chunks force many chunk boundaries; results must not change."""
    df = features.fill_missing(_series(spark))
    for fn in (lambda c: features.rolling_features(df, windows=(6, 24), chunk_rows=c),
               lambda c: features.lag_features(df, n_lags=5, chunk_rows=c),
               lambda c: features.create_sequences(df, chunk_rows=c)):
        whole, chunked = fn(None), fn(30)
        assert whole.count() == chunked.count()
        assert whole.exceptAll(chunked).count() == 0


def test_fill_in_hour_buckets_equals_whole_series(spark):
    df = _series(spark)
    cols = ["service_id", "timestamp"]
    whole = features.fill_missing(df, chunk_rows=None).toPandas().sort_values(cols).reset_index(drop=True)
    # chunk_rows=1 forces the per-hour two-level fill.
    split = features.fill_missing(df, chunk_rows=1).toPandas().sort_values(cols).reset_index(drop=True)
    for c in ("cpu_utilization", "memory_utilization", "network_utilization"):
        # The all-null fallback mean may differ in the last bit with the summation order.
        assert split[c].to_numpy() == pytest.approx(whole[c].to_numpy(), rel=1e-12)
