"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import importlib
import math
import os

import duckdb
import pandas as pd

SQL_MODULES = (
    "fleetscope.operators.reports_sql",
    "fleetscope.operators.profiling_sql",
    "fleetscope.operators.features_sql",
    "fleetscope.operators.incidents_sql",
    "fleetscope.operators.evaluation_sql",
    "fleetscope.operators.monitoring_sql",
    "fleetscope.operators.dashboard_sql",
    "fleetscope.sources.ingest_sql",
    "fleetscope.streaming.streaming_sql",
)


def reference_statements() -> dict[str, str]:
    """Every ``NAME_SQL`` constant of the library, keyed by ``name``."""
    out = {}
    for mod_name in SQL_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = getattr(mod, attr)
    return out


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return str(sorted(v.items()))
    if hasattr(v, "__len__") and not isinstance(v, str):
        if len(v) and isinstance(v[0], tuple):
            return str(sorted(v))
        return str([_cell(x) for x in v])
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _key(x):
    if x is None:
        return (2, 0.0, "")
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (0, round(float(x), 9), "")
    return (1, 0.0, str(x))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-9 * (1 + abs(b))
    return str(a) == str(b)


def compare(spark_df, root: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    for r1, r2 in zip(_rows(got), _rows(want)):
        if not all(_close(a, b) for a, b in zip(r1, r2)):
            problems.append(f"{r1} != {r2}")
            if len(problems) > 3:
                break
    return problems
