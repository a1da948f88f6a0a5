"""Shared test helpers: order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["run_logs", "node_lines", "qos_lines", "plan_lines", "result_files"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dirs() -> list[str]:
    """Scale factors used for comparisons, plus the small table copy with odd rows when present."""
    root = data_root()
    dirs = [f"{root}/sf0.001", f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def _key(x, digits: int):
    if isinstance(x, float):
        return (False, f"{x:.{digits}g}")
    if isinstance(x, tuple):
        return (x is None, str(tuple(_key(y, digits) for y in x)))
    return (x is None, str(x))


def rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    out = [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(x, 6) for x in r))


def close(x, y, rel: float) -> bool:
    """Equality with a relative tolerance for doubles, element-wise for nested values."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 9) -> None:
    """Same columns and the same multiset of rows, doubles compared to `digits` significant digits."""
    mine = spark_df.toPandas()
    assert list(mine.columns) == list(duck_pdf.columns), (list(mine.columns), list(duck_pdf.columns))
    a, b = rows(mine, digits), rows(duck_pdf, digits)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} reference rows"
    diff = [(x, y) for x, y in zip(a, b) if not close(x, y, 10.0 ** -digits)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:2]}"
