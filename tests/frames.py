"""Comparison of Spark results with DuckDB results for tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["country_scores", "port_index", "trade_flows", "waterway_transits", "route_legs"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat().replace("T", " ")[:19] if len(v.isoformat()) > 10 else v.isoformat() + " 00:00:00"
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, absolute=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, name: str = "", rel: float = 1e-9):
    cols = list(ref_pdf.columns)
    assert list(spark_pdf.columns) == cols, f"{name}: columns {list(spark_pdf.columns)} != {cols}"
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(ref_pdf, cols), key=_key)
    assert len(a) == len(b), f"{name}: {len(a)} rows != {len(b)} expected rows"
    bad = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {bad[:3]}"
