"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}"
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return "[" + ",".join(_norm(x) for x in list(v)) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{_norm(k)}:{_norm(x)}" for k, x in sorted(v.items())) + "}"
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return f"{v:.9g}"
    return str(v)


def canonical(rows: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in rows[columns].itertuples(index=False):
        cells = []
        for v in rec:
            if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
                v = dict(v)
            cells.append(_norm(v))
        out.append(tuple(cells))
    return sorted(out)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = canonical(got, list(got.columns))
    w = canonical(want, list(want.columns))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
