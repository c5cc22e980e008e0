"""Compare a Spark result with the reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("loan_records", "loan_files", "loan_rejections", "loan_payments")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is not None and not isinstance(x, str) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
        a = a.date() if isinstance(a, datetime.datetime) else a
        b = b.date() if isinstance(b, datetime.datetime) else b
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, ordered: bool = False) -> None:
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    left, right = _rows(spark_df), _rows(ref_df)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark {a}\n   ref {b}"
