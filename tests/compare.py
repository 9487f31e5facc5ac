"""Comparing a Spark result with a DuckDB result, row for row, with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "respondents_train", "respondents_test", "train_outcomes", "question_codebook", "tuning_candidates",
    "fitted_models", "fitted_weights", "grid_cache",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, v if not isinstance(v, float) else round(v, 9)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                     rtol: float = 1e-6, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
    order = keys or cols
    idx = [cols.index(k) for k in order]
    a = sorted(rows_of(actual, cols), key=lambda r: _key([r[i] for i in idx]))
    e = sorted(rows_of(expected, cols), key=lambda r: _key([r[i] for i in idx]))
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rtol, abs_tol=atol), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
