"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

import spendlens

TABLES = [
    "transactions", "applications", "model_scores", "bin_edges", "length_buckets",
    "embedding_sizes", "feature_lists", "rnn_weights", "score_deliveries", "transaction_deliveries",
]


def sql_text(relative: str) -> str:
    """SQL kept beside the code it checks, e.g. ``operators/amount_profile.sql``."""
    return (Path(spendlens.__file__).parent / relative).read_text()


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, tuple) else (1, v) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, rel=1e-9, abs_=1e-9) -> None:
    actual = spark_df.toPandas()
    columns = list(actual.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in expected.columns], (columns, list(expected.columns))
    expected = expected.copy()
    expected.columns = columns
    a_rows = rows_of(actual, columns)
    e_rows = rows_of(expected, columns)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    if keys:
        idx = [columns.index(k) for k in keys]
        a_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a_rows.sort(key=_sort_key)
        e_rows.sort(key=_sort_key)
    for a, e in zip(a_rows, e_rows):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, e)), (a, e)
