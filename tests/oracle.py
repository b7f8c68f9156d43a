"""Compare a Spark result with reference SQL run by DuckDB over the same feeds."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

FEEDS = ["team_game_log", "player_box", "player_directory", "player_bio", "player_career",
         "team_ratings", "teams", "seasons", "player_box_fixes",
         "playoff_log", "playoff_bracket"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            v = round(v, 4)
        elif isinstance(v, int) and not isinstance(v, bool):
            v = float(v)
        return (v is None, str(type(v)), v if v is not None else 0)
    return tuple(k(v) for v in row)


def assert_same(spark_df, sql: str, root: str, rel_tol: float = 1e-6):
    """Assert equal column names and equal rows as multisets (floats within tolerance)."""
    expected = duck(root).execute(sql).fetchdf()
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = sorted(rows_of(got), key=_sort_key), sorted(rows_of(expected), key=_sort_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert _close(a, b, rel_tol), (a, b)


def _close(x, y, rel_tol) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel_tol) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6)
    return x == y
