"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(table_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every table of ``table_dir`` as a view of its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_null(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _plain(v):
    if _is_null(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "date") and hasattr(b, "year") and not hasattr(b, "date"):
        return a.date() == b
    if hasattr(b, "date") and hasattr(a, "year") and not hasattr(a, "date"):
        return b.date() == a
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.itertuples(index=False)]


def assert_same_rows(expected: pd.DataFrame, got: pd.DataFrame, rel: float = 1e-6) -> None:
    """Equal as multisets of rows, floats within ``rel``, NULL equal to NULL."""
    assert list(expected.columns) == list(got.columns)
    er, gr = sorted(rows_of(expected), key=_sort_key), sorted(rows_of(got), key=_sort_key)
    assert len(er) == len(gr), f"{len(er)} expected rows, {len(gr)} rows"
    bad = [(e, g) for e, g in zip(er, gr) if not all(_same(x, y, rel) for x, y in zip(e, g))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
