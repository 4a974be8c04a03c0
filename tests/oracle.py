"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_connection(base_dir: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, digits: int = 9):
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "<null>"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0:
            return "0"
        if float(value).is_integer() and abs(value) < 1e15:
            return str(int(value))
        return f"{value:.{digits}g}"
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    if hasattr(value, "is_integer") and not isinstance(value, int):
        return normalise(float(value), digits)
    return str(value)


def _close(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    numeric = (int, float)
    if isinstance(a, numeric) and isinstance(b, numeric) or hasattr(a, "is_integer") and hasattr(b, "is_integer"):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return fa == fb or math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    return normalise(a) == normalise(b)


def _nan_to_none(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def canonical(rows, digits: int = 6):
    """Rows in a stable order: sorted on values rounded to ``digits`` significant digits."""
    rows = [tuple(_nan_to_none(v) for v in row) for row in rows]
    return sorted(rows, key=lambda row: tuple(normalise(v, digits) for v in row))


def assert_matches_sql(df, base_dir: str, sql: str, digits: int = 6):
    """Same columns, same row count, and row-by-row equal values (doubles to 1e-9 relative)."""
    con = duckdb_connection(base_dir)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = canonical(cur.fetchall(), digits)
    assert df.columns == expected_cols, f"columns differ:\n{df.columns}\n{expected_cols}"
    got = canonical(df.collect(), digits)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        same = len(a) == len(b) and all(
            (x is None and y is None) or (x is not None and y is not None and _close(x, y)) for x, y in zip(a, b)
        )
        assert same, f"first differing row:\n{a}\n{b}"
