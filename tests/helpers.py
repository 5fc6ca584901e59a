"""Test helpers: run equivalent SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["raw_transfers", "raw_accounts", "raw_attempt_lines", "currency_list",
              "payment_format_list"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under
    the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4))
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck, columns=None, rel=1e-9, abs_tol=1e-6):
    """Compare two row multisets, floats with tolerance; columns by position."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"widths differ at {i}: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, abs_tol), (
                f"row {i} col {columns[j] if columns else j}: spark {x!r} vs sql {y!r}\n{a}\n{b}")


def assert_matches_sql(df, sql: str, source_dir: str, **tol):
    cols, rows = duck_rows(sql, source_dir)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], rows, cols, **tol)
