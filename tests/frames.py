"""Helpers to compare a Spark result with an expected table, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(v) for v in r) for r in df.collect()]


def duckdb_connection(tables_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con


def duckdb_rows(sql: str, tables_dir: str, names: list[str]) -> tuple[list[str], list[tuple]]:
    rel = duckdb_connection(tables_dir, names).sql(sql)
    return list(rel.columns), [tuple(_plain(v) for v in r) for r in rel.fetchall()]


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_tuple") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, f"{float(v):+.9e}")
    return (3, repr(v))


def assert_same_rows(actual, expected, rel: float = 1e-9, label: str = "") -> None:
    """Same columns and the same multiset of rows; floats within a relative tolerance."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), (label, a_cols, e_cols)
    assert len(a_rows) == len(e_rows), (label, len(a_rows), len(e_rows))
    a = sorted(a_rows, key=lambda r: tuple(_key(v) for v in r))
    e = sorted(e_rows, key=lambda r: tuple(_key(v) for v in r))
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(a_cols, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, (label, c, ra, re_)
            elif isinstance(va, float) or isinstance(ve, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (label, c, ra, re_)
            else:
                assert va == ve, (label, c, ra, re_)
