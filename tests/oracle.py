"""Comparing a Spark result with a DuckDB query over the same catalog tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd catalogs."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_catalog(catalog_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(catalog_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
                out.append(datetime.datetime(v.year, v.month, v.day))
            elif isinstance(v, pd.Timestamp):
                out.append((v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime())
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                out.append(v.item())
            else:
                out.append(v)
        rows.append(tuple(out))
    return rows


def _key(row: tuple):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return _normalise(df.toPandas())


def assert_matches_sql(df, sql: str, catalog_dir: str, ordered: bool = False) -> int:
    """Assert that ``df`` has the SQL result's columns and the same rows.

    Rows are compared as multisets unless ``ordered``; doubles must agree to
    1e-9. Returns the row count.
    """
    con = duckdb_catalog(catalog_dir)
    expected_frame = con.execute(sql).df()
    actual_frame = df.toPandas()
    assert list(actual_frame.columns) == list(expected_frame.columns)
    actual, expected = _normalise(actual_frame), _normalise(expected_frame)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), (a, e)
    return len(actual)
