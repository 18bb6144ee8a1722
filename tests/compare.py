"""Multiset comparison of a Spark result with a DuckDB reference result."""

import math

import duckdb
import pandas as pd

TABLES = ["mrv_reports", "ship_registry", "ais_messages", "forecast_docs"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 1)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def assert_same_rows(spark_df, expected: pd.DataFrame, ignore=("loaded_at",), abs_tol=0.0101, rel_tol=1e-9):
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in ignore]
    assert list(cols) == [c for c in expected.columns if c not in ignore], (cols, list(expected.columns))
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
