"""Helpers for comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = [
    "fund_master",
    "nav_history",
    "scheme_performance",
    "investor_transactions",
    "portfolio_holdings",
    "benchmark_indices",
    "benchmark_total_returns",
    "aum_by_fund_house",
    "monthly_sip_inflows",
    "category_inflows",
    "industry_folio_count",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "isoformat") and type(v).__name__ == "datetime":
        return v.date()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else f"{x:.6g}") for x in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)), key=_key)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Assert the Spark DataFrame holds the same multiset of rows as ``expected``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got, got.columns)
    b = rows_of(expected, expected.columns)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
