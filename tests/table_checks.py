"""Comparing Spark results with reference SQL over the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy of the tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "dss_region", "dss_nation", "dss_customer", "dss_order", "dss_supplier", "dss_part",
    "dss_partsupp", "dss_lineitem", "dss_remark", "dss_delivery", "events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(source_dir: str, sql: str) -> pd.DataFrame:
    return duck(source_dir).execute(sql).fetchdf()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    def key(row):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)
    return sorted(records, key=key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def _round_floats(row: tuple) -> tuple:
    return tuple(round(x, 4) if isinstance(x, float) else x for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Compare a Spark result with an expected pandas frame as multisets of
    rows, by column position, with a relative tolerance on floats."""
    got = [tuple(_normal(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_normal(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got_sorted = sorted(got, key=lambda r: repr(_round_floats(r)))
    want_sorted = sorted(want, key=lambda r: repr(_round_floats(r)))
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"


def assert_matches_sql(spark_df, source_dir: str, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_df, sql_frame(source_dir, sql), rel)
