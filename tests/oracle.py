"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from cohortlab.sources.schemas import ALL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))

    def sort_key(r):
        return tuple(
            (x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0)) for x in r
        )

    return sorted(out, key=sort_key)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, base_dir: str) -> tuple[list, list]:
    """Rows of the Spark result and of the SQL as sorted tuples; the column
    names must agree."""
    got = spark_df.toPandas()
    con = duck(base_dir)
    want = con.execute(sql).df()
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    return rows_of(got), rows_of(want)


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got, want = compare(spark_df, sql, base_dir)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    diff = [
        (a, b) for a, b in zip(got, want)
        if len(a) != len(b) or not all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    ]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
