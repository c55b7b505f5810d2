"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from marketlens.session import local_session

TABLES = ["scraped_articles", "price_bars", "listings", "sectors", "news_responses", "transcript_files"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="marketlens-tests")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def _key(v) -> str:
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, float) and v == int(v):
        return str(int(v))
    return str(v)


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[list]:
    return [[_norm(v) for v in row] for row in pdf[cols].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-7, abs_: float = 1e-9):
    """Compare a Spark result with expected rows on the shared columns, matched by key."""
    got = spark_df.toPandas()
    cols = [c for c in spark_df.columns if c in expected.columns]
    assert set(key) <= set(cols), (key, cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = {tuple(map(_key, r[: len(key)])): r for r in rows_of(got, key + [c for c in cols if c not in key])}
    e = {tuple(map(_key, r[: len(key)])): r for r in rows_of(expected, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == e.keys(), f"keys differ: {sorted(set(g) ^ set(e))[:5]}"
    names = key + [c for c in cols if c not in key]
    bad = []
    for k in g:
        for name, a, b in zip(names, g[k], e[k]):
            if not _close(a, b, rel, abs_):
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
