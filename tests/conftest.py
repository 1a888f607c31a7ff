"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-test-")
    session = (SparkSession.builder.master("local[4]").appName("quarry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL in DuckDB over every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tz_localize") or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return int(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:030.12f}")
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                        rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9) -> None:
    assert_frames_match(df.toPandas(), duck(sql, data_dir), ordered=ordered, rel=rel)


def assert_same_bag(df, sql: str, data_dir: str, round_cols: tuple[str, ...] = (),
                    digits: int = 9) -> None:
    """Compare a large result with SQL as bags, inside DuckDB.

    The Spark result is written to Parquet and both sides are compared with
    EXCEPT ALL in each direction; float columns in ``round_cols`` are rounded.
    """
    out = tempfile.mkdtemp(prefix="quarry-bag-")
    df.write.mode("overwrite").parquet(out + "/r")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cols = df.columns
    sel = ", ".join(f'round("{c}", {digits}) AS "{c}"' if c in round_cols else f'"{c}"' for c in cols)
    con.execute(f"CREATE TEMP TABLE a AS SELECT {sel} FROM read_parquet('{out}/r/*.parquet')")
    con.execute(f"CREATE TEMP TABLE e AS SELECT {sel} FROM ({sql})")
    n_a = con.execute("SELECT count(*) FROM a").fetchone()[0]
    n_e = con.execute("SELECT count(*) FROM e").fetchone()[0]
    extra = con.execute("SELECT * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM e) LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM a) LIMIT 5").fetchall()
    assert n_a == n_e and not extra and not missing, (n_a, n_e, extra, missing)
