"""Shared fixtures: one local Spark session, the table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from lidarmap.session import get_session

TABLES = ("las_headers", "las_points", "dem_tiles", "observers", "tile_requests", "color_ramps")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = get_session("local[8]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    if s.sparkContext.getCheckpointDir() is None and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def oracle(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).sql(sql).df()


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same keys, equal values (floats within tolerance, NaN equals null)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, i, x, y)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, i, x, y)
            else:
                assert x == y, (col, i, x, y)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
