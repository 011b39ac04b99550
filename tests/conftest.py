"""Shared fixtures: one local Spark session and the test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small `odd` copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest

from riskpulse.config import build_session

PROJECT_TABLES = ["bank_txns", "txn_labels", "txn_files", "vitals_feed", "threshold_feed", "alert_docs"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", app_name="riskpulse-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project tables of `data_dir` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value):
    """Comparable form of a result value: floats kept, naive UTC datetimes, tuples."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=_sort_key)


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    """Rows equal as multisets; floats within a relative tolerance (summation order differs)."""
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
