"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gearwatch.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gearwatch-tests-")
    session = build_session(
        "local[8]",
        app_name="gearwatch-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named tables of a data folder as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _normalise(pdf):
    """Timestamps as naive UTC, dates as timestamps, so both engines compare alike."""
    import datetime

    import pandas as pd

    out = pdf.copy()
    for c in out.columns:
        col = out[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[c] = col.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif col.dtype.kind == "M":
            out[c] = col.astype("datetime64[us]")
        elif col.dtype == object and col.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(col).astype("datetime64[us]")
        elif col.dtype == object and col.map(lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any():
            out[c] = col.map(lambda v: None if v is None else [str(x) for x in v])
    return out


def assert_frames_match(spark_pdf, oracle_pdf, keys: list[str], tol: float = 1e-9) -> None:
    """Same columns, same rows (by key), numbers equal within a tolerance."""
    import pandas as pd

    assert list(spark_pdf.columns) == list(oracle_pdf.columns)
    assert len(spark_pdf) == len(oracle_pdf)
    a = _normalise(spark_pdf).sort_values(keys, na_position="first").reset_index(drop=True)
    b = _normalise(oracle_pdf).sort_values(keys, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fi" and y.dtype.kind in "fi":
            both_null = x.isna() & y.isna()
            close = (x.astype(float) - y.astype(float)).abs() <= tol * (1 + y.astype(float).abs())
            assert (both_null | close).all(), f"column {c} differs"
        else:
            xs = [None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v) for v in x]
            ys = [None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v) for v in y]
            assert xs == ys, f"column {c} differs"
