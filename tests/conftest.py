"""Shared fixtures: one local Spark session and DuckDB views of a table folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from candlewick.session import build_session

LANDED = ["candles", "kline_payloads", "exchange_info", "futures_snapshots", "outbox_log"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("candlewick-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-ckpt-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NA:
        return "None"
    if isinstance(v, float) and math.isnan(v):
        return "None"
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_cell(x) for x in v])
    return str(v)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object or str(df[c].dtype) in ("boolean", "bool"):
            df[c] = df[c].map(_cell)
    return df.sort_values(list(df.columns), kind="mergesort").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as bags of rows; floats equal up to ``rel``."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _normal(got), _normal(want)
    for c in g.columns:
        if g[c].dtype.kind in "fiu" and w[c].dtype.kind in "fiu":
            a = g[c].astype(float).to_numpy()
            b = w[c].astype(float).to_numpy()
            same = (np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= rel * np.maximum(1.0, np.maximum(np.abs(a), np.abs(b))))
            assert same.all(), f"column {c} differs: {a[~same][:5]} vs {b[~same][:5]}"
        else:
            diff = g[c].astype(str).to_numpy() != w[c].astype(str).to_numpy()
            assert not diff.any(), f"column {c} differs: {g[c][diff].head(3).tolist()} vs {w[c][diff].head(3).tolist()}"
