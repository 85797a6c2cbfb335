"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

Test tables come from the folder named by the TEST_DATA_DIR environment
variable, which holds the sf0.001, sf0.01, sf0.1 and odd table folders.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tripwire.session import build_session

TABLES = ("feed_messages", "landed_lines", "labelled_cases", "model_scores")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripwire-test-")
    session = build_session(app_name="tripwire-tests", master="local[8]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tripwire-case-")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item"):
        return _normal(value.item())
    if isinstance(value, datetime.date):
        value = pd.Timestamp(value)
        return value.tz_localize(None) if value.tzinfo else value
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(left: list[tuple], right: list[tuple], rel=1e-9, abs_tol=1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (ra, rb)
                elif math.isinf(va) or math.isinf(vb):
                    assert va == vb, (ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def assert_matches_sql(df, sql: str, folder: str, rel=1e-9, abs_tol=1e-9):
    """The Spark result equals DuckDB's result of `sql` over the folder's tables."""
    columns = df.columns
    expected = duckdb_frame(sql, folder)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = df.toPandas()
    assert_same_rows(rows_of(got, columns), rows_of(expected, columns), rel, abs_tol)
