import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["player_gameweeks", "feed_lines", "point_revisions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pitchside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pitchside-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables: str, sql: str) -> pd.DataFrame:
    return duck(tables).execute(sql).fetchdf()


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.value
    return v


def _key(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, (bool, int, float)):
        return (1, round(float(v), 4), "")
    return (2, 0.0, str(v))


def rows_of(pdf: pd.DataFrame) -> list:
    obj = pdf.astype(object)
    rows = [tuple(_plain(v) for v in r) for r in obj.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Same columns, same multiset of rows; floats equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = rows_of(actual), rows_of(expected)
    for ra, re_ in zip(a, e):
        for va, ve, name in zip(ra, re_, actual.columns):
            if va is None or ve is None:
                assert va is None and ve is None, (name, ra, re_)
            elif isinstance(va, (int, float)) and not isinstance(va, bool) and isinstance(ve, (int, float)):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=max(abs_, 1e-9)), (name, ra, re_)
            else:
                assert va == ve, (name, ra, re_)


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
