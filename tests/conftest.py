import collections
import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["score_lines", "game_events", "pipe_lines", "events"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyspark-tests-")
    session = (
        # Up to two attempts per task, so tests can check that retried tasks change no result.
        SparkSession.builder.master("local[4,2]")
        .appName("tallyspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="tallyspark-out-")


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a multiset of plain tuples, for order-free comparison."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql):
    got = bag(df.collect())
    want = bag(con.execute(sql).fetchall())
    assert got == want, (
        f"only in Spark: {list((got - want).items())[:5]}; only in DuckDB: {list((want - got).items())[:5]}"
    )
