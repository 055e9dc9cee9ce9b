import datetime
import os
import tempfile

import duckdb
import pytest

from chainledger.session import local_session

LANDED_TABLES = ["token_registry", "creation_lookups", "ingest_runs", "cursor_state", "explorer_pages", "raw_txs"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="chainledger-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="chainledger-tests-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each landed table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    """Rows as sorted tuples, nulls sorted first, for multiset comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, str(v)) for v in t])


def _naive_utc(value):
    """DuckDB returns instants as aware UTC datetimes, Spark as naive ones in the session zone (UTC)."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def sql_rows(folder: str, sql: str) -> list[tuple]:
    rows = duck(folder).execute(sql).fetchall()
    rows = [tuple(_naive_utc(v) for v in r) for r in rows]
    return sorted(rows, key=lambda t: [(v is not None, str(v)) for v in t])
