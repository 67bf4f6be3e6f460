"""Shared fixtures: one local Spark session and DuckDB views over the warehouse folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from probelake.session import build_session

TABLES = (
    *("measurements", "measurement_lines", "line_arrivals", "archive_objects", "key_manifests", "tor_runs"),
    *("test_catalog", "prefix_shards"),
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "probelake-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="probelake-tests-"))
    yield session
    session.stop()


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cons: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(path: str) -> duckdb.DuckDBPyConnection:
        if path not in cons:
            cons[path] = duck_for(path)
        return cons[path]

    yield get
    for c in cons.values():
        c.close()
