"""Shared fixtures: one local Spark session, the test data folders, and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import pytest

from aerowx.session import build_session
from aerowx.sources.tables import table_path
from aerowx.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerowx-test-")
    session = build_session(
        "local[4]",
        app_name="aerowx-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="aerowx-case-")


def duckdb_over(data_dir: str):
    """A DuckDB connection with one view per input table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
