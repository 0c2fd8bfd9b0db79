"""Shared fixtures: one local Spark session, the test tables, a DuckDB reader."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("purchases", "accounts", "order_lines", "goods", "field_contracts", "model_steps")


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def odd_rows_dir(tmp_path_factory) -> str:
    """The odd tables (NULLs, repeats, repeated keys) under the valid contracts of the clean sample.

    The odd copy also breaks some contracts on purpose; this folder keeps its
    rows but takes ``field_contracts`` from ``sf0.001`` so every job can run.
    """
    folder = tmp_path_factory.mktemp("odd-rows")
    for name in TABLES:
        source = data_dir("sf0.001" if name == "field_contracts" else "odd")
        os.symlink(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("martlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlake-test-checkpoints-"))
    yield session


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
