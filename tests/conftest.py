"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 table
sets (and, optionally, ``odd``: a small set with nulls, repeated rows and
repeated keys); it has no default.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["bus_movement", "rail_ridership", "xfers_b2r", "xfers_r2b", "xfers_b2b", "pax_load",
          "sched_stops", "station_dim", "hour_period", "station_geo", "station_names", "stop_geo",
          "xfers_r2r", "station_lines"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("transitlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small table set with nulls, repeated rows and repeated keys, when present."""
    folder = data_root / "odd"
    if not folder.is_dir():
        pytest.skip("no odd table set beside the scale-factor folders")
    return str(folder)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")
