from __future__ import annotations

import pytest

from loadsift.session import get_session
from loadsift.sources.tables import Tables
from tests.odd_rows import make_edge_case_tables
from tests.rows import write_tables
from tests.support import data_dir, connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with a fractional-hour offset exposes code that assumes a UTC session.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir(tmp_path_factory) -> str:
    """Write the smallest generated dataset plus hand-written edge-case rows and return the directory."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        on_top_of=data_dir("sf0.001"),
        **make_edge_case_tables(),
    )


@pytest.fixture(scope="session")
def tables(spark, tables_dir) -> Tables:
    return Tables(spark, tables_dir)


@pytest.fixture(scope="session")
def sql(tables_dir):
    return connect_duckdb(tables_dir)


@pytest.fixture
def small_partitions(spark):
    """Make Spark treat small inputs like large ones: many splits and partitions, and no automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "2048",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
