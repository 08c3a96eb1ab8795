from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reviewdock import Table
from reviewdock.settings import apply_default_settings
from tests.odd_capture import write_edge_case_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """SparkSession with an unusual time zone and directory names, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("a warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared 100%")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield apply_default_settings(session)
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> str:
    """Path to the smallest recorded capture."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def recorded_larger() -> str:
    """Path to a recorded capture with enough rows to validate estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to a small capture of edge cases."""
    capture_dir = tmp_path_factory.mktemp("odd") / "a [capture]"
    capture_dir.mkdir()
    write_edge_case_capture(capture_dir)
    return str(capture_dir)


@pytest.fixture
def table_name() -> Callable[[], str]:
    return lambda: f"t{uuid.uuid4().hex}"


@pytest.fixture
def new_table(spark, table_name) -> Callable[..., Table]:
    """Factory for tables that do not exist yet and retain the given metadata columns."""
    return lambda *metadata_columns: Table(spark, table_name(), metadata_columns)
