"""Compare a Spark result with a DuckDB query over the same captured dataset."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(capture_path: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `capture_path`."""
    connection = duckdb.connect()
    for table_path in Path(capture_path).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(pattern)).create_view(table_path.stem)
    return connection


def assert_matches(result: DataFrame, sql: str, capture_path: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _strip_timezones(result.toArrow())
    expected = _strip_timezones(connect_duckdb(capture_path).sql(sql).to_arrow_table())
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    return table.cast(pa.schema(types))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> zip:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
