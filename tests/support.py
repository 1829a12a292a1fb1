"""Helpers shared by the tests."""

from __future__ import annotations

import json
import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loadsift.schemas import TABLE_SCHEMAS
from loadsift.sinks.documents import DocumentStore


def data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the generated tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sorted(tuple(row.values()) for row in collect_dicts(df))


def read_documents(store: DocumentStore) -> dict[str, str]:
    """Return the text of each document, keyed by document name."""
    files = Path(store.path).glob(f"*.{store.extension}")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def read_json_records(folder: Path) -> list[dict]:
    """Read a JSON table's records directly from its files, as a non-Spark consumer would."""
    return [
        json.loads(line)
        for file in folder.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return each file's modification time, so tests can assert that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        values = (
            row[name].astimezone(UTC) if isinstance(row[name], datetime) else row[name]
            for name in exact_columns
        )
        return [repr(value) for value in values], [
            -math.inf if row[name] is None else row[name] for name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(collect_dicts(actual), key=sort_key),
        sorted(collect_dicts(expected), key=sort_key),
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"{differences} in {actual_row} ({actual.num_rows} rows against {expected.num_rows})"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows against {expected.num_rows}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
