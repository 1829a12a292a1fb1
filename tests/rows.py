"""Input row factories with defaults, so tests only specify the fields they care about. All values are synthetic."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadsift.schemas import CODE_COUNT_COLUMNS, SUMMARY_PERCENTS, TABLE_SCHEMAS
from loadsift.sources.error_logs import FIELD_LABELS
from tests.support import data_dir

START = datetime(2025, 5, 1, 12, tzinfo=UTC)
DEFAULT_TEST_KEY = {"project_id": 900, "simulation": "shop"}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def sample(
    second: float = 0, response_time: int | None = 100, delay: float = 1, **changes
) -> dict:
    return {
        "build_id": "b1",
        "simulation": "shop",
        "lg_id": "g1",
        "ts": timestamp_at(second),
        "request_name": "Home",
        "method": "GET",
        "status": "OK",
        "status_code": "200",
        "response_time": response_time,
        "stored_at": timestamp_at(second + delay),
        **changes,
    }


def make_user_sample(second: float = 0, active: int | None = 1, **changes) -> dict:
    timestamps = {"ts": timestamp_at(second), "stored_at": timestamp_at(second + 1)}
    return {
        "build_id": "b1",
        "lg_id": "g1",
        "active": active,
        "user_count": active,
        **timestamps,
        **changes,
    }


def run(build_id: str = "b1", report_id: int = 9001, **changes) -> dict:
    tags = {
        **DEFAULT_TEST_KEY,
        "env": "qa",
        "test_type": "load",
        "results_db": "jmeter_7",
    }
    return {
        "build_id": build_id,
        "report_id": report_id,
        **tags,
        "start_time": timestamp_at(0),
        "end_time": timestamp_at(600),
        **changes,
    }


def make_sla_rule(
    rule_id: int,
    scope: str,
    target: str,
    comparison: str,
    value: float | None,
    **changes,
) -> dict:
    rule_fields = {
        "rule_id": rule_id,
        "scope": scope,
        "target": target,
        "comparison": comparison,
        "value": value,
    }
    return {
        **DEFAULT_TEST_KEY,
        "env": "qa",
        "aggregation": "pct95",
        **rule_fields,
        **changes,
    }


def make_history_row(
    build_id: str = "old", second: float = 0, pct95: int = 100, **changes
) -> dict:
    return {
        **DEFAULT_TEST_KEY,
        "build_id": build_id,
        "ts": timestamp_at(second),
        "env": "qa",
        "test_type": "load",
        "request_name": "Home",
        "method": "GET",
        **dict.fromkeys(["users", "duration", "total", "ok"], 10),
        **dict.fromkeys(["ko", *CODE_COUNT_COLUMNS], 0),
        **dict.fromkeys(["throughput", "min", "max", "mean"], 1.0),
        **{f"pct{percent}": pct95 for percent in SUMMARY_PERCENTS},
        **changes,
    }


def make_error_record(
    record_id: int, second: float = 1, error_key: str = "Home_GET_500", **changes
) -> dict:
    return {
        **DEFAULT_TEST_KEY,
        "record_id": record_id,
        "ts": timestamp_at(second),
        "error_key": error_key,
        "request_name": "Home",
        "method": "GET",
        "response_code": "500",
        "url": "https://shop.example.test/",
        "message": error_key,
        "params": "[a=1 b=2]",
        "headers": "Accept: a, b Host: shop",
        "body": "<p>down</p>",
        "error_count": 3,
        **changes,
    }


def make_upload(upload_id: int, content: str | None, **changes) -> dict:
    defaults = {"build_id": "b1", "lg_id": "g1", "uploaded_at": timestamp_at(700)}
    return {"upload_id": upload_id, "content": content, **defaults, **changes}


def make_log_line(error_key: str = "k", **fields: str) -> str:
    fields["error_key"] = error_key
    return "".join(
        f"{label}{fields.get(name, name)}\t" for name, label in FIELD_LABELS.items()
    )


def make_line_rows(
    lines: list[str], build_id: str = "b1", lg_id: str = "g1"
) -> list[dict]:
    return [
        {"build_id": build_id, "lg_id": lg_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, _read_arrow_schema(table)))


def write_tables(folder: Path, on_top_of: str | None = None, **rows: list[dict]) -> str:
    """Write every input table (empty if no rows are given), optionally adding the rows from directory `on_top_of`."""
    for table in TABLE_SCHEMAS:
        append_rows(folder, table, rows.get(table, []))
        if on_top_of:
            append_rows(
                folder, table, pq.read_table(f"{on_top_of}/{table}.parquet").to_pylist()
            )
    return str(folder)


def append_rows(folder: Path | str, table: str, rows: list[dict]) -> Path:
    """Append rows to a table as a new Parquet file and return its path."""
    path = Path(folder, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _read_arrow_schema(table)), path)
    return path


def backdate(path: Path, days: int) -> None:
    """Move a file's modification time back by `days` to simulate a copy from an archive."""
    os.utime(path, (path.stat().st_mtime - days * 86_400,) * 2)


@cache
def _read_arrow_schema(table: str) -> pa.Schema:
    return pq.read_schema(f"{data_dir('sf0.001')}/{table}.parquet")
