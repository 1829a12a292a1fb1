"""Export and import of request samples as JSON Lines, the interchange format between installations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsift.functions.times import format_utc_timestamp
from loadsift.schemas import TABLE_SCHEMAS
from loadsift.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

UNREADABLE = "unreadable_line"

# Compressed files aren't splittable, so each must be small enough for one task.
_LINES_PER_FILE = 250_000
_REQUIRED_COLUMNS = (
    "build_id",
    "simulation",
    "lg_id",
    "ts",
    "request_name",
    "method",
    "stored_at",
)


def export_points(
    samples: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Append the samples to `folder` as JSON Lines, with full-precision UTC timestamps and null fields omitted."""
    formatted = samples.withColumns(
        {name: F.expr(format_utc_timestamp(name)) for name in ("ts", "stored_at")}
    )
    writer = formatted.write.mode("append").option("maxRecordsPerFile", _LINES_PER_FILE)
    writer.json(folder, compression=compression, ignoreNullFields=True)


def stream_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported points as a stream.

    Lines that don't match the schema or lack a required field are preserved verbatim in `unreadable_line`.
    """
    schema = f"{TABLE_SCHEMAS['request_samples']}, {UNREADABLE} STRING"
    lines = (
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        .text(folder)
        .filter("trim(value) <> ''")
    )
    point = F.from_json("value", schema, {"columnNameOfCorruptRecord": UNREADABLE})
    is_valid = " AND ".join(
        [
            f"{UNREADABLE} IS NULL",
            *(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS),
        ]
    )
    points = lines.select("value", F.inline_outer(F.array(point)))
    return points.withColumn(UNREADABLE, F.expr(f"IF({is_valid}, NULL, value)")).drop(
        "value"
    )
