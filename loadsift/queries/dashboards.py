"""Batch queries that compute dashboard points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loadsift.jobs import points
from loadsift.operators import polling
from loadsift.operators.downsampling import BUCKET_WIDTHS
from loadsift.scratch import resolve_output_folder
from loadsift.sinks.sample_store import SOURCE_TABLES
from loadsift.sources.tables import Tables


def downsample_requests(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    widths: Sequence[int] = BUCKET_WIDTHS,
) -> DataFrame:
    """Backfill request points at each bucket width for every stored build."""
    samples = Tables(spark, tables_dir)["request_samples"]
    return points.backfill_request_points(
        samples, resolve_output_folder(spark, output_dir), widths
    )


def downsample_users(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    widths: Sequence[int] = BUCKET_WIDTHS,
) -> DataFrame:
    """Backfill active user counts at each bucket width for every build."""
    users = Tables(spark, tables_dir)["user_samples"]
    return points.backfill_user_points(
        users, resolve_output_folder(spark, output_dir), widths
    )


def downsample_late_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving samples into the stored one-minute points and return one row per changed point."""
    return points.merge_late_samples(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    )


def poll_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the high-water mark and count of missed late rows for each poll of a simulated once-a-minute collector."""
    tables = Tables(spark, tables_dir)
    high_water_marks = [
        polling.compute_high_water_marks(tables[table_name]).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source, table_name in SOURCE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, high_water_marks)


def downsample_by_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the partial points that a collector polling once a minute would have written."""
    return polling.compute_polled_points(Tables(spark, tables_dir)["request_samples"])
