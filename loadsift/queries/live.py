"""Queries that update the live tables with all available data. Use `loadsift follow` for continuous updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.scratch import resolve_output_folder
from loadsift.sources.tables import Tables
from loadsift.streaming.alerts import FailureBursts, GeneratorGaps, SlaAlerts
from loadsift.streaming.dashboards import (
    BuildProgress,
    BuildTimeline,
    RequestPoints,
    UserPoints,
)
from loadsift.streaming.files import ErrorCounts, LabelMetrics


def live_downsample_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample the request stream into dashboard points at every resolution."""
    return RequestPoints(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def live_downsample_users(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample the user stream into peak counts per load generator at every resolution."""
    return UserPoints(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_build_progress(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the request stream into running totals per request."""
    return BuildProgress(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_build_timeline(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the request and user streams into one load timeline per build."""
    return BuildTimeline(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_sla_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream request samples and emit an alert for each minute in which a request violates an SLA rule."""
    return SlaAlerts(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_generator_gaps(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect gaps in the user stream during which a load generator sent no samples."""
    return GeneratorGaps(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_failure_bursts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of failures in the request stream and report them as incidents."""
    return FailureBursts(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_error_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed error logs into a count and an example per build and error key."""
    return ErrorCounts(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_jtl_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed result files into metrics and limit status per build and label."""
    return LabelMetrics(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).catch_up()
