"""Queries that maintain and analyze the stored build history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.jobs.history import merge_into_history, refresh_baselines, write_overview
from loadsift.models import forecast, profiles
from loadsift.models.change_points import detect_change_points
from loadsift.operators import history, sla
from loadsift.plans.run_analysis import RunAnalysis
from loadsift.schemas import COMPARISON_COLUMNS, TEST_ENV_KEYS
from loadsift.scratch import materialize, resolve_output_folder
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables

_STORED_ROW_KEYS = ["build_id", "ts", "request_name", "method"]


def comparison_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert run summaries into a copy of the comparison history and return all rows, marked 'new' or 'stored'."""
    merged = merge_into_history(
        RunAnalysis(Tables(spark, tables_dir)), resolve_output_folder(spark, output_dir)
    )
    return merged.select(
        *_STORED_ROW_KEYS,
        "origin",
        *(name for name in COMPARISON_COLUMNS if name not in _STORED_ROW_KEYS),
    )


def baseline_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote each test's latest successful run in a copy of the baselines and return all rows, marked 'new' or 'stored'."""
    refreshed = refresh_baselines(
        RunAnalysis(Tables(spark, tables_dir)), resolve_output_folder(spark, output_dir)
    )
    return refreshed.select(
        *TEST_ENV_KEYS,
        *_STORED_ROW_KEYS,
        "origin",
        "users",
        "total",
        "ko",
        "throughput",
        "pct95",
    )


def last_builds(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Return the latest stored builds for each test and load level."""
    return history.last_builds(_read_history(spark, tables_dir), limit)


def last_builds_rows(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Return the stored metrics of the latest builds for side-by-side comparison."""
    build_rows = history.get_build_rows(
        _read_history(spark, tables_dir), last_builds(spark, tables_dir, limit)
    )
    metric_columns = ["total", "ko", "throughput", "mean", "pct50", "pct95", "pct99"]
    return build_rows.select(
        *history.LOAD_LEVEL_KEYS,
        *_STORED_ROW_KEYS,
        "build_rank",
        "env",
        *metric_columns,
    )


def latest_run_overview(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Write the recent builds, baseline and SLA checks per test and load level, and return one status row for each."""
    return write_overview(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir), limit
    )


def sla_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each stored build against the current SLA rules."""
    return sla.backtest(
        _read_history(spark, tables_dir), Tables(spark, tables_dir)["sla_rules"]
    )


def request_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each request's p95 trend across builds at the same load level."""
    return history.request_trend(_read_history(spark, tables_dir))


def latency_anomalies(
    spark: SparkSession, tables_dir: str, limit: float = 5
) -> DataFrame:
    """Find the stored builds in which a request's latency was an outlier."""
    return history.detect_anomalies(_read_history(spark, tables_dir), limit)


def latency_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the builds that mark a sustained increase or decrease in a request's latency."""
    return detect_change_points(_read_history(spark, tables_dir))


def latency_forecast(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each request's latest p95 from earlier builds, and write the forecast accuracy metrics."""
    forecasts = materialize(
        forecast.forecast_last_builds(_read_history(spark, tables_dir))
    )
    Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/forecast_quality"
    ).rewrite(forecast.evaluate_forecasts(forecasts))
    return forecasts


def latency_profile_clusters(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster requests by latency and tail weight, and save the cluster centers for assigning new requests."""
    request_profiles = materialize(
        profiles.build_request_profiles(_read_history(spark, tables_dir))
    )
    model = profiles.fit_clusters(request_profiles, clusters)
    Table(spark, f"{resolve_output_folder(spark, output_dir)}/profile_centers").rewrite(
        model.to_rows(spark)
    )
    return model.assign(request_profiles)


def _read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["comparison_history"]
