"""Compare runs with the baseline for their project, test and environment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.labels import IS_AUDIT_BUILD
from loadsift.functions.numbers import percent
from loadsift.functions.sql import exprs
from loadsift.operators.ranking import first_per_group
from loadsift.operators.sla import RESPONSE_TIME_METRICS
from loadsift.schemas import COMPARISON_COLUMNS, REQUEST_KEYS, TEST_ENV_KEYS

COMPARISON_METRIC = "pct95"


def degradations(
    summary: DataFrame,
    baseline: DataFrame,
    metric: str = COMPARISON_METRIC,
    match_method: bool = False,
) -> DataFrame:
    """Join summary rows to their baseline by request name and return the pairs in which the run is slower.

    Metrics are compared in whole milliseconds. Unless `match_method` is set, rows also match across methods.
    """
    if metric not in RESPONSE_TIME_METRICS:
        raise ValueError(
            f"The compared figure must be one of {RESPONSE_TIME_METRICS}, got {metric!r}"
        )
    current_metrics = summary.selectExpr(
        *TEST_ENV_KEYS, *REQUEST_KEYS, f"try_cast({metric} AS BIGINT) AS metric"
    )
    baseline_metrics = baseline.selectExpr(
        *TEST_ENV_KEYS,
        "request_name",
        "build_id AS baseline_build_id",
        "ts AS baseline_ts",
        "method AS baseline_method",
        f"try_cast({metric} AS BIGINT) AS baseline",
    )
    degraded = current_metrics.join(
        baseline_metrics, [*TEST_ENV_KEYS, "request_name"]
    ).filter("metric > baseline")
    if match_method:
        degraded = degraded.filter("method = baseline_method")
    baseline_columns = ["baseline_build_id", "baseline_ts", "baseline_method"]
    return degraded.selectExpr(
        *REQUEST_KEYS,
        *baseline_columns,
        "'response_time' AS target",
        "metric",
        "baseline",
    )


def with_degradation_rate(
    runs: DataFrame, degraded: DataFrame, summary: DataFrame
) -> DataFrame:
    """Add each run's `degradations` count as a percentage of its summary rows.

    The rate can exceed 100 if summary rows match multiple baseline rows.
    """
    flags = summary.selectExpr("build_id", "false AS is_slower").unionByName(
        degraded.selectExpr("build_id", "true AS is_slower")
    )
    rates = (
        flags.groupBy("build_id")
        .agg(
            *exprs(
                "count_if(NOT is_slower) AS compared", "count_if(is_slower) AS slower"
            )
        )
        .selectExpr("*", f"{percent('slower', 'compared')} AS degradation_rate")
    )
    return runs.join(rates, "build_id", "left").fillna(0, rates.columns)


def check_baseline_presence(runs: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return a `has_baseline` flag per run, to distinguish "no degradations" from "no baseline to compare with"."""
    baseline_keys = baseline.selectExpr(*TEST_ENV_KEYS, "true AS found").distinct()
    return runs.join(baseline_keys, TEST_ENV_KEYS, "left").selectExpr(
        "build_id", "found IS NOT NULL AS has_baseline"
    )


def compute_baseline_deltas(summary: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare each run with the latest baseline row per request, including requests present on only one side."""
    error_rate = "try_divide(100 * ko, total)"
    latest_baseline = first_per_group(
        baseline, [*TEST_ENV_KEYS, "request_name", "method"], "ts DESC, build_id DESC"
    ).selectExpr(
        *TEST_ENV_KEYS,
        "request_name",
        "method",
        "pct95 AS baseline_pct95",
        "throughput AS baseline_throughput",
        f"{error_rate} AS baseline_error_rate",
    )
    current = summary.join(
        baseline.select(*TEST_ENV_KEYS).distinct(), TEST_ENV_KEYS, "left_semi"
    )
    expected = (
        summary.select("build_id", *TEST_ENV_KEYS)
        .distinct()
        .join(latest_baseline, TEST_ENV_KEYS)
        .drop(*TEST_ENV_KEYS)
    )
    return current.join(expected, REQUEST_KEYS, "full").selectExpr(
        *REQUEST_KEYS,
        "CASE WHEN pct95 IS NULL THEN 'gone' WHEN baseline_pct95 IS NULL THEN 'new' ELSE 'both' END AS state",
        "pct95",
        "baseline_pct95",
        "pct95 - baseline_pct95 AS pct95_delta",
        "throughput - baseline_throughput AS throughput_delta",
        f"{error_rate} - baseline_error_rate AS error_rate_delta",
    )


def select_new_baselines(comparison: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the comparison rows of the latest successful run per test and environment, with `ts` set to its start time."""
    successful_runs = statuses.filter(f"status = 'Success' AND NOT {IS_AUDIT_BUILD}")
    latest_runs = first_per_group(
        successful_runs, TEST_ENV_KEYS, "start_time DESC, report_id DESC, build_id"
    )
    return comparison.join(
        latest_runs.selectExpr("build_id", "start_time AS ts"), "build_id"
    ).select(*COMPARISON_COLUMNS)
