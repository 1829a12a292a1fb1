"""End-of-run outputs: the reports table record and the e-mail notification event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.numbers import format_decimal
from loadsift.functions.sql import template
from loadsift.operators.gates import HAS_GATE
from loadsift.operators.sla import RESPONSE_TIME_METRICS
from loadsift.reports.gate_checks import BUILD_METRICS

RECORD_COLUMNS = [
    "build_id",
    "test_name",
    "lg_type",
    "test_status.status",
    "test_status.description",
    "test_status.percentage",
    "missed",
    "vusers",
    "duration",
    "response_times",
]

_EVENT_BASE_COLUMNS = [
    "build_id",
    "email.task_id AS task_id",
    "email.recipients AS user_list",
    "simulation AS test",
    "test_type",
    "env",
    "'api' AS notification_type",
    "users",
]


def summary_records(
    statuses: DataFrame, summary: DataFrame, user_counts: DataFrame
) -> DataFrame:
    """Return each run's status, user count, duration and build-level response times (as a JSON string)."""
    json_fields = ", ".join(
        f'"{metric}": ${{{metric}}}' for metric in RESPONSE_TIME_METRICS
    )
    json_expr = template(
        "{" + json_fields + "}",
        **{metric: format_decimal(metric) for metric in ("min", "max", "mean")},
    )
    build_totals = summary.filter("whole_build").selectExpr(
        "build_id", "duration", f"{json_expr} AS response_times"
    )
    return statuses.join(
        build_totals.join(user_counts, "build_id"), "build_id", "left"
    ).selectExpr(
        "build_id",
        "simulation AS test_name",
        "substring_index(results_db, '_', 1) AS lg_type",
        "struct(status, 100 AS percentage, description) AS test_status",
        "CAST(missed_rate AS INT) AS missed",
        "coalesce(users, 0) AS vusers",
        "coalesce(duration, 0) AS duration",
        "coalesce(response_times, '{}') AS response_times",
    )


def notification_events(
    verdicts: DataFrame, settings: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build one event per run whose project has e-mail enabled. Unchecked limits are null; credentials are excluded."""
    return _join_email_settings(verdicts, settings, channels).selectExpr(
        *_EVENT_BASE_COLUMNS,
        "status",
        "degradation_rate",
        "missed_rate",
        "IF(check_errors, error_limit, NULL) AS error_limit",
        "IF(check_degradation, degradation_limit, NULL) AS degradation_limit",
        "IF(check_thresholds, thresholds_limit, NULL) AS thresholds_limit",
    )


def gate_events(
    gate_results: DataFrame,
    user_counts: DataFrame,
    settings: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Build events like `notification_events`, with the overall gate verdict, reasons, config and run metrics."""
    users = user_counts.selectExpr("build_id", "users AS started")
    runs = gate_results.join(users, "build_id").selectExpr(
        "*", "IF(total IS NULL, 0, started) AS users"
    )
    return _join_email_settings(runs, settings, channels).selectExpr(
        "project_id",
        *_EVENT_BASE_COLUMNS,
        "run_status AS status",
        "reasons_to_fail AS reasons_to_fail_report",
        "degradation_rate AS performance_degradation_rate",
        "missed_rate AS missed_threshold_rate",
        "IF(check_degradation, degradation_limit, NULL) AS performance_degradation_rate_qg",
        "IF(check_thresholds, thresholds_limit, NULL) AS missed_thresholds_qg",
        f"IF({HAS_GATE}, quality_gate, '{{}}') AS quality_gate_config",
        *BUILD_METRICS,
    )


def build_gate_event_payloads(events: DataFrame) -> DataFrame:
    """Convert `gate_events` rows to mailer payloads: nest the metrics under `test_data` and parse the gate config.

    Spark's VARIANT type rejects duplicate keys, so a config that has them is passed through as `{"text": ...}`.
    """
    text_fallback = "to_variant_object(named_struct('text', quality_gate_config))"
    return events.selectExpr(
        f"* EXCEPT (quality_gate_config, {', '.join(BUILD_METRICS)})",
        f"coalesce(try_parse_json(quality_gate_config), {text_fallback}) AS quality_gate_config",
        f"struct({', '.join(BUILD_METRICS)}) AS test_data",
    )


def _join_email_settings(
    runs: DataFrame, settings: DataFrame, channels: DataFrame
) -> DataFrame:
    email_channels = channels.filter("channel = 'email' AND enabled")
    return runs.join(
        settings.join(email_channels, "project_id", "left_semi").select(
            "project_id", "email"
        ),
        "project_id",
    )
