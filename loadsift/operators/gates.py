"""Quality gates: parse their settings, determine run status and route findings to issue trackers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadsift.functions import json
from loadsift.functions.numbers import format_compact_number
from loadsift.functions.sql import case_when, literals, evaluate_once, template
from loadsift.functions.text import split_comma_list

TRACKERS = ("jira", "ado", "engagement")
HAS_GATE = "form <> 'none'"

# Default limits, in percent, used when a gate doesn't specify its own.
DEGRADATION_LIMIT = 20
THRESHOLDS_LIMIT = 50
FAILED_REQUESTS_LIMIT = 20

# Description template for each run status. Downstream consumers match on the exact text, including its spelling.
STATUS_DESCRIPTIONS = {
    "Finished": "Test is finished",
    "Failed": "Missed more then ${limit}% thresholds",
    "Success": "Successfully met more than ${rest}% of thresholds",
}

_DISABLED_LIMIT = -1


@dataclass(frozen=True)
class Limits:
    """Fixed limits for tests without SLA rules."""

    throughput: int = 10
    """Minimum successful requests per second."""
    error_rate: int = 5
    """Maximum percentage of failed requests."""
    response_time: int = 500
    """Maximum 95th percentile response time, in milliseconds."""


FIXED_LIMITS = Limits()


def with_gate_settings(runs_df: DataFrame) -> DataFrame:
    """Add each run's check flags and limits, parsed from either form of its `quality_gate` JSON.

    The 'rates' form has three limits, where -1 disables a check. The 'flags' form has a flag per check and one shared
    limit. Any other value gets the form 'none', with all checks disabled.
    """

    def extract_number(path: str) -> str:
        return f"try_cast({json.extract_json_path('gate', path)} AS DOUBLE)"

    shared_limit = extract_number(
        "settings.per_request_results.percentage_of_failed_requests"
    )
    has_flags = " OR ".join(
        f"{json.extract_json_path('gate', section)} LIKE '{{%'"
        for section in ("SLA", "baseline", "settings")
    )
    parsed_df = runs_df.selectExpr(
        "*", f"{evaluate_once(json.mask_string_values('quality_gate'))} AS gate"
    ).selectExpr(
        "*",
        f"{extract_number('error_rate')} AS errors",
        f"{extract_number('degradation_rate')} AS degradation",
        f"{extract_number('missed_thresholds')} AS thresholds",
        f"coalesce({shared_limit}, {FAILED_REQUESTS_LIMIT}) AS shared",
        f"""CASE WHEN errors IS NOT NULL AND degradation IS NOT NULL AND thresholds IS NOT NULL THEN 'rates'
                 WHEN {has_flags} THEN 'flags' ELSE 'none' END AS form""",
    )

    def build_check_expr(rate_column: str, flag_path: str) -> str:
        conditions_by_form = {
            "rates": f"{rate_column} <> {_DISABLED_LIMIT}",
            "flags": f"{json.extract_json_path('gate', flag_path)} <=> 'true'",
        }
        return (
            f"{case_when('form', conditions_by_form, 'false')} AS check_{rate_column}"
        )

    def build_limit_expr(rate_column: str, default: int) -> str:
        return f"{case_when('form', {'rates': rate_column, 'flags': 'shared'}, str(default))} AS {rate_column}_limit"

    return parsed_df.selectExpr(
        *runs_df.columns,
        "form",
        build_check_expr("errors", "settings.summary_results.check_error_rate"),
        build_check_expr("degradation", "baseline.checked"),
        build_check_expr("thresholds", "SLA.checked"),
        "IF(form = 'rates', errors, NULL) AS error_limit",
        build_limit_expr("degradation", DEGRADATION_LIMIT),
        build_limit_expr("thresholds", THRESHOLDS_LIMIT),
    )


def with_status(runs_df: DataFrame) -> DataFrame:
    """Add `status` and `description` to runs that already have gate settings and SLA check counts.

    The status is 'Finished' if the run has no SLA checks, 'Failed' if its gate checks thresholds and `missed_rate`
    exceeds the limit, and 'Success' otherwise.
    """
    limit_expr = f"IF(check_thresholds, thresholds_limit, {FAILED_REQUESTS_LIMIT})"
    # Use decimal arithmetic; with doubles, 100 - 64.1 would print as 35.900000000000006.
    min_pass_rate_expr = f"coalesce(double(100 - try_cast({limit_expr} AS DECIMAL(37, 20))), 100 - {limit_expr})"
    template_args = {
        "limit": format_compact_number(limit_expr),
        "rest": format_compact_number(min_pass_rate_expr),
    }
    descriptions = {
        status: template(text, **template_args)
        for status, text in STATUS_DESCRIPTIONS.items()
    }
    return runs_df.selectExpr(
        "*",
        """CASE WHEN checked = 0 THEN 'Finished'
                WHEN check_thresholds AND missed_rate > thresholds_limit THEN 'Failed'
                ELSE 'Success' END AS status""",
        f"{case_when('status', descriptions)} AS description",
    )


def resolve_report_channels(settings_df: DataFrame) -> DataFrame:
    """Return one row per project for each of the four channels, with defaults applied.

    A channel is enabled only if all its required fields are set.
    """

    def build_channel_struct(
        name: str, required_conditions: list[str], **overrides: str
    ) -> str:
        is_enabled = f"coalesce({' AND '.join(required_conditions)}, false)"
        defaults = {
            "assignee": "NULL",
            "issue_type": "NULL",
            "labels": "array()",
            "people": "array()",
        }
        field_exprs = [
            f"IF({is_enabled}, {overrides.get(field, default)}, {default}) AS {field}"
            for field, default in defaults.items()
        ]
        return f"struct('{name}' AS channel, {is_enabled} AS enabled, {', '.join(field_exprs)})"

    def build_non_empty_checks(*fields: str) -> list[str]:
        return [f"{field} <> ''" for field in fields]

    channel_structs = [
        build_channel_struct(
            "jira",
            build_non_empty_checks("jira.url", "jira.login", "jira.project"),
            assignee="coalesce(jira.assignee, jira.login)",
            issue_type="coalesce(jira.issue_type, 'Bug')",
            labels=split_comma_list("jira.labels"),
            people=split_comma_list("jira.watchers"),
        ),
        build_channel_struct(
            "ado",
            build_non_empty_checks("ado.org", "ado.project"),
            assignee="ado.assignee",
        ),
        build_channel_struct(
            "engagement",
            build_non_empty_checks(
                "engagement.id", "engagement.report_url", "engagement.query_url"
            ),
        ),
        build_channel_struct(
            "email",
            [*build_non_empty_checks("email.task_id"), "size(email.recipients) > 0"],
            people="email.recipients",
        ),
    ]
    return settings_df.selectExpr(
        "project_id", f"inline(array({', '.join(channel_structs)}))"
    )


def resolve_report_routes(
    gate_results_df: DataFrame, channels_df: DataFrame
) -> DataFrame:
    """Determine, per run and tracker, whether to report errors, degradation and missed thresholds.

    Jira and ADO only receive findings for the checks enabled in the run's gate, and degradation and missed thresholds
    must also exceed their limits. The engagement tracker receives all findings.
    """

    def build_send_flag(rate_column: str, check_name: str) -> str:
        exceeds_limit = f"check_{check_name} AND {rate_column} > {check_name}_limit"
        return f"enabled AND IF(channel = 'engagement', {rate_column} > 0, {exceeds_limit}) AS send_{check_name}"

    return (
        gate_results_df.selectExpr(
            "*", f"explode(array({literals(TRACKERS)})) AS channel"
        )
        .join(
            channels_df.select("project_id", "channel", "enabled"),
            ["project_id", "channel"],
            "left",
        )
        .fillna(False, ["enabled"])
        .selectExpr(
            "build_id",
            "channel",
            "enabled AND (channel = 'engagement' OR check_errors) AS send_error",
            build_send_flag("degradation_rate", "degradation"),
            build_send_flag("missed_rate", "thresholds"),
        )
    )
