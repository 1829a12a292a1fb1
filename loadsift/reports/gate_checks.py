"""Evaluate the full quality gate: a status and message for each enabled error rate, baseline and SLA check."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.numbers import format_decimal, percent
from loadsift.functions.sql import literal, template
from loadsift.operators.gates import FIXED_LIMITS
from loadsift.reports import wording

BUILD_METRICS = ["total", "ko", "throughput", "mean", "pct95"]


def with_gate_checks(runs: DataFrame) -> DataFrame:
    """Add the `gate_checks`, `reasons_to_fail` and `run_status` columns. The status is 'Finished' if no checks apply.

    `runs` must include the gate settings, `BUILD_METRICS` (null for runs without samples), `has_baseline`, degradation
    rate, SLA check count and missed rate. A check fails if its rate is strictly above its limit.
    """

    def build_check_expr(kind: str, condition: str, rate: str, limit: str) -> str:
        template_args = {"rate": format_decimal(rate), "limit": format_decimal(limit)}
        pass_message, fail_message = (
            template(text, **template_args) for text in wording.GATE_MESSAGES[kind]
        )
        return f"""IF(total IS NOT NULL AND {condition}, named_struct(
                       'check_type', {literal(wording.GATE_CHECKS[kind])}, 'rate', {rate}, 'rate_limit', {limit},
                       'status', IF({rate} > {limit}, 'Failed', 'Success'),
                       'message', IF({rate} > {limit}, {fail_message}, {pass_message})), NULL)"""

    check_exprs = [
        build_check_expr(
            "error",
            "check_errors",
            percent("ko", "total"),
            f"coalesce(error_limit, {FIXED_LIMITS.error_rate})",
        ),
        build_check_expr(
            "degradation",
            "check_degradation AND has_baseline",
            "degradation_rate",
            "degradation_limit",
        ),
        build_check_expr(
            "thresholds",
            "check_thresholds AND checked > 0",
            "missed_rate",
            "thresholds_limit",
        ),
    ]
    return runs.selectExpr(
        "*",
        f"array_compact(array({', '.join(check_exprs)})) AS gate_checks",
        "filter(gate_checks, each -> each.status = 'Failed').message AS reasons_to_fail",
        """CASE WHEN size(reasons_to_fail) > 0 THEN 'Failed' WHEN size(gate_checks) > 0 THEN 'Success'
                ELSE 'Finished' END AS run_status""",
    )


def explode_gate_checks(
    evaluated_runs: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode the output of `with_gate_checks` to one row per check, keeping `run_status` and `passthrough_columns`."""
    return evaluated_runs.selectExpr(
        "build_id", "inline(gate_checks)", "run_status", *passthrough_columns
    )
