"""Evaluate SLA rules against any DataFrame of request metrics.

A rule belongs to a project, test and environment. Its scope is a request name, 'every' (each request that has no
rule of its own for that target) or 'all' (the run as a whole). Its comparison is true when the rule is violated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.numbers import percent
from loadsift.functions.sql import case_when, exprs, evaluate_once
from loadsift.operators.ranking import number_rows
from loadsift.schemas import REQUEST_KEYS, SUMMARY_PERCENTS, TEST_ENV_KEYS

COMPARISON_OPERATORS = {"gte": ">=", "lte": "<=", "gt": ">", "lt": "<", "eq": "="}
IS_MISSED = "color IN ('yellow', 'red')"
RESPONSE_TIME_METRICS = [
    "min",
    "max",
    "mean",
    *(f"pct{percent}" for percent in SUMMARY_PERCENTS),
]
CHECK_COLUMNS = [
    "build_id",
    "rule_id",
    "request_name",
    "method",
    "target",
    "aggregation",
    "comparison",
    "metric",
    "value",
    "color",
]


def check_requests(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row once per applicable request-specific or 'every' rule, with the rule, `metric` and `color`."""
    return _evaluate_rules(_explode_scopes(metrics), rules)


def check_runs(summary: DataFrame, totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate rules against each run's summary rows and totals. Totals are reported under the request name 'all'."""
    request_metrics = _explode_scopes(
        summary.select(
            *REQUEST_KEYS,
            *TEST_ENV_KEYS,
            *RESPONSE_TIME_METRICS,
            "throughput",
            "ko",
            "total",
        )
    )
    run_metrics = totals.selectExpr(
        "*", "'all' AS request_name", "'' AS method", "'all' AS scope"
    )
    return _evaluate_rules(
        request_metrics.unionByName(run_metrics, allowMissingColumns=True), rules
    ).select(*CHECK_COLUMNS)


def with_check_counts(builds: DataFrame, checks: DataFrame) -> DataFrame:
    """Add each build's check counts and violation rate. Checks with an unknown result are counted separately."""
    counts = checks.groupBy("build_id").agg(
        *exprs(
            "count_if(color <> 'unknown') AS checked",
            f"count_if({IS_MISSED}) AS violated",
            "count_if(color = 'unknown') AS unknown",
        )
    )
    check_stats = counts.selectExpr(
        "*", f"{percent('violated', 'checked')} AS missed_rate"
    )
    return builds.join(check_stats, "build_id", "left").fillna(0, check_stats.columns)


def backtest(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each stored build's check counts under the current rules. Run-wide rules need samples and are skipped."""
    return with_check_counts(
        history.select("build_id").distinct(), check_requests(history, rules)
    ).drop("unknown")


def with_warnings(checks: DataFrame, rules: DataFrame) -> DataFrame:
    """Re-evaluate checks, supporting legacy rules that have `yellow` and `red` thresholds instead of a value.

    `color` may then also be 'yellow', and `value` is the threshold that was violated.
    """
    thresholds = rules.selectExpr("rule_id", "yellow", "coalesce(value, red) AS red")
    is_red = _violates("red")
    is_yellow = _violates("yellow")
    checks_with_thresholds = checks.drop("value", "color").join(thresholds, "rule_id")
    evaluated_checks = checks_with_thresholds.selectExpr(
        "*",
        f"""CASE WHEN {is_red} THEN 'red' WHEN {is_yellow} THEN 'yellow'
                 WHEN coalesce({is_red}, {is_yellow}) IS NULL THEN 'unknown' ELSE 'green' END AS color""",
        "IF(color = 'yellow', yellow, coalesce(red, yellow)) AS value",
    )
    return evaluated_checks.select(*CHECK_COLUMNS)


def number_findings(checks: DataFrame) -> DataFrame:
    """Number each run's violations in display order: warnings first, then by request and rule."""
    order_by = ["color = 'red'", "request_name", "method", "rule_id"]
    return number_rows(
        checks.filter(IS_MISSED), ["build_id"], order_by, "finding_no"
    ).selectExpr(
        "build_id",
        "CAST(finding_no AS INT) AS finding_no",
        "rule_id",
        "request_name",
        "method",
        "target",
        "metric",
        "value AS threshold",
        "color",
    )


def _explode_scopes(metrics: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable scope, so that a single equi-join finds all its rules."""
    scopes = "IF(request_name IN ('all', 'every'), array('every'), array('every', request_name))"
    return metrics.selectExpr("*", f"explode({scopes}) AS scope")


def _evaluate_rules(scoped_metrics: DataFrame, rules: DataFrame) -> DataFrame:
    overrides = rules.filter("scope NOT IN ('all', 'every')").selectExpr(
        *TEST_ENV_KEYS, "scope AS request_name", "target", "'every' AS scope"
    )
    response_time = case_when(
        "aggregation", {"avg": "mean", **{name: name for name in RESPONSE_TIME_METRICS}}
    )
    metric = case_when(
        "target",
        {"response_time": response_time, "throughput": "throughput"},
        percent("ko", "total"),
    )
    return (
        scoped_metrics.join(rules, [*TEST_ENV_KEYS, "scope"])
        .join(overrides, overrides.columns, "left_anti")
        .selectExpr("*", f"{evaluate_once(metric)} AS metric")
        .selectExpr(
            "*",
            f"CASE {_violates('value')} WHEN true THEN 'red' WHEN false THEN 'green' ELSE 'unknown' END AS color",
        )
    )


def _violates(threshold: str) -> str:
    """Build the SQL predicate for a violation. It is null if the metric, threshold or comparison is unknown."""
    return case_when(
        "comparison",
        {name: f"metric {op} {threshold}" for name, op in COMPARISON_OPERATORS.items()},
    )
