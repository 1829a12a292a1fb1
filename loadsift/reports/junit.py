"""Build JUnit XML reports so that CI servers can display load test results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.numbers import format_decimal
from loadsift.functions.sql import case_when, exprs, literal, map_lookup, template
from loadsift.operators.gates import HAS_GATE
from loadsift.operators.result_files import UNITS
from loadsift.operators.sla import IS_MISSED
from loadsift.reports import xml
from loadsift.reports.findings import format_metric
from loadsift.reports.gate_checks import explode_gate_checks
from loadsift.reports.wording import (
    FILE_SUITES,
    GATE_SUITES,
    LABEL_CASE,
    THRESHOLD_CASE,
)
from loadsift.schemas import GENERATOR_KEYS


def build_file_cases(label_summaries: DataFrame, limit_checks: DataFrame) -> DataFrame:
    """Build each result file's test cases: one per label, which fails if any request failed, and one per fixed limit."""
    field_exprs = {field: template(text) for field, text in LABEL_CASE.items()}
    label_cases = label_summaries.selectExpr(
        *GENERATOR_KEYS,
        f"{literal(FILE_SUITES[0])} AS suite",
        "request_name AS name",
        f"IF(ko = 0, {field_exprs['passed']}, {field_exprs['mixed']}) AS stdout",
        f"{field_exprs['stderr']} AS stderr",
        f"IF(ko = 0, NULL, {field_exprs['failure']}) AS failure",
    )
    limit_cases = limit_checks.withColumnRenamed("value", "metric").selectExpr(
        *GENERATOR_KEYS,
        f"{literal(FILE_SUITES[1])} AS suite",
        *_threshold_case_exprs(
            "status = 'FAILED'", kind="'threshold'", limit="threshold"
        ),
    )
    return label_cases.unionByName(limit_cases, allowMissingColumns=True)


def build_gate_cases(statuses: DataFrame, sla_checks: DataFrame) -> DataFrame:
    """Build test cases for each run with a quality gate: one for the gate status and one per evaluated SLA check."""
    gated_runs = statuses.filter(HAS_GATE)
    gate_checks = gated_runs.selectExpr(
        "build_id", "'SLA' AS check_type", "status", "description AS message"
    )
    return _build_gate_cases(gated_runs, gate_checks, sla_checks)


def build_full_gate_cases(
    evaluated_runs: DataFrame, sla_checks: DataFrame
) -> DataFrame:
    """Build test cases like `build_gate_cases`, but with a status case for each check of the full quality gate."""
    return _build_gate_cases(
        evaluated_runs.filter(HAS_GATE), explode_gate_checks(evaluated_runs), sla_checks
    )


def _build_gate_cases(
    gated_runs: DataFrame, gate_checks: DataFrame, sla_checks: DataFrame
) -> DataFrame:
    status_cases = gate_checks.selectExpr(
        "build_id",
        f"{literal(GATE_SUITES[0])} AS suite",
        "'Quality gate' AS name",
        "IF(status = 'Failed', check_type, concat(check_type, ': ', message)) AS stdout",
        "IF(status = 'Failed', message, NULL) AS failure",
    )
    case_exprs = _threshold_case_exprs(
        IS_MISSED,
        kind="concat(color, ' threshold')",
        scope="request_name",
        limit=format_decimal("value"),
        unit=map_lookup("target", UNITS, "None"),
    )
    evaluated_checks = sla_checks.filter("color <> 'unknown'").join(
        gated_runs, "build_id", "left_semi"
    )
    return status_cases.unionByName(
        evaluated_checks.selectExpr(
            "build_id", f"{literal(GATE_SUITES[1])} AS suite", *case_exprs
        )
    )


def render_document_lines(
    cases: DataFrame, document_keys: DataFrame, suites: Sequence[str]
) -> DataFrame:
    """Render the XML lines of one report per row of `document_keys`, keyed by its columns. Empty suites are included."""
    key_columns = document_keys.columns
    stderr = "stderr" if "stderr" in cases.columns else "NULL"
    test_case = xml.element(
        "testcase",
        f"IF(failure IS NULL, NULL, {xml.element('failure', type=literal('failure'), message='failure')})",
        xml.text_element("system-out", "stdout"),
        xml.text_element("system-err", stderr),
        name="name",
    )
    suite_index = case_when(
        "suite", {suite: str(index) for index, suite in enumerate(suites)}
    )
    case_lines = cases.selectExpr(
        *key_columns, f"inline(array({xml.line(suite_index, 'body', test_case)}))"
    )

    count_exprs = ["count(*) AS tests", "count(failure) AS failures"]
    root_tag = xml.start_tag(
        "testsuites", tests="tests", failures="failures", errors="0"
    )
    wrapper_lines = [
        xml.line(-1, "head", xml.DECLARATION),
        xml.line(-1, "foot", root_tag),
    ]
    for index, suite in enumerate(map(literal, suites)):
        tests = f"tests_{index}"
        failures = f"failures_{index}"
        count_exprs += [
            f"count_if(suite = {suite}) AS {tests}",
            f"count(IF(suite = {suite}, failure, NULL)) AS {failures}",
        ]
        suite_tag = xml.start_tag(
            "testsuite",
            name=suite,
            tests=tests,
            failures=failures,
            errors="0",
            skipped="0",
        )
        wrapper_lines += [
            xml.line(index, "head", suite_tag),
            xml.line(index, "foot", "'</testsuite>'"),
        ]
    wrapper_lines.append(xml.line(len(suites), "foot", "'</testsuites>'"))
    case_counts = document_keys.join(
        cases.groupBy(*key_columns).agg(*exprs(*count_exprs)), key_columns, "left"
    ).fillna(0)
    return case_lines.unionByName(
        case_counts.selectExpr(
            *key_columns, f"inline(array({', '.join(wrapper_lines)}))"
        )
    )


def _threshold_case_exprs(failure_condition: str, **values: str) -> list[str]:
    field_exprs = {
        field: template(text, measured=format_metric(), **values)
        for field, text in THRESHOLD_CASE.items()
    }
    return [
        f"{field_exprs['name']} AS name",
        f"{field_exprs['stdout']} AS stdout",
        f"IF({failure_condition}, {field_exprs['failure']}, NULL) AS failure",
    ]
