"""Render runs as test-portal launches, with one section per kind of finding and one step per finding in failed sections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.numbers import format_decimal, format_compact_number
from loadsift.functions.sql import literal, template
from loadsift.functions.text import decode_for_log, python_list_repr_inner
from loadsift.operators.baseline import COMPARISON_METRIC
from loadsift.operators.gates import DEGRADATION_LIMIT, THRESHOLDS_LIMIT
from loadsift.operators.sla import IS_MISSED
from loadsift.reports import wording, xml
from loadsift.reports.findings import (
    format_degradation_line,
    issue_hash,
    format_threshold_line,
)
from loadsift.schemas import ERROR, ERROR_EXAMPLE_COLUMNS
from loadsift.sources.error_uploads import ENTRY_FIELDS

# Log level for each error field, in the order the fields are logged.
FIELD_LOG_LEVELS = {
    "request_name": "WARN",
    "method": "WARN",
    "url": "WARN",
    "params": "WARN",
    "headers": "INFO",
    "error_count": "WARN",
    "messages": "WARN",
    "response_code": "WARN",
    "bodies": "WARN",
}
# Sentinel that load generators send for missing values.
UNDEFINED = "'undefined'"

_SECTION_NUMBERS = {kind: index for index, kind in enumerate(wording.LAUNCH_SECTIONS)}
_SECTION_TYPE = "IF(failed, 'SUITE', 'STEP')"
_SECTION_STATUS = "IF(failed, 'FAILED', 'PASSED')"


def build_error_logs(errors: DataFrame) -> DataFrame:
    """Build numbered log lines for each error summary: its decoded fields, followed by a searchable error ID."""
    return errors.selectExpr(*ERROR, f"inline({_error_log_expr()})")


def build_launch_sections(
    evaluated_runs: DataFrame,
    errors: DataFrame,
    degradation_limit: float = DEGRADATION_LIMIT,
    thresholds_limit: float = THRESHOLDS_LIMIT,
    own_limits: bool = False,
) -> DataFrame:
    """Build each run's three sections. A section is `failed` if it has errors or its rate exceeds the limit.

    If `own_limits` is true, limits enabled in a run's quality gate override the given limits.
    """

    def build_section(
        kind: str, failure_condition: str, finding_hash: str = "NULL", **values: str
    ) -> str:
        name, pass_message, fail_message = (
            template(text, **values) for text in wording.LAUNCH_SECTIONS[kind]
        )
        return f"""struct({_SECTION_NUMBERS[kind]} AS section, {name} AS name, {failure_condition} AS failed,
                          IF({failure_condition}, {fail_message}, {pass_message}) AS description,
                          IF({failure_condition}, {finding_hash}, NULL) AS issue_hash)"""

    def build_rate_section(kind: str, rate: str, default_limit: float) -> str:
        limit = (
            f"IF({own_limits} AND check_{kind}, {kind}_limit, {float(default_limit)}D)"
        )
        return build_section(
            kind,
            f"{rate} > {limit}",
            issue_hash(kind),
            rate=format_decimal(rate),
            limit=format_compact_number(limit),
        )

    section_exprs = [
        build_section("error", "has_errors IS NOT NULL"),
        build_rate_section("degradation", "degradation_rate", degradation_limit),
        build_rate_section("thresholds", "missed_rate", thresholds_limit),
    ]
    runs = evaluated_runs.join(
        errors.selectExpr("build_id", "true AS has_errors").distinct(),
        "build_id",
        "left",
    )
    return runs.selectExpr(
        "build_id",
        "simulation",
        "test_type",
        f"inline(array({', '.join(section_exprs)}))",
    )


def build_launch_steps(
    sections: DataFrame,
    errors: DataFrame,
    degradations: DataFrame,
    checks: DataFrame,
    comparison_metric: str = COMPARISON_METRIC,
) -> DataFrame:
    """Build one step per finding in a failed section, with its `log` and the section name as `parent`.

    Logs that consist of a single warning are also exposed as `log_line`, which can be read without computing error logs.
    """

    def select_steps(
        df: DataFrame, kind: str, name_expr: str, *extra_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            "build_id",
            f"{_SECTION_NUMBERS[kind]} AS section",
            f"{name_expr} AS name",
            *extra_exprs,
        )

    def build_warning_log(message: str) -> tuple[str, str]:
        return (
            f"{message} AS log_line",
            "array(struct(1 AS line_no, 'WARN' AS level, log_line AS message)) AS log",
        )

    error_name = f"IF({UNDEFINED} IN (method, response_code), request_name, {template(wording.ERROR_STEP)})"
    description = template(
        wording.ERROR_STEP_DESCRIPTION,
        error_count="coalesce(string(error_count), 'None')",
    )
    error_exprs = ["error_count", f"{description} AS description"]
    violations = checks.filter(IS_MISSED)
    degradation_line = format_degradation_line(comparison_metric)
    steps = select_steps(
        errors, "error", error_name, f"{_error_log_expr()} AS log", *error_exprs
    ).unionByName(
        select_steps(
            degradations,
            "degradation",
            degradation_line,
            *build_warning_log(degradation_line),
        ).unionByName(
            select_steps(
                violations,
                "thresholds",
                template(wording.THRESHOLD_STEP),
                *build_warning_log(format_threshold_line()),
            )
        ),
        allowMissingColumns=True,
    )
    failed_sections = sections.filter("failed").selectExpr(
        "build_id", "section", "name AS parent"
    )
    # Use a sort-merge join: a broadcast would leave the errors in a few tasks, and their long logs dominate the cost.
    return steps.join(failed_sections.hint("merge"), ["build_id", "section"])


def build_launch_items(sections: DataFrame, steps: DataFrame) -> DataFrame:
    """Union sections and steps into a flat list of report items. `log` is set only for steps with a single-line log."""
    section_items = sections.selectExpr(
        "build_id",
        "CAST(NULL AS STRING) AS parent",
        "name",
        f"{_SECTION_TYPE} AS item_type",
        f"{_SECTION_STATUS} AS status",
        "description",
    )
    step_items = steps.selectExpr(
        "build_id",
        "parent",
        "name",
        "'STEP' AS item_type",
        "'FAILED' AS status",
        "description",
        "log_line AS log",
        "error_count",
    )
    return section_items.unionByName(step_items, allowMissingColumns=True)


def document_lines(
    sections: DataFrame, steps: DataFrame, launch_name: str | None = None
) -> DataFrame:
    """Render the XML lines of one document per run, with steps nested in sections and logs nested in steps.

    `launch_name` defaults to each run's simulation name.
    """
    launch_tag = xml.start_tag(
        "launch",
        name=template(
            wording.LAUNCH_NAME,
            launch="simulation" if launch_name is None else literal(launch_name),
        ),
        description=template(wording.LAUNCH_DESCRIPTION),
        build_id="build_id",
        simulation="simulation",
        test_type="test_type",
    )
    section_tag = xml.start_tag(
        "section",
        name="name",
        type=_SECTION_TYPE,
        status=_SECTION_STATUS,
        description="description",
        issue_hash="issue_hash",
    )
    step_element = xml.element(
        "step",
        f"transform(log, entry -> {xml.text_element('log', 'entry.message', level='entry.level')})",
        name="name",
        type="'STEP'",
        status="'FAILED'",
        description="description",
    )
    launch_lines = [
        xml.line(-1, "head", xml.DECLARATION),
        xml.line(-1, "foot", launch_tag),
        xml.line(len(_SECTION_NUMBERS), "foot", "'</launch>'"),
    ]
    section_lines = [
        xml.line("section", "head", section_tag),
        xml.line("section", "foot", "'</section>'"),
    ]
    wrapper_lines = f"concat(array({', '.join(section_lines)}), IF(section = 0, array({', '.join(launch_lines)}), array()))"
    step_lines = steps.selectExpr(
        "build_id", f"inline(array({xml.line('section', 'body', step_element)}))"
    )
    return sections.selectExpr("build_id", f"inline({wrapper_lines})").unionByName(
        step_lines
    )


def _error_log_expr() -> str:
    """Build a SQL array of (`line_no`, `level`, `message`) structs. Null and undefined fields leave gaps in `line_no`."""

    def format_scalar(column: str, label: str) -> str:
        return f"concat({label}, ': ', nullif(CAST({column} AS STRING), {UNDEFINED}))"

    def format_array(column: str, label: str) -> str:
        values = f"transform({column}, text -> coalesce(text, ''))"
        numbered_values = f"array_join(transform({values}, (text, k) -> concat({label}, ' ', k + 1, ': ', text, ';;\n')), '')"
        defined_value = f"get(filter(array({python_list_repr_inner(values)}), text -> NOT contains(text, {UNDEFINED})), 0)"
        return f"IF(size({column}) > 1, {numbered_values}, concat({label}, ': ', {defined_value}))"

    entries = []
    for line_no, (column, level) in enumerate(FIELD_LOG_LEVELS.items(), 1):
        message = (format_array if column in ERROR_EXAMPLE_COLUMNS else format_scalar)(
            column, literal(ENTRY_FIELDS[column])
        )
        entries.append(
            f"struct({line_no} AS line_no, '{level}' AS level, {message} AS message)"
        )
    decoded_entry = f"struct(entry.line_no AS line_no, entry.level AS level, {decode_for_log('entry.message')} AS message)"
    error_id = f"concat_ws('_', nullif(method, {UNDEFINED}), request_name, nullif(response_code, {UNDEFINED}))"
    return f"""array_append(
        transform(filter(array({", ".join(entries)}), entry -> entry.message IS NOT NULL), entry -> {decoded_entry}),
        struct({len(entries) + 1} AS line_no, 'ERROR' AS level, {error_id} AS message))"""
