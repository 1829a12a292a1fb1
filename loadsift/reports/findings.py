"""Findings, each with a stable hash, titles and descriptions in the markup of every tracker.

A finding is one error of a run, or all its degradations, or all its missed thresholds. Every markup is its own
column, so only those that a caller selects are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.numbers import format_decimal, format_compact_number
from loadsift.functions.sql import (
    exprs,
    literal,
    map_lookup,
    concat_templates,
    stack_rows,
    template,
)
from loadsift.functions.text import (
    python_list_repr_inner,
    python_list_repr,
    apply_replacements,
    strip,
)
from loadsift.operators.baseline import COMPARISON_METRIC
from loadsift.operators.sla import IS_MISSED
from loadsift.reports import wording
from loadsift.reports.gate_checks import explode_gate_checks

FINDING_KEYS = ["build_id", "kind", "error_key"]
RUN_TAGS = ["report_id", "project_id", "simulation", "env", "test_type", "results_db"]
CANDIDATE_COLUMNS = [
    *FINDING_KEYS,
    "report_id",
    "project_id",
    "issue_hash",
    "title",
    "short_title",
]

# Printed bodies from this length on don't fit a Jira description and become an attachment.
ATTACHMENT_THRESHOLD = 55_000
TITLE_MESSAGE_LENGTH = 100

_LINE_ORDER = {
    "degradation": "request_name, metric, baseline",
    "thresholds": "color = 'red', request_name, method, rule_id",
}


def issue_hash(kind: str) -> str:
    """The hash by which trackers recognise a finding again in later runs."""
    return f"sha2({strip(template(wording.HASH_INPUT_TEMPLATES[kind]))}, 256)"


def format_metric() -> str:
    """A check's metric as reports print it: whole milliseconds without a fraction, everything else with one."""
    return f"IF(target = 'response_time', {format_compact_number('metric')}, {format_decimal('metric')})"


def format_degradation_line(figure: str = COMPARISON_METRIC) -> str:
    """One degradation in words."""
    return template(wording.DEGRADATION_LINE, figure=literal(figure))


def format_threshold_line() -> str:
    """One violated check in words."""
    unit = map_lookup("target", wording.ISSUE_UNITS, "%")
    return template(
        wording.THRESHOLD_LINE,
        unit=unit,
        metric=format_metric(),
        value=format_decimal("value"),
    )


def error_findings(
    errors: DataFrame, runs: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """One finding per error summary, with `wiki`, `html` and `plain` text, and an `attachment` for very long bodies.

    The `carried` columns of the summary stay with it.
    """

    def describe(
        parts: tuple[str, ...],
        line_break: str,
        tightened: tuple[str, ...],
        **values: str,
    ) -> str:
        """Params and headers get a line each; spaces after the `tightened` marks don't start a new header."""
        one_per_line = (" ", line_break)
        return concat_templates(
            parts,
            **{
                name: f"nullif({name}, '')"
                for name in ("request_name", "method", "url", "response_code")
            },
            error_count="nullif(error_count, 0)",
            params=apply_replacements("printed_params", [one_per_line]),
            headers=apply_replacements(
                "nullif(headers, '')",
                [*((f"{mark} ", mark) for mark in tightened), one_per_line],
            ),
            **values,
        )

    wiki_body = f"IF(attachment IS NULL, {template(wording.WIKI_BODY)}, {literal(wording.WIKI_BODY_ATTACHED)})"
    html_body = apply_replacements("printed_bodies", [("<", "&lt;"), (">", "&gt;")])
    title = template(
        wording.ERROR_TITLE, start=f"left(printed_messages, {TITLE_MESSAGE_LENGTH})"
    )
    return (
        errors.join(runs.select("build_id", *RUN_TAGS), "build_id")
        .fillna("", ["request_name", "url"])
        .selectExpr(
            "*",
            f"{python_list_repr_inner('params')} AS printed_params",
            f"{python_list_repr('bodies')} AS printed_bodies",
            f"{python_list_repr('coalesce(messages, array())')} AS printed_messages",
        )
        .selectExpr(
            "*",
            "'error' AS kind",
            f"{issue_hash('error')} AS issue_hash",
            f"{title} AS title",
            f"{template(wording.SHORT_TITLES['error'])} AS short_title",
            f"IF(length(printed_bodies) >= {ATTACHMENT_THRESHOLD}, printed_bodies, NULL) AS attachment",
        )
        .selectExpr(
            *FINDING_KEYS,
            *RUN_TAGS,
            "issue_hash",
            "title",
            "short_title",
            f"{describe(wording.ERROR_WIKI, '\n', (':',), body=wiki_body)} AS wiki",
            f"{describe(wording.ERROR_HTML, '<br>', (',', ':'), body=html_body)} AS html",
            f"{describe(wording.ERROR_PLAIN, '\n', (':',))} AS plain",
            "attachment",
            *carried,
        )
    )


def build_rate_candidates(rated_runs: DataFrame) -> DataFrame:
    """The `CANDIDATE` columns of `degradation_findings` and `threshold_findings`, which the rates alone decide."""
    kinds = [
        (literal(kind), rate, issue_hash(kind), template(wording.SHORT_TITLES[kind]))
        for kind, rate in (
            ("degradation", "degradation_rate"),
            ("thresholds", "missed_rate"),
        )
    ]
    found = rated_runs.selectExpr(
        "*", f"{stack_rows(kinds)} AS (kind, rate, issue_hash, title)"
    ).filter("rate > 0")
    return found.selectExpr("*", "'' AS error_key", "title AS short_title").select(
        *CANDIDATE_COLUMNS
    )


def degradation_findings(
    degradations: DataFrame, rated_runs: DataFrame, figure: str = COMPARISON_METRIC
) -> DataFrame:
    """One finding per run with a `degradation_rate` above 0, listing its slower requests."""
    runs = rated_runs.selectExpr("build_id", *RUN_TAGS, "degradation_rate AS rate")
    return _aggregate_finding_lines(
        "degradation", degradations, format_degradation_line(figure), runs
    )


def threshold_findings(checks: DataFrame, rated_runs: DataFrame) -> DataFrame:
    """One finding per run with a `missed_rate` above 0, listing its missed checks; warnings, if any, come first."""
    runs = rated_runs.selectExpr("build_id", *RUN_TAGS, "missed_rate AS rate")
    return _aggregate_finding_lines(
        "thresholds", checks.filter(IS_MISSED), format_threshold_line(), runs
    )


def gate_findings(
    judged_runs: DataFrame,
    degradations: DataFrame,
    checks: DataFrame,
    figure: str = COMPARISON_METRIC,
) -> DataFrame:
    """One finding per failed baseline or SLA check with a rate above 0, worded with environment, targets and units."""
    failed = explode_gate_checks(judged_runs, *RUN_TAGS).filter("status = 'Failed'")

    def listed(kind: str, rows: DataFrame, line: str) -> DataFrame:
        runs = failed.filter(f"check_type = {literal(wording.GATE_CHECKS[kind])}")
        return _aggregate_finding_lines(
            kind, rows, line, runs, wording.GATE_WIKI, wording.GATE_HTML
        )

    slower = listed(
        "degradation",
        degradations,
        template(wording.GATE_DEGRADATION_LINE, figure=literal(figure)),
    )
    return slower.unionByName(
        listed("thresholds", checks.filter(IS_MISSED), format_threshold_line())
    )


def _aggregate_finding_lines(
    kind: str,
    rows: DataFrame,
    line: str,
    runs: DataFrame,
    wiki: str = wording.LIST_WIKI,
    html: str | None = None,
) -> DataFrame:
    """An issue text is a single value, so this gathers a run's lines, and nothing else, in one place."""
    entry = f"struct({_LINE_ORDER[kind]}, {template(wording.HEADINGS[kind])} AS heading, {line} AS line)"
    lists = rows.groupBy("build_id").agg(
        *exprs(f"sort_array(collect_list({entry})) AS entries")
    )

    def describe(markup: str, heading_markup: str, line_break: str) -> str:
        heading = template(heading_markup, heading="entry.heading")
        new_heading = (
            f"IF(entry.heading <=> get(entries, place - 1).heading, '', {heading})"
        )
        lines = f"transform(entries, (entry, place) -> concat({new_heading}, entry.line, {literal(line_break)}))"
        rate = template(wording.RATES[kind], rate=format_decimal("rate"))
        return template(markup, rate=rate, lines=f"array_join({lines}, '')")

    return lists.join(runs.filter("rate > 0"), "build_id").selectExpr(
        "build_id",
        f"'{kind}' AS kind",
        "'' AS error_key",
        *RUN_TAGS,
        f"{issue_hash(kind)} AS issue_hash",
        f"{template(wording.SHORT_TITLES[kind])} AS title",
        "title AS short_title",
        f"{describe(wiki, wording.HEADING_WIKI, '\n')} AS wiki",
        f"{describe(html or wording.LIST_HTML[kind], wording.HEADING_HTML[kind], '<br>')} AS html",
    )
