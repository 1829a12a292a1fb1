"""Queries that route findings to issue trackers, render issue descriptions and file issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadsift.jobs.channels import Channel, OutboxChannel, report_to_channels
from loadsift.jobs.outputs import RunOutputs
from loadsift.operators import sla
from loadsift.operators.gates import resolve_report_channels
from loadsift.plans.run_analysis import Options, RunAnalysis, get_runs_with_channel
from loadsift.reports.findings import FINDING_KEYS, threshold_findings
from loadsift.reports.review import review_issues
from loadsift.reports.trackers import PROJECT_ISSUE_KEYS
from loadsift.schemas import ERROR
from loadsift.scratch import resolve_output_folder
from loadsift.sources.tables import Tables

_OUTBOX_COLUMNS = ["filing_id", "payload"]


def reporter_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each project's configured report channels, with defaults applied."""
    return resolve_report_channels(Tables(spark, tables_dir)["project_settings"])


def report_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the kinds of findings that each run routes to each tracker."""
    return _create_analysis(spark, tables_dir).routes


def issue_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the findings of all runs, with their titles and the hash used to deduplicate tracker issues."""
    return _create_analysis(spark, tables_dir).candidates.select(
        *FINDING_KEYS, "issue_hash", "title", "short_title"
    )


def error_text_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each error in Jira wiki markup and flag bodies that are too long to include inline."""
    findings = _create_analysis(spark, tables_dir).error_findings
    return findings.selectExpr(
        *ERROR, "wiki AS description", "attachment IS NOT NULL AS attached"
    )


def error_text_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each error as HTML for ADO."""
    return _create_analysis(spark, tables_dir).error_findings.selectExpr(
        *ERROR, "issue_hash", "html AS description"
    )


def error_text_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each error as plain text for the engagement tracker."""
    return _create_analysis(spark, tables_dir).error_findings.selectExpr(
        *ERROR, "plain AS description"
    )


def degradation_issue_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the issue description for each run's degraded requests in wiki markup and HTML."""
    return _create_analysis(spark, tables_dir).degradation_findings.select(
        "build_id", "wiki", "html"
    )


def threshold_issue_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the issue description for each run's missed SLA thresholds in wiki markup and HTML."""
    return _create_analysis(spark, tables_dir).threshold_findings.select(
        "build_id", "wiki", "html"
    )


def two_level_issue_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the issue description for missed two-level thresholds, counting warnings under a separate heading."""
    analysis = _create_analysis(spark, tables_dir)
    checks = analysis.two_level_checks
    return threshold_findings(
        checks, sla.with_check_counts(analysis.runs, checks)
    ).select("build_id", "wiki", "html")


def gate_issue_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render an issue for each failed baseline or SLA check, with environment, test type, message, targets and units."""
    return _create_analysis(spark, tables_dir).gate_findings.select(
        "build_id", "kind", "issue_hash", "title", "wiki", "html"
    )


def file_jira_issues(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue findings that do not match exactly one Jira issue."""
    return _file_issues(spark, tables_dir, output_dir, "jira").drop(*_OUTBOX_COLUMNS)


def file_ado_issues(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue findings that are not referenced by any ADO work item."""
    return _file_issues(spark, tables_dir, output_dir, "ado").drop(*_OUTBOX_COLUMNS)


def file_engagement_issues(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue findings that have no open issue in the engagement tracker."""
    return _file_issues(spark, tables_dir, output_dir, "engagement").drop(
        *_OUTBOX_COLUMNS
    )


def ado_issue_fields(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue new ADO work items and return one row per payload field."""
    operations = _file_issues(spark, tables_dir, output_dir, "ado").selectExpr(
        *PROJECT_ISSUE_KEYS, "inline(payload)"
    )
    return operations.select(*PROJECT_ISSUE_KEYS, "path", "value")


def custom_channel_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    channels: Sequence[Channel] = (),
) -> DataFrame:
    """Send logged errors, uploaded errors and failed checks to `channels`, defaulting to an outbox that stores them."""
    analysis = RunAnalysis(
        Tables(spark, tables_dir),
        options=Options(errors_from="generators", pool_examples=True),
    )
    return report_to_channels(
        analysis,
        channels
        or [OutboxChannel(spark, f"{resolve_output_folder(spark, output_dir)}/outbox")],
    )


def tracker_issue_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use later runs to find closed issues that recurred or persisted, and open issues that no longer occur."""
    analysis = _create_analysis(spark, tables_dir)
    return review_issues(
        analysis.tables["tracker_issues"], analysis.candidates, analysis.runs
    )


def _create_analysis(spark: SparkSession, tables_dir: str) -> RunAnalysis:
    return RunAnalysis(Tables(spark, tables_dir))


def _file_issues(
    spark: SparkSession, tables_dir: str, output_dir: str | None, tracker: str
) -> DataFrame:
    tables = Tables(spark, tables_dir)
    analysis = RunAnalysis(tables, get_runs_with_channel(tables, tracker))
    return RunOutputs(spark, resolve_output_folder(spark, output_dir)).file_issues(
        analysis, tracker
    )
