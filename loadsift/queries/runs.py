"""Queries that finalize runs: summaries, baseline comparisons, SLA checks and quality gate results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadsift.jobs import finish, purge
from loadsift.jobs.history import write_summaries
from loadsift.jobs.outputs import RunOutputs
from loadsift.operators import baseline, gates, sla
from loadsift.operators.summary import TOTALS_COLUMNS, user_counts
from loadsift.plans.run_analysis import (
    DEFAULT_OPTIONS,
    Options,
    RunAnalysis,
    select_runs,
    get_runs_with_channel,
)
from loadsift.reports.gate_checks import explode_gate_checks
from loadsift.reports.records import RECORD_COLUMNS, build_gate_event_payloads
from loadsift.scratch import resolve_output_folder
from loadsift.sinks.sample_store import SAMPLE_COPIES, SampleStore
from loadsift.sources.tables import Tables


def finish_runs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    build_ids: Sequence[str] | None = None,
    options: Options = DEFAULT_OPTIONS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write summaries, gate results and reports from raw samples, then clean up. Return one row per run."""
    store = SampleStore(spark, store_dir) if store_dir else None
    return finish.finish_runs(
        Tables(spark, tables_dir),
        resolve_output_folder(spark, output_dir),
        build_ids,
        options,
        store,
    )


def finish_distributed_runs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    report_ids: Sequence[int] | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Finalize multi-generator runs and return the number of errors, new issues and emails per run."""
    output_folder = resolve_output_folder(spark, output_dir)
    return finish.finish_distributed_runs(
        Tables(spark, tables_dir), output_folder, report_ids, options
    )


def build_summary(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    write_time: datetime | None = None,
) -> DataFrame:
    """Write the comparison table: counts, throughput and exact percentiles per request and per build."""
    analysis = RunAnalysis(Tables(spark, tables_dir))
    return write_summaries(
        analysis, resolve_output_folder(spark, output_dir), write_time
    ).drop("ts")


def build_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each run's virtual users across all of its load generators."""
    tables = Tables(spark, tables_dir)
    return user_counts(tables["user_samples"], tables["test_runs"])


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the metrics used to evaluate run-level SLA rules."""
    return RunAnalysis(Tables(spark, tables_dir)).totals.select(*TOTALS_COLUMNS)


def baseline_degradations(
    spark: SparkSession, tables_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the requests in each run that are slower than the baseline."""
    return RunAnalysis(
        Tables(spark, tables_dir), options=options
    ).compare_with_baseline()


def degradation_tally(
    spark: SparkSession, tables_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each run's degradation rate: the share of requests that are slower than the baseline."""
    return RunAnalysis(Tables(spark, tables_dir), options=options).degradation_tally


def baseline_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's change in latency, throughput and error rate relative to the baseline."""
    tables = Tables(spark, tables_dir)
    return baseline.compute_baseline_deltas(
        RunAnalysis(tables).summary, tables["baseline_rows"]
    )


def sla_checks(
    spark: SparkSession, tables_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check each run against all applicable SLA rules."""
    return RunAnalysis(Tables(spark, tables_dir), options=options).check_rules()


def sla_tally(
    spark: SparkSession, tables_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each run's SLA check count and missed-threshold rate."""
    return RunAnalysis(Tables(spark, tables_dir), options=options).sla_tally


def sla_two_level_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's SLA warnings and violations, numbered in report order."""
    return sla.number_findings(RunAnalysis(Tables(spark, tables_dir)).two_level_checks)


def gate_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's quality gate settings: the enabled checks and their limits."""
    runs = Tables(spark, tables_dir)["test_runs"].select("build_id", "quality_gate")
    return gates.with_gate_settings(runs).drop("quality_gate")


def quality_gate_checks(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    build_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate each run's error rate, baseline and SLA checks, and write a status and message per check."""
    tables = Tables(spark, tables_dir)
    analysis = RunAnalysis(tables, select_runs(tables, "build_id", build_ids))
    checks = explode_gate_checks(analysis.judged_runs)
    RunOutputs(spark, resolve_output_folder(spark, output_dir)).gate_checks.replace(
        checks, cleared=analysis.runs
    )
    return checks


def gate_junit_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each gated run's status and SLA checks as JUnit XML and return one row per test case."""
    outputs = RunOutputs(spark, resolve_output_folder(spark, output_dir))
    return outputs.write_gate_reports(RunAnalysis(Tables(spark, tables_dir)))


def gate_checks_junit_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's full quality gate as JUnit XML, treating warnings as failures. Return one row per test case."""
    outputs = RunOutputs(spark, resolve_output_folder(spark, output_dir))
    return outputs.write_gate_check_reports(RunAnalysis(Tables(spark, tables_dir)))


def launch_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run as a test-portal launch and return one row per section and step."""
    outputs = RunOutputs(spark, resolve_output_folder(spark, output_dir))
    return outputs.write_launches(RunAnalysis(Tables(spark, tables_dir)))


def portal_launches(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    launch_name: str | None = None,
    degradation_limit: float = gates.DEGRADATION_LIMIT,
    thresholds_limit: float = gates.THRESHOLDS_LIMIT,
) -> DataFrame:
    """Write full launches with warnings, descriptions and logs. The limits apply when a run's gate sets none."""
    analysis = RunAnalysis(Tables(spark, tables_dir))
    outputs = RunOutputs(spark, resolve_output_folder(spark, output_dir))
    return outputs.write_portal_launches(
        analysis, launch_name, degradation_limit, thresholds_limit
    )


def run_summary_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the JSON summary record that finalizes each run in the reports table."""
    records_table = RunOutputs(spark, resolve_output_folder(spark, output_dir)).records
    return (
        records_table.replace(RunAnalysis(Tables(spark, tables_dir)).summary_records)
        .read()
        .select(*RECORD_COLUMNS)
    )


def notification_events(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue an email event for each run whose project has the email channel enabled."""
    tables = Tables(spark, tables_dir)
    outbox = RunOutputs(spark, resolve_output_folder(spark, output_dir)).notifications
    return outbox.add_missing(
        RunAnalysis(tables, get_runs_with_channel(tables, "email")).notification_events
    ).read()


def gate_email_events(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue each run's full email report: overall gate status, failure reasons, gate settings and run metrics."""
    tables = Tables(spark, tables_dir)
    outbox = RunOutputs(spark, resolve_output_folder(spark, output_dir)).gate_events
    events = RunAnalysis(tables, get_runs_with_channel(tables, "email")).gate_events
    outbox.add_missing(build_gate_event_payloads(events))
    return events.drop("project_id", "notification_type")


def purge_raw_data(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete samples of runs flagged for purging from the sample store. Return before and after row counts per build."""
    tables = Tables(spark, tables_dir)
    store = SampleStore.copy_of(
        tables, f"{resolve_output_folder(spark, output_dir)}/{SAMPLE_COPIES}"
    )
    return purge.purge_raw_data(store, tables["test_runs"])
