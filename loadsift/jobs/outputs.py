"""Output locations and writers for the results of finished runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsift.operators.gates import HAS_GATE, TRACKERS
from loadsift.plans.run_analysis import RunAnalysis
from loadsift.reports import junit, launch
from loadsift.reports.wording import GATE_SUITES
from loadsift.schemas import TEST_ENV_KEYS
from loadsift.scratch import materialize
from loadsift.sinks.documents import DocumentStore
from loadsift.sinks.table import Table, sorted_by


class RunOutputs:
    """The tables and documents under one output folder, shared by all jobs that use that folder.

    The JSON tables are outboxes, consumed by the integrations for the issue trackers, mailer and reports table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_per_build_table(name: str) -> Table:
            return Table(
                spark, f"{folder}/{name}", ["build_id"], layout=sorted_by("build_id")
            )

        self.comparison = make_per_build_table("comparison")
        self.degradations = make_per_build_table("degradations")
        self.checks = make_per_build_table("sla_checks")
        self.errors = make_per_build_table("errors")
        self.problems = make_per_build_table("problems")
        self.finished = make_per_build_table("finished_runs")
        self.closed = make_per_build_table("closed_runs")
        self.baselines = Table(
            spark,
            f"{folder}/baselines",
            TEST_ENV_KEYS,
            layout=sorted_by(*TEST_ENV_KEYS),
        )
        self.records = Table.of_json(spark, f"{folder}/summary_records", ["build_id"])
        self.notifications = Table.of_json(
            spark, f"{folder}/notifications", ["build_id"]
        )
        self.issues = {
            tracker: Table.of_json(
                spark, f"{folder}/{tracker}_issues", ["filing_id"], keep_nulls=True
            )
            for tracker in TRACKERS
        }
        self.gate_checks = make_per_build_table("gate_checks")
        self.gate_events = Table.of_json(spark, f"{folder}/gate_events", ["build_id"])
        self.gate_reports = DocumentStore(f"{folder}/gate_reports", ["build_id"])
        self.gate_check_reports = DocumentStore(
            f"{folder}/gate_check_reports", ["build_id"]
        )
        self.launches = DocumentStore(f"{folder}/launches", ["build_id"])
        self.portal_launches = DocumentStore(f"{folder}/portal_launches", ["build_id"])

    def file_issues(self, analysis: RunAnalysis, tracker: str) -> DataFrame:
        """Queue the tracker's new issues and return the full queue. Queues nothing if its issues can't be read."""
        return self.issues[tracker].add_missing(analysis.new_issues(tracker)).read()

    def write_gate_reports(self, analysis: RunAnalysis) -> DataFrame:
        """Write a JUnit report for each run that has a quality gate, and return the test cases."""
        cases = materialize(junit.build_gate_cases(analysis.statuses, analysis.checks))
        self.gate_reports.replace(
            junit.render_document_lines(
                cases, cases.select("build_id").distinct(), GATE_SUITES
            )
        )
        return cases

    def write_gate_check_reports(self, analysis: RunAnalysis) -> DataFrame:
        """Like `write_gate_reports`, but write a test case for every gate check and treat warnings as failures."""
        cases = junit.build_full_gate_cases(
            analysis.judged_runs, analysis.two_level_checks
        )
        gated_build_ids = analysis.judged_runs.filter(HAS_GATE).select("build_id")
        self.gate_check_reports.replace(
            junit.render_document_lines(cases, gated_build_ids, GATE_SUITES)
        )
        return cases

    def write_launches(self, analysis: RunAnalysis) -> DataFrame:
        """Write a launch document per run, evaluated against the default limits, and return the launch items."""
        sections = launch.build_launch_sections(*analysis.together("rates", "errors"))
        return _write_launches(self.launches, analysis, sections, analysis.checks).drop(
            "description", "log"
        )

    def write_portal_launches(
        self,
        analysis: RunAnalysis,
        launch_name: str | None,
        degradation_limit: float,
        thresholds_limit: float,
    ) -> DataFrame:
        """Like `write_launches`, but include warnings and use each run's own limits where its gate defines them."""
        runs, errors = analysis.together("judged_runs", "errors")
        sections = launch.build_launch_sections(
            runs, errors, degradation_limit, thresholds_limit, own_limits=True
        )
        items = _write_launches(
            self.portal_launches,
            analysis,
            sections,
            analysis.two_level_checks,
            launch_name,
        )
        return items.drop("error_count")


def _write_launches(
    store: DocumentStore,
    analysis: RunAnalysis,
    sections: DataFrame,
    checks: DataFrame,
    launch_name: str | None = None,
) -> DataFrame:
    sections = materialize(sections)
    metric = analysis.options.compared_figure
    steps = launch.build_launch_steps(
        sections, analysis.errors, analysis.degradations, checks, metric
    )
    store.replace(launch.document_lines(sections, steps, launch_name))
    return launch.build_launch_items(sections, steps)
