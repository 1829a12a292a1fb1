"""User-defined report channels: subclass `Channel` and pass an instance to `report_to_channels`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsift.operators.sla import IS_MISSED
from loadsift.plans.run_analysis import RunAnalysis
from loadsift.plans.stages import run_stages
from loadsift.reports.findings import FINDING_KEYS, error_findings
from loadsift.schemas import ERROR_DETAIL_COLUMNS, ERROR_EXAMPLE_COLUMNS
from loadsift.sinks.table import Table


class Channel(ABC):
    """Base class for report channels: a project filter plus a handler per finding kind. Handlers default to no-ops.

    Every `findings` DataFrame has the run's tags, `kind`, `error_key`, `issue_hash`, `title`, `wiki` and `html`, plus
    the project's settings row as a `settings` struct. It covers all runs, so a channel scales like any Spark job.
    """

    name: str

    @abstractmethod
    def accepts(self, settings: DataFrame) -> Column:
        """Return a predicate on the project `settings` that selects the projects this channel reports on."""

    def report_errors(self, findings: DataFrame) -> None:
        """Handle one finding per error key, including the request details, `error_count` and example lists."""

    def report_degradations(
        self, findings: DataFrame, slower_requests: DataFrame
    ) -> None:
        """Handle one finding per failed baseline check, along with the degraded requests of those runs."""

    def report_missed_thresholds(
        self, findings: DataFrame, missed_checks: DataFrame
    ) -> None:
        """Handle one finding per failed SLA check, along with the yellow and red checks of those runs."""


class OutboxChannel(Channel):
    """Channel that accepts every project and writes everything it receives to JSON tables under `folder`."""

    name = "outbox"

    def __init__(self, spark: SparkSession, folder: str):
        names = (
            "errors",
            "degradations",
            "slower_requests",
            "missed_thresholds",
            "missed_checks",
        )
        self.tables = {
            name: Table.of_json(spark, f"{folder}/{name}", ["build_id"])
            for name in names
        }

    def accepts(self, settings: DataFrame) -> Column:
        return F.lit(True)

    def report_errors(self, findings: DataFrame) -> None:
        self.tables["errors"].replace(findings.drop("settings"))

    def report_degradations(
        self, findings: DataFrame, slower_requests: DataFrame
    ) -> None:
        self.tables["slower_requests"].replace(slower_requests)
        self.tables["degradations"].replace(findings.drop("settings"))

    def report_missed_thresholds(
        self, findings: DataFrame, missed_checks: DataFrame
    ) -> None:
        self.tables["missed_checks"].replace(missed_checks)
        self.tables["missed_thresholds"].replace(findings.drop("settings"))


def report_to_channels(analysis: RunAnalysis, channels: Sequence[Channel]) -> DataFrame:
    """Dispatch findings to each channel that accepts their project, and return one row per dispatched finding.

    Errors are dispatched only if the run's quality gate checks them. A failing channel doesn't block the others;
    it is reported afterwards in `StagesFailed`.
    """
    if not channels or len({channel.name for channel in channels}) < len(channels):
        raise ValueError("Give one or more channels, each with a name of its own")
    errors, runs, gate_findings_df = analysis.together(
        "errors", "judged_runs", "gate_findings"
    )
    error_findings_df = error_findings(
        errors,
        runs.filter("check_errors"),
        [*ERROR_DETAIL_COLUMNS, "error_count", *ERROR_EXAMPLE_COLUMNS],
    )

    def dispatch(channel: Channel) -> DataFrame:
        settings = analysis.tables["project_settings"]
        accepted = settings.filter(channel.accepts(settings)).selectExpr(
            "project_id", "struct(*) AS settings"
        )
        channel_errors, channel_checks = (
            df.join(accepted, "project_id")
            for df in (error_findings_df, gate_findings_df)
        )
        channel.report_errors(channel_errors)
        for kind, handler, details in [
            ("degradation", channel.report_degradations, analysis.degradations),
            (
                "thresholds",
                channel.report_missed_thresholds,
                analysis.two_level_checks.filter(IS_MISSED),
            ),
        ]:
            findings = channel_checks.filter(F.col("kind") == kind)
            handler(findings, details.join(findings, "build_id", "left_semi"))
        dispatched = channel_errors.unionByName(
            channel_checks, allowMissingColumns=True
        )
        return dispatched.select(
            F.lit(channel.name).alias("channel"),
            *FINDING_KEYS,
            "issue_hash",
            "title",
            "error_count",
        )

    stages = {channel.name: partial(dispatch, channel) for channel in channels}
    return reduce(DataFrame.unionByName, run_stages(analysis.tables.spark, stages))
