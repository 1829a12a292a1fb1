"""Everything that is known about a set of runs, from raw samples to verdicts and new issues."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsift.operators import baseline, errors, gates, sla, summary
from loadsift.operators.error_table import get_latest_run_errors, prefilter_by_runs
from loadsift.operators.skew import prefilter_builds
from loadsift.plans.stages import run_stages
from loadsift.reports import findings, gate_checks, records, trackers
from loadsift.schemas import (
    COMPARISON_COLUMNS,
    ERROR,
    ERROR_DETAIL_COLUMNS,
    ERROR_EXAMPLE_COLUMNS,
)
from loadsift.scratch import materialize
from loadsift.sinks.sample_store import SOURCE_TABLES, SampleStore
from loadsift.sources.error_logs import parse_error_logs
from loadsift.sources.error_uploads import parse_uploads
from loadsift.sources.tables import Tables

ERROR_SOURCES = ("table", "generators")
VERDICT_COLUMNS = [
    "build_id",
    "users",
    "duration",
    "total",
    "degradation_rate",
    "checked",
    "missed_rate",
    "status",
    "description",
]


@dataclass(frozen=True)
class Options:
    """The choices in how runs are judged."""

    compared_figure: str = baseline.COMPARISON_METRIC
    """The response-time figure that is compared with the baseline."""
    match_method: bool = False
    """Whether a request is compared only with baseline rows of its own method."""
    doubled_totals: bool = True
    """Whether run-wide rules see throughput and counts twice over, which existing rules are tuned to."""
    errors_from: str = "table"
    """The platform's error 'table', or the logs and uploads of the load 'generators'."""
    pool_examples: bool = False
    """Whether errors from load generators list the differing examples of all of them, or those of the first."""

    def __post_init__(self):
        if self.errors_from not in ERROR_SOURCES:
            raise ValueError(
                f"Errors must come from one of {ERROR_SOURCES}, got {self.errors_from!r}"
            )


DEFAULT_OPTIONS = Options()


def shared(build: Callable[[RunAnalysis], DataFrame]) -> property:
    """A result that is materialized on first use, and only once even if several threads ask for it."""

    @wraps(build)
    def get(analysis: RunAnalysis) -> DataFrame:
        with analysis._locks.setdefault(build.__name__, threading.Lock()):
            if build.__name__ not in analysis._results:
                analysis._results[build.__name__] = materialize(build(analysis))
            return analysis._results[build.__name__]

    return property(get)


class RunAnalysis:
    """The analysis of `runs`, by default all of them. Each property computes only what it depends on.

    However many properties are used, the request samples are summarised once. They come from `store` if one is given.
    """

    def __init__(
        self,
        tables: Tables,
        runs: DataFrame | None = None,
        store: SampleStore | None = None,
        options: Options = DEFAULT_OPTIONS,
    ):
        self.tables = tables
        self.runs = tables["test_runs"] if runs is None else runs
        self.options = options
        self._all_runs = runs is None
        self._store = store
        self._locks: dict[str, threading.Lock] = {}
        self._results: dict[str, DataFrame] = {}

    @shared
    def summary(self) -> DataFrame:
        """The figures of each request and of each whole build."""
        return summary.summarize_runs(
            materialize(summary.compute_request_metrics(self.samples("requests"))),
            self.runs,
        )

    @shared
    def user_counts(self) -> DataFrame:
        """Each run's virtual users."""
        return summary.user_counts(self.samples("users"), self.runs)

    @property
    def comparison(self) -> DataFrame:
        """The summary in the shape of the comparison table, short of the write time."""
        return summary.to_comparison_rows(*self.together("summary", "user_counts"))

    def stamped_comparison(self, write_time: Column | None = None) -> DataFrame:
        """Rows for the comparison table. By default they are stamped with the run's end, or else its start."""
        stamp = (
            F.coalesce("end_time", "start_time") if write_time is None else write_time
        )
        stamps = self.runs.select("build_id", stamp.alias("ts"))
        return self.comparison.join(stamps, "build_id").select(*COMPARISON_COLUMNS)

    @property
    def totals(self) -> DataFrame:
        """The figures for run-wide SLA rules."""
        return summary.run_totals(self.summary, self.options.doubled_totals)

    @shared
    def degradations(self) -> DataFrame:
        """The requests that are slower than their baseline."""
        return self.compare_with_baseline()

    def compare_with_baseline(self) -> DataFrame:
        """`degradations` as a plan, for a single reader, whose filters can then be pushed down."""
        figure = self.options.compared_figure
        match_method = self.options.match_method
        return baseline.degradations(
            self.summary, self.tables["baseline_rows"], figure, match_method
        )

    @property
    def degradation_tally(self) -> DataFrame:
        """Each run's degradation rate."""
        return self._with_degradation_rate(
            baseline.check_baseline_presence(self.runs, self.tables["baseline_rows"])
        )

    @shared
    def checks(self) -> DataFrame:
        """All SLA checks, whatever their color."""
        return self.check_rules()

    def check_rules(self) -> DataFrame:
        """`checks` as a plan, for a single reader, whose filters can then be pushed down."""
        return sla.check_runs(self.summary, self.totals, self.tables["sla_rules"])

    @shared
    def two_level_checks(self) -> DataFrame:
        """`checks` with the warnings and violations of rules that have a yellow and a red limit."""
        return sla.with_warnings(self.check_rules(), self.tables["sla_rules"])

    @property
    def sla_tally(self) -> DataFrame:
        """Each run's share of missed checks."""
        return sla.with_check_counts(self.runs.select("build_id"), self.check_rules())

    @shared
    def gated_runs(self) -> DataFrame:
        """The runs with their gate settings."""
        return gates.with_gate_settings(self.runs)

    @property
    def statuses(self) -> DataFrame:
        """The runs with their gate settings, SLA tally and status."""
        return gates.with_status(
            sla.with_check_counts(*self.together("gated_runs", "checks"))
        )

    @shared
    def rates(self) -> DataFrame:
        """`statuses` with the degradation rate: all that decides what is reported."""
        statuses, _ = self.together("statuses", "degradations")
        return self._with_degradation_rate(statuses)

    @property
    def verdicts(self) -> DataFrame:
        """`rates` with each run's users, duration and request count, all 0 for a run without samples."""
        rates, user_counts = self.together("rates", "user_counts")
        sizes = self.summary.filter("whole_build").join(user_counts, "build_id")
        measures = ["users", "duration", "total"]
        return rates.join(
            sizes.select("build_id", *measures), "build_id", "left"
        ).fillna(0, measures)

    @shared
    def judged_runs(self) -> DataFrame:
        """The runs judged on their whole quality gate, in which warnings count as missed thresholds."""
        runs, checks, _ = self.together(
            "gated_runs", "two_level_checks", "degradations"
        )
        figures = self.summary.filter("whole_build").select(
            "build_id", *gate_checks.BUILD_METRICS
        )
        return gate_checks.with_gate_checks(
            self._with_degradation_rate(sla.with_check_counts(runs, checks))
            .join(
                baseline.check_baseline_presence(
                    self.runs, self.tables["baseline_rows"]
                ),
                "build_id",
            )
            .join(figures, "build_id", "left")
        )

    @property
    def summary_records(self) -> DataFrame:
        """The records that close the runs in the reports table."""
        return records.summary_records(
            *self.together("statuses", "summary", "user_counts")
        )

    @property
    def channels(self) -> DataFrame:
        """Each project's report channels."""
        return gates.resolve_report_channels(self.tables["project_settings"])

    @property
    def notification_events(self) -> DataFrame:
        """The runs' e-mail events."""
        return records.notification_events(
            self.verdicts, self.tables["project_settings"], self.channels
        )

    @property
    def gate_events(self) -> DataFrame:
        """The runs' e-mail events with the verdict of the whole gate."""
        runs, user_counts = self.together("judged_runs", "user_counts")
        return records.gate_events(
            runs, user_counts, self.tables["project_settings"], self.channels
        )

    @property
    def routes(self) -> DataFrame:
        """Which kinds of findings each run sends to each tracker."""
        return gates.resolve_report_routes(self.rates, self.channels)

    @shared
    def errors(self) -> DataFrame:
        """Each run's error summaries."""
        if self.options.errors_from == "table":
            stored = self.tables["error_records"]
            relevant = (
                stored if self._all_runs else prefilter_by_runs(stored, self.runs)
            )
            # Overlapping runs multiply the records of a few files, and rendering their texts is costly.
            return get_latest_run_errors(relevant, self.runs).hint("rebalance", *ERROR)
        lines, uploads = (
            self._near_runs(self.tables[name])
            for name in ("error_log_lines", "error_uploads")
        )
        found = errors.merge_generator_error_summaries(
            parse_error_logs(lines), parse_uploads(uploads), self.options.pool_examples
        )
        return found.join(self.runs, "build_id", "left_semi").selectExpr(
            *ERROR,
            "CAST(NULL AS BIGINT) AS record_id",
            *ERROR_DETAIL_COLUMNS,
            "error_count",
            *ERROR_EXAMPLE_COLUMNS,
        )

    @property
    def error_findings(self) -> DataFrame:
        """A finding per error."""
        return findings.error_findings(self.errors, self.runs)

    @property
    def degradation_findings(self) -> DataFrame:
        """A finding per degraded run."""
        rated_runs = self._with_degradation_rate(self.runs)
        return findings.degradation_findings(
            self.degradations, rated_runs, self.options.compared_figure
        )

    @property
    def threshold_findings(self) -> DataFrame:
        """A finding per run that missed thresholds."""
        return findings.threshold_findings(
            self.checks, sla.with_check_counts(self.runs, self.checks)
        )

    @shared
    def error_candidates(self) -> DataFrame:
        """The hash and titles of each error's finding."""
        return self.error_findings.select(*findings.CANDIDATE_COLUMNS)

    @property
    def candidates(self) -> DataFrame:
        """The findings of all three kinds, with their hashes and titles but without texts."""
        of_errors, rates = self.together("error_candidates", "rates")
        return of_errors.unionByName(findings.build_rate_candidates(rates))

    @shared
    def gate_findings(self) -> DataFrame:
        """A finding per failed baseline or SLA check of the whole gate."""
        figure = self.options.compared_figure
        return findings.gate_findings(
            self.judged_runs, self.degradations, self.two_level_checks, figure
        )

    def new_issues(self, tracker: str) -> DataFrame:
        """The findings that are routed to `tracker` and that it doesn't know yet, with their payloads."""
        if tracker not in trackers.NEW_ISSUE_BUILDERS:
            raise ValueError(
                f"The tracker must be one of {gates.TRACKERS}, got {tracker!r}"
            )
        existing = self.tables["tracker_issues"]
        settings = self.tables["project_settings"]
        routed = trackers.filter_routed_findings(tracker, self.candidates, self.routes)
        return trackers.NEW_ISSUE_BUILDERS[tracker](
            routed, existing, settings, self._with_texts
        )

    def samples(self, source: str) -> DataFrame:
        """The 'requests' or 'users' of the runs, perhaps with those of other builds."""
        stored = self._store and self._store.tables[source].exists()
        return self._near_runs(
            self._store.read(source) if stored else self.tables[SOURCE_TABLES[source]]
        )

    def together(self, *names: str) -> list[DataFrame]:
        """Several properties, worked out side by side."""
        return run_stages(
            self.tables.spark, {name: partial(getattr, self, name) for name in names}
        )

    def _with_degradation_rate(self, runs: DataFrame) -> DataFrame:
        return baseline.with_degradation_rate(runs, self.degradations, self.summary)

    def _with_texts(self, wanted: DataFrame) -> DataFrame:
        """The findings with the `wanted` keys. No text is put together for any other."""

        def narrowed(rows: DataFrame, kind: str, *key: str) -> DataFrame:
            return rows.join(
                wanted.filter(F.col("kind") == kind), list(key), "left_semi"
            )

        slower = narrowed(self.degradations, "degradation", "build_id")
        kinds = [
            findings.error_findings(narrowed(self.errors, "error", *ERROR), self.runs),
            findings.degradation_findings(
                slower, self.rates, self.options.compared_figure
            ),
            findings.threshold_findings(
                narrowed(self.checks, "thresholds", "build_id"), self.rates
            ),
        ]
        return reduce(
            lambda some, more: some.unionByName(more, allowMissingColumns=True), kinds
        )

    def _near_runs(self, rows: DataFrame) -> DataFrame:
        return rows if self._all_runs else prefilter_builds(rows, self.runs)


def get_runs_with_channel(tables: Tables, channel: str) -> DataFrame:
    """The runs whose project has a report channel set up; no other run's samples matter to that channel."""
    channels = gates.resolve_report_channels(tables["project_settings"])
    enabled = channels.filter(F.col("enabled") & (F.col("channel") == channel))
    return materialize(tables["test_runs"].join(enabled, "project_id", "left_semi"))


def select_runs(
    tables: Tables, column: str, values: Sequence | None
) -> DataFrame | None:
    """The runs with one of `values` in `column`; None stands for all runs on both sides."""
    return (
        None
        if values is None
        else tables["test_runs"].filter(F.col(column).isin(list(values)))
    )
