"""Post-processing jobs for completed test runs.

Both jobs record processed runs in a ledger table, which is written last. A restart processes only the runs missing
from the ledger. Results overwrite those of earlier attempts or other jobs, while issues and emails are queued only
once. Bad values in a run's data never fail a stage: anything that can't be computed is set to null or zero and
recorded in the `problems` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from loadsift.functions.labels import parse_boolean
from loadsift.functions.sql import exprs, literal
from loadsift.jobs.outputs import RunOutputs
from loadsift.jobs.purge import delete_flagged
from loadsift.operators.gates import TRACKERS
from loadsift.plans.run_analysis import (
    DEFAULT_OPTIONS,
    VERDICT_COLUMNS,
    Options,
    RunAnalysis,
    select_runs,
)
from loadsift.plans.stages import run_stages
from loadsift.scratch import materialize
from loadsift.sinks.sample_store import SAMPLE_COPIES, SampleStore
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables

VALIDATION_CHECKS = {
    "no samples with a response time": "duration IS NULL",
    "too short to have a throughput": "duration = 0",
    "quality gate not understood": "form = 'none' AND trim(quality_gate) NOT IN ('', '{}')",
    "remove_raw_data is neither yes nor no": f"({parse_boolean('remove_raw_data')}) IS NULL",
}


def finish_runs(
    tables: Tables,
    folder: str,
    build_ids: Sequence[str] | None = None,
    options: Options = DEFAULT_OPTIONS,
    store: SampleStore | None = None,
) -> DataFrame:
    """Summarize, evaluate and report on the given runs (all by default), and return their verdicts.

    Samples are read from `store` if given. Otherwise they are read from the input tables and copied to a store
    under `folder`. Runs flagged with `remove_raw_data` have their samples deleted from the store, but only after all
    their results, including the summary record, are written.
    """
    outputs = RunOutputs(tables.spark, folder)
    selected_runs = select_runs(tables, "build_id", build_ids)
    copy_store = SampleStore(tables.spark, f"{folder}/{SAMPLE_COPIES}")
    if analysis := _analyse_pending(
        tables, selected_runs, outputs.finished, options, store
    ):
        stages = {
            "comparison": lambda: outputs.comparison.replace(
                analysis.stamped_comparison()
            ),
            "degradations": lambda: outputs.degradations.replace(
                analysis.degradations, cleared=analysis.runs
            ),
            "checks": lambda: outputs.checks.replace(
                analysis.checks, cleared=analysis.runs
            ),
            "gate reports": lambda: outputs.write_gate_reports(analysis),
            "records": lambda: outputs.records.replace(analysis.summary_records),
            "problems": lambda: outputs.problems.replace(
                _find_run_problems(analysis), cleared=analysis.runs
            ),
            "rates": lambda: analysis.rates,
        }
        if store is None:
            for source, table in copy_store.tables.items():
                stages[f"copy of {source}"] = partial(
                    table.replace, analysis.samples(source)
                )
        run_stages(tables.spark, stages)
        outputs.finished.append(analysis.verdicts.select(*VERDICT_COLUMNS))
    finished_runs = _read_ledger_entries(outputs.finished, selected_runs)
    delete_flagged(
        store or copy_store,
        tables["test_runs"].join(finished_runs, "build_id", "left_semi"),
    )
    return finished_runs


def finish_distributed_runs(
    tables: Tables,
    folder: str,
    report_ids: Sequence[int] | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Close the given multi-generator runs (all by default): write results and errors, file issues, queue emails.

    Returns a processing summary per run. A failing channel doesn't block the others.
    """
    outputs = RunOutputs(tables.spark, folder)
    selected_runs = select_runs(tables, "report_id", report_ids)
    if analysis := _analyse_pending(tables, selected_runs, outputs.closed, options):
        stages = {
            "comparison": lambda: outputs.comparison.replace(
                analysis.stamped_comparison()
            ),
            "records": lambda: outputs.records.replace(analysis.summary_records),
            "errors": lambda: outputs.errors.replace(
                analysis.errors, cleared=analysis.runs
            ),
            "email": lambda: outputs.notifications.add_missing(
                analysis.notification_events
            ),
            **{
                tracker: partial(outputs.file_issues, analysis, tracker)
                for tracker in TRACKERS
            },
        }
        run_stages(tables.spark, stages)
        outputs.closed.append(_build_closing_report(analysis, outputs))
    return _read_ledger_entries(outputs.closed, selected_runs)


def _analyse_pending(
    tables: Tables,
    selected_runs: DataFrame | None,
    ledger: Table,
    options: Options,
    store: SampleStore | None = None,
) -> RunAnalysis | None:
    """Return an analysis of the selected runs missing from the ledger, or None if all are already recorded."""
    if not ledger.exists():
        return RunAnalysis(tables, selected_runs, store, options)
    pending_runs = materialize(
        ledger.missing(tables["test_runs"] if selected_runs is None else selected_runs)
    )
    return (
        None
        if pending_runs.isEmpty()
        else RunAnalysis(tables, pending_runs, store, options)
    )


def _read_ledger_entries(ledger: Table, selected_runs: DataFrame | None) -> DataFrame:
    entries = ledger.read()
    return (
        entries
        if selected_runs is None
        else entries.join(selected_runs, "build_id", "left_semi").select(
            entries.columns
        )
    )


def _find_run_problems(analysis: RunAnalysis) -> DataFrame:
    durations = analysis.summary.filter("whole_build").select("build_id", "duration")
    runs = analysis.gated_runs.join(durations, "build_id", "left")
    checks_sql = ", ".join(
        f"IF({condition}, {literal(problem)}, NULL)"
        for problem, condition in VALIDATION_CHECKS.items()
    )
    return runs.selectExpr(
        "build_id", f"explode(array_compact(array({checks_sql}))) AS problem"
    )


def _build_closing_report(analysis: RunAnalysis, outputs: RunOutputs) -> DataFrame:
    """Build per-run counts from the output tables, so that rows queued by an interrupted attempt are included."""

    def aggregate_by_build(table: Table, *aggregates: str) -> DataFrame:
        return table.read().groupBy("build_id").agg(*exprs(*aggregates))

    counts = [
        aggregate_by_build(
            outputs.errors, "count(*) AS error_keys", "sum(error_count) AS error_total"
        ),
        *(
            aggregate_by_build(outputs.issues[tracker], f"count(*) AS {tracker}_issues")
            for tracker in TRACKERS
        ),
        aggregate_by_build(outputs.notifications, "count(*) AS events"),
    ]
    runs = analysis.rates.select("build_id", "report_id", "status")
    report = reduce(
        lambda left, right: left.join(right, "build_id", "left"), counts, runs
    ).fillna(0)
    issue_columns = [f"{tracker}_issues" for tracker in TRACKERS]
    return report.selectExpr(
        "report_id",
        "build_id",
        "status",
        "error_keys",
        "error_total",
        *issue_columns,
        "events > 0 AS notified",
    )
