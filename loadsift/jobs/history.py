"""Jobs that maintain and report on the comparison history and baselines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsift.jobs.outputs import RunOutputs
from loadsift.operators import baseline, history, sla
from loadsift.plans.run_analysis import RunAnalysis
from loadsift.plans.stages import run_stages
from loadsift.scratch import materialize
from loadsift.sinks.table import Table, sorted_by
from loadsift.sources.tables import Tables


def write_summaries(
    analysis: RunAnalysis, folder: str, write_time: datetime | None = None
) -> DataFrame:
    """Write run summaries to the comparison table, and record the runs that have no usable samples.

    Returns the comparison table. Its files are sorted by build so that reads of one build can skip the others.
    """
    spark = analysis.tables.spark
    comparison_table = RunOutputs(spark, folder).comparison
    summaries = analysis.stamped_comparison(
        None if write_time is None else F.lit(write_time)
    )
    empty_runs = analysis.runs.join(
        analysis.summary.filter("whole_build"), "build_id", "left_anti"
    )
    empty_runs_table = Table(spark, f"{folder}/runs_without_samples", ["build_id"])
    stages = {
        "comparison": lambda: comparison_table.replace(summaries),
        "runs without samples": lambda: empty_runs_table.replace(
            empty_runs, cleared=analysis.runs
        ),
    }
    run_stages(spark, stages)
    return comparison_table.read()


def merge_into_history(analysis: RunAnalysis, folder: str) -> DataFrame:
    """Overwrite all history rows of each summarized build, including stale rows from earlier attempts."""
    table = RunOutputs(analysis.tables.spark, folder).comparison
    return _merge(
        table, analysis.tables, "comparison_history", analysis.stamped_comparison()
    )


def refresh_baselines(analysis: RunAnalysis, folder: str) -> DataFrame:
    """Promote each test's latest successful run to its baseline, leaving other baselines unchanged."""
    table = RunOutputs(analysis.tables.spark, folder).baselines
    new_baselines = baseline.select_new_baselines(
        analysis.comparison, analysis.statuses
    )
    return _merge(table, analysis.tables, "baseline_rows", new_baselines)


def write_overview(tables: Tables, folder: str, limit: int = 5) -> DataFrame:
    """Write the reporting tables for each test's latest state, and return one row per test and load level."""
    history_df = tables["comparison_history"]
    recent_builds = materialize(history.last_builds(history_df, limit))
    latest_build_ids = (
        recent_builds.filter("build_rank = 1").select("build_id").distinct()
    )
    latest_rows = materialize(history_df.join(latest_build_ids, "build_id"))
    datasets = {
        "recent_rows": history.get_build_rows(history_df, recent_builds),
        "newest_baselines": history.get_build_baselines(
            latest_rows, tables["baseline_rows"]
        ),
        "newest_checks": sla.check_requests(latest_rows, tables["sla_rules"]).select(
            "ts", *sla.CHECK_COLUMNS
        ),
    }
    outputs = {
        name: Table(tables.spark, f"{folder}/{name}", layout=sorted_by("build_id"))
        for name in datasets
    }
    run_stages(
        tables.spark,
        {
            name: lambda name=name: outputs[name].rewrite(datasets[name])
            for name in datasets
        },
    )
    check_counts = sla.with_check_counts(
        latest_build_ids, outputs["newest_checks"].read()
    )
    return history.summarize_history(
        recent_builds, latest_rows, outputs["newest_baselines"].read(), check_counts
    )


def _merge(
    target: Table, tables: Tables, seed_table_name: str, updates: DataFrame
) -> DataFrame:
    """Upsert `updates` by key, backfill missing keys from the seed table, and return all rows of `target`."""
    updates = materialize(updates)
    key_columns = list(target.key)
    updated_keys = updates.selectExpr(*key_columns, "'new' AS origin").distinct()
    seed_rows = target.missing(tables[seed_table_name]).join(
        updated_keys, key_columns, "left_anti"
    )
    return (
        target.replace(updates.unionByName(seed_rows))
        .read()
        .join(updated_keys, key_columns, "left")
        .fillna("stored", ["origin"])
    )
