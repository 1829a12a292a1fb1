"""Partition counts scale with the number of samples, keeping task sizes bounded and results unchanged."""

import math
import re

import pytest

from loadsift.operators import buckets, downsampling, skew, summary, timeline
from loadsift.queries import catalog
from loadsift.queries.sql import build_statement
from loadsift.sinks.table import Table
from loadsift.streaming.dashboards import RequestPoints
from tests.support import assert_same_rows


@pytest.fixture
def tasks(tables, monkeypatch) -> int:
    """Lower the task size limits and return the resulting task count, which exceeds the default parallelism."""
    sample_count = tables["request_samples"].count()
    monkeypatch.setattr(
        skew,
        "ROWS_PER_TASK",
        sample_count // (tables.spark.sparkContext.defaultParallelism + 8),
    )
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(buckets, "_LEAST_TASK_SAMPLES", 1)
    return math.ceil(sample_count / skew.ROWS_PER_TASK)


@pytest.fixture
def partitions(capsys):
    def get_shuffle_partition_counts(df, first_key: str) -> list[int]:
        df.explain()
        plan = capsys.readouterr().out
        return list(
            map(
                int,
                re.findall(
                    rf"hashpartitioning\({first_key}#.*, (\d+)\), REPARTITION", plan
                ),
            )
        )

    return get_shuffle_partition_counts


@pytest.fixture
def assert_right(spark, tables_dir, sql):
    return lambda name: assert_same_rows(
        catalog()[name](spark, tables_dir),
        sql.sql(build_statement(name)).to_arrow_table(),
    )


def test_late_sample_span_join_bounds_task_size(
    tables, tasks, partitions, assert_right
):
    partition_counts = partitions(
        downsampling.recompute_affected_points(
            tables["request_samples"], "stored_at > ts", [60]
        ),
        "span",
    )
    assert len(partition_counts) == 2 and min(partition_counts) >= tasks
    assert_right("downsample_late_merge")


def test_summary_aggregation_and_ranking_bound_task_size(
    tables, tasks, partitions, assert_right
):
    metrics_df = summary.compute_request_metrics(tables["request_samples"])
    assert (
        partitions(metrics_df, "build_id")
        == partitions(metrics_df, "group_hash")
        == [tasks]
    )
    assert_right("run_totals")


def test_load_curve_join_aggregation_and_ranking_bound_task_size(
    tables, tasks, partitions, assert_right
):
    curve_df = timeline.load_response_curve(
        tables["request_samples"], tables["user_samples"]
    )
    assert (
        partitions(curve_df, "build_id")
        == partitions(curve_df, "group_hash")
        == [tasks]
    )
    assert min(partitions(curve_df, "slot")) >= tasks
    assert_right("load_response_curve")


def test_live_points_are_written_without_extra_shuffle(
    tables, tasks, sql, tmp_path, monkeypatch, capsys
):
    written_dfs, original_save = [], Table._save
    monkeypatch.setattr(
        Table,
        "_save",
        lambda table, df, path: written_dfs.append(df)
        or original_save(table, df, path),
    )
    points_df = RequestPoints(tables, str(tmp_path), [60]).catch_up()
    assert_same_rows(
        points_df,
        sql.sql(build_statement("live_downsample_requests"))
        .filter("width_s = 60")
        .to_arrow_table(),
    )
    next(df for df in written_dfs if "pct95" in df.columns).explain()
    plan = capsys.readouterr().out
    assert plan[: plan.index("Exchange")].count("Generate") == 2
