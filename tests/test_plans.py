"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from loadsift.jobs.points import backfill_user_points
from loadsift.operators import downsampling, history, polling, sla, summary, timeline
from loadsift.operators.error_table import get_latest_run_errors, prefilter_by_runs
from loadsift.operators.skew import prefilter_builds
from loadsift.reports.findings import error_findings
from loadsift.sources.error_uploads import parse_uploads
from loadsift.sources.jtl import parse_results, samples

OPERATORS = {
    "points": lambda t: downsampling.request_points(t["request_samples"]),
    "polled points": lambda t: polling.compute_polled_points(t["request_samples"]),
    "figures": lambda t: summary.compute_request_metrics(t["request_samples"]),
    "as-of join": lambda t: timeline.load_response_curve(
        t["request_samples"], t["user_samples"]
    ),
    "range join": lambda t: error_findings(
        get_latest_run_errors(t["error_records"], t["test_runs"]), t["test_runs"]
    ),
    "rules": lambda t: sla.backtest(t["comparison_history"], t["sla_rules"]),
    "uploads": lambda t: parse_uploads(t["error_uploads"]),
}


@pytest.fixture
def plan(capsys, small_partitions):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", OPERATORS)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    tables, plan, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python",
        plan(OPERATORS[name](tables)),
    )


def test_points_are_exploded_by_window_width_after_last_shuffle(tables, plan):
    plan_tree = plan(OPERATORS["points"](tables)).split("\n\n")[0]
    final_stage = plan_tree[: plan_tree.index("Exchange")]
    assert final_stage.count("Generate") == 2


def test_request_metrics_scan_samples_once(tables, plan):
    assert plan(OPERATORS["figures"](tables)).count("ReadSchema") == 1


def test_top_n_limit_is_applied_before_shuffle(tables, plan):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan(history.last_builds(tables["comparison_history"])),
    )


def test_build_prefilter_allows_predicate_pushdown_and_column_pruning(tables, plan):
    filtered_df = prefilter_builds(
        tables["request_samples"], tables["test_runs"].filter("build_id = 'b1'")
    )
    plan_text = plan(summary.compute_build_durations(filtered_df))
    assert "EqualTo(build_id,b1)" in plan_text
    assert (
        "ReadSchema: struct<build_id:string,ts:timestamp,response_time:int>"
        in plan_text
    )


def test_run_filters_are_pushed_down_to_error_table_scan(tables, plan):
    runs_df = tables["test_runs"].filter("report_id = 9001")
    plan_text = plan(
        get_latest_run_errors(
            prefilter_by_runs(tables["error_records"], runs_df), runs_df
        )
    )
    scan_filters = re.findall(
        r"error_records.parquet\]\nPushedFilters: (.*)", plan_text
    )
    expected = [
        "EqualTo(simulation,shop)",
        "EqualTo(project_id,900)",
        "GreaterThanOrEqual(ts,",
        "LessThanOrEqual(ts,",
    ]
    assert scan_filters and all(
        predicate in filters for filters in scan_filters for predicate in expected
    )


def test_window_width_filter_prunes_partitions(tables, plan, tmp_path):
    points_df = backfill_user_points(tables["user_samples"], str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*width_s#\d+ = 60", plan(points_df.filter("width_s = 60"))
    )


def test_result_lines_are_split_only_once(tables, plan):
    assert (
        plan(samples(parse_results(tables["jtl_lines"]))).count("regexp_extract_all")
        == 1
    )
