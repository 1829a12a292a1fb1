"""Tests for how samples are partitioned when computing summary metrics."""

import math
import random
import re
from fractions import Fraction

import pytest

from loadsift.operators import skew, summary
from loadsift.schemas import SUMMARY_PERCENTS
from tests.rows import create_table_df, sample
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture
def shuffled(spark, monkeypatch) -> list:
    """Capture the DataFrame returned by each `repartition` call, in call order."""
    repartitioned_dfs = []
    df_cls = type(spark.range(0))
    original_repartition = df_cls.repartition
    monkeypatch.setattr(
        df_cls,
        "repartition",
        lambda *args: repartitioned_dfs.append(original_repartition(*args))
        or repartitioned_dfs[-1],
    )
    return repartitioned_dfs


def test_only_skewed_build_is_split_across_partitions(spark, monkeypatch):
    rows = [
        sample(k, k, build_id=f"b{build_index}")
        for build_index in range(100)
        for k in range(10)
    ]
    rows += [sample(k, k % 500, build_id="crowded") for k in range(2000)]
    samples_df = create_table_df(spark, "request_samples", rows)
    expected = summary.compute_request_metrics(samples_df).toArrow()
    repartitioned_dfs = []
    original_repartition = type(samples_df).repartition
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 320)
    monkeypatch.setattr(
        type(samples_df),
        "repartition",
        lambda *args: repartitioned_dfs.append(original_repartition(*args))
        or repartitioned_dfs[-1],
    )
    assert_same_rows(summary.compute_request_metrics(samples_df), expected)
    partition_ids_df = repartitioned_dfs[0].selectExpr(
        "build_id", "spark_partition_id() AS task"
    )
    partitions_per_build = dict(
        partition_ids_df.distinct().groupBy("build_id").count().collect()
    )
    assert partitions_per_build.pop("crowded") > 5 and set(
        partitions_per_build.values()
    ) == {1}
    assert (
        partition_ids_df.groupBy("task")
        .count()
        .filter(f"count > {2 * skew.ROWS_PER_TASK}")
        .isEmpty()
    )


def test_non_skewed_build_samples_are_shuffled_only_once(spark, shuffled):
    metrics_df = summary.compute_request_metrics(
        create_table_df(spark, "request_samples", [sample(k, k) for k in range(201)])
    )
    assert [(row.total, row.pct95) for row in metrics_df.collect()] == [(201, 190)] * 2
    assert {df.count() for df in shuffled[1:]} == {2}


def test_samples_are_sorted_by_single_long_key_before_collect_list(spark, capsys):
    summary.compute_request_metrics(
        create_table_df(spark, "request_samples", [sample(k, k) for k in range(3)])
    ).explain()
    plan_pattern = r"keys=\[(\w+#\d+L), .*partial_collect_list\(value.*\n.*Sort \[\1 ASC NULLS FIRST\], false"
    assert re.search(plan_pattern, capsys.readouterr().out)


def test_skewed_build_is_split_even_if_all_requests_time_out(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 320)
    metrics_df = summary.compute_request_metrics(
        create_table_df(
            spark, "request_samples", [sample(k, 60_000) for k in range(2000)]
        )
    )
    assert [(row.total, row.pct95) for row in metrics_df.collect()] == [
        (2000, 60_000)
    ] * 2
    partition_sizes_df = (
        shuffled[0].selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_sizes_df.filter(f"count > {2 * skew.ROWS_PER_TASK}").isEmpty()


@pytest.mark.parametrize("rows_per_task", [160, skew.ROWS_PER_TASK])
def test_metrics_are_exact_whether_or_not_builds_are_split(
    spark, monkeypatch, rows_per_task
):
    choose = random.Random(1).choice
    values = [-(2**31), 2**31 - 1, *range(-70, 200, 7)]
    rows = [
        sample(
            k // 3,
            choose(values),
            build_id=f"b{size}",
            request_name=choose("AAB"),
            status=choose(["OK", "KO", ""]),
        )
        for size in (1, 2, 3, 10, 11, 101, 500)
        for k in range(size)
    ]
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    metrics = collect_dicts(
        summary.compute_request_metrics(create_table_df(spark, "request_samples", rows))
    )
    expected_groups = {
        (row["build_id"], name) for row in rows for name in (row["request_name"], "All")
    }
    assert sorted(
        (actual["build_id"], actual["request_name"]) for actual in metrics
    ) == sorted(expected_groups)
    for actual in metrics:
        group_rows = [row for row in rows if row["build_id"] == actual["build_id"]]
        group_rows = [
            row
            for row in group_rows
            if actual["request_name"] in (row["request_name"], "All")
        ]
        response_times, first_ts = (
            sorted(row["response_time"] for row in group_rows),
            group_rows[0]["ts"],
        )
        expected = {
            "total": len(group_rows),
            "ok": sum(row["status"] == "OK" for row in group_rows),
            "ko": sum(row["status"] == "KO" for row in group_rows),
            "code_2xx": len(group_rows),
            "min": response_times[0],
            "max": response_times[-1],
            "time_sum": sum(response_times),
            "first_ts": first_ts,
            "last_ts": group_rows[-1]["ts"],
            "first_response_time": max(
                row["response_time"] for row in group_rows if row["ts"] == first_ts
            ),
            **{
                f"measured_pct{percent}": response_times[
                    (len(response_times) * percent + 50) // 100 - 1
                ]
                for percent in (50, 95)
            },
        }
        for percent in SUMMARY_PERCENTS:
            position = Fraction((len(response_times) - 1) * percent, 100)
            lower = response_times[math.floor(position)]
            upper = response_times[math.ceil(position)]
            expected[f"pct{percent}"] = int(lower + (upper - lower) * (position % 1))
        assert {name: actual[name] for name in expected} == expected
