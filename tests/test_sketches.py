"""Tests that compare sketch estimates with exact values."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from loadsift.operators import sketches
from tests.rows import create_table_df, sample
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def samples(spark, tables):
    """Return the standard samples plus a large build that spans midnight and has high-cardinality request names."""
    rng = random.Random(8)
    large_build_rows = [
        sample(
            43_000 + i / 100,
            int(rng.lognormvariate(5, 2)),
            build_id="large",
            request_name=name,
        )
        for i in range(45_000)
        for name in ["Home" if i % 3 == 0 else f"Order {i}"]
    ]
    return tables["request_samples"].unionByName(
        create_table_df(spark, "request_samples", large_build_rows)
    )


def group_sorted_response_times(samples_df, *key_funcs) -> dict[tuple, list[int]]:
    groups = defaultdict(list)
    for row in collect_dicts(samples_df.filter("response_time IS NOT NULL")):
        for key_func in key_funcs:
            groups[key_func(row)].append(row["response_time"])
    return {key: sorted(times) for key, times in groups.items()}


def test_estimated_percentiles_are_within_rank_error_bound(samples):
    groups = group_sorted_response_times(
        samples,
        lambda row: (row["build_id"], False, row["request_name"], row["method"]),
        lambda row: (row["build_id"], True, "All", "All"),
    )
    estimates = collect_dicts(sketches.estimate_percentiles(samples))
    assert len(estimates) == len(groups)
    for row in estimates:
        times = groups[
            row["build_id"], row["whole_build"], row["request_name"], row["method"]
        ]
        assert (row["total"], row["min"], row["max"]) == (
            len(times),
            times[0],
            times[-1],
        )
        for percentile in (50, 75, 90, 95, 99):
            estimate = row[f"pct{percentile}"]
            tolerance = 0.001 * len(times) + 1
            min_rank = bisect.bisect_left(times, estimate) + 1
            max_rank = bisect.bisect_right(times, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(times)
                <= max_rank + tolerance
            )


def test_daily_percentiles_are_within_one_percent(samples):
    daily_groups = group_sorted_response_times(
        samples, lambda row: (row["simulation"], row["ts"].date())
    )
    estimates = collect_dicts(
        sketches.estimate_daily_percentiles(sketches.build_minute_sketches(samples))
    )
    assert len(estimates) == len(daily_groups)
    for row in estimates:
        times = daily_groups[row["simulation"], row["day"]]
        assert (row["total"], row["min"], row["max"]) == (
            len(times),
            times[0],
            times[-1],
        )
        for percentile in (50, 95, 99):
            exact = times[math.floor(len(times) * percentile / 100 + 0.5) - 1]
            assert row[f"pct{percentile}"] == pytest.approx(exact, rel=0.01)


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(samples):
    exact_df = samples.groupBy("simulation").agg(
        *sketches.exprs(
            "count(DISTINCT request_name)",
            "count(DISTINCT build_id, lg_id, request_name, method)",
        )
    )
    estimates = {
        row.simulation: (row.names, row.series)
        for row in sketches.estimate_series_cardinality(samples).collect()
    }
    assert estimates == {
        row[0]: pytest.approx(row[1:], rel=0.04) for row in exact_df.collect()
    }
    with_duplicates_df = sketches.estimate_series_cardinality(
        samples.unionByName(samples).repartition(3)
    )
    assert {
        row.simulation: (row.names, row.series) for row in with_duplicates_df.collect()
    } == estimates
