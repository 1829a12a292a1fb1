"""Approximate metrics from fixed-size sketches, for when exact results are too expensive or raw samples are gone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.functions.times import bucket_number, utc_day
from loadsift.operators.percentiles import (
    TOTAL,
    count_values,
    aggregate_value_counts,
    nearest_rank_percentile,
)
from loadsift.operators.summary import WHOLE_BUILD, filter_timed_samples
from loadsift.schemas import GENERATOR_KEYS, REQUEST_KEYS, SUMMARY_PERCENTS

MINUTE_KEYS = ["simulation", *GENERATOR_KEYS, "minute"]

# Width ratio of consecutive latency sketch bins (Masson et al., "DDSketch", VLDB 2019). A bin's midpoint is within
# 1% of every value in the bin, and about 1,100 bins per sign cover all 32-bit response times.
BIN_GROWTH = 1.02

_MIN_MAX_AGGS = ["CAST(min(min) AS BIGINT) AS min", "CAST(max(max) AS BIGINT) AS max"]


def estimate_percentiles(samples: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate percentiles per request and per build, with a rank error of at most total / `accuracy`."""
    quantiles = ", ".join(str(percent / 100) for percent in SUMMARY_PERCENTS)
    group_stats = (
        filter_timed_samples(samples)
        .groupingSets([REQUEST_KEYS, ["build_id"]], *REQUEST_KEYS)
        .agg(
            *exprs(
                "grouping(method) = 1 AS whole_build",
                "count(*) AS total",
                "CAST(min(response_time) AS BIGINT) AS min",
                "CAST(max(response_time) AS BIGINT) AS max",
                f"approx_percentile(CAST(response_time AS BIGINT), array({quantiles}), {accuracy}) AS estimates",
            )
        )
    )
    return group_stats.fillna(WHOLE_BUILD, ["request_name", "method"]).selectExpr(
        "build_id",
        "whole_build",
        "request_name",
        "method",
        "total",
        "min",
        "max",
        *(
            f"estimates[{index}] AS pct{percent}"
            for index, percent in enumerate(SUMMARY_PERCENTS)
        ),
    )


def build_minute_sketches(samples: DataFrame) -> DataFrame:
    """Build a sketch per load generator and minute: exact count, min and max, and a log-scale histogram in `bins`."""
    magnitude = f"1 + floor(log({BIN_GROWTH}D, abs(CAST(response_time AS DOUBLE))))"
    counts = count_values(
        filter_timed_samples(samples),
        [
            "simulation",
            *GENERATOR_KEYS,
            f"timestamp_seconds({bucket_number('ts', 60)} * 60) AS minute",
        ],
        f"IF(response_time = 0, 0, CAST(sign(response_time) * ({magnitude}) AS INT))",
        "min(response_time) AS min",
        "max(response_time) AS max",
    )
    bins_agg = "sort_array(collect_list(struct(value AS bin, n))) AS bins"
    return counts.groupBy(*MINUTE_KEYS).agg(
        *exprs(f"{TOTAL} AS total", *_MIN_MAX_AGGS, bins_agg)
    )


def estimate_daily_percentiles(
    sketches: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per test and UTC day, within 1% relative error, from `build_minute_sketches` output."""
    day_keys = ["simulation", "day"]
    bins = sketches.selectExpr(
        "simulation",
        f"{utc_day('minute')} AS day",
        "min",
        "max",
        "inline(bins) AS (value, n)",
    )
    merged_bins = bins.groupBy(*day_keys, "value").agg(
        *exprs("sum(n) AS n", *_MIN_MAX_AGGS)
    )
    percentile_bins = [
        f"{nearest_rank_percentile(percent)} AS bin{percent}" for percent in percents
    ]
    daily_stats = aggregate_value_counts(
        merged_bins, day_keys, f"{TOTAL} AS total", *_MIN_MAX_AGGS, *percentile_bins
    )

    def estimate_bin_value(bin_number: str) -> str:
        midpoint = f"sign({bin_number}) * 2 * power({BIN_GROWTH}D, abs({bin_number})) / {BIN_GROWTH + 1}D"
        return f"least(greatest({midpoint}, min), max)"

    return daily_stats.selectExpr(
        *day_keys,
        "total",
        "min",
        "max",
        *(f"{estimate_bin_value(f'bin{p}')} AS pct{p}" for p in percents),
    )


def estimate_series_cardinality(samples: DataFrame) -> DataFrame:
    """Estimate the number of distinct request names and time series per test. IDs in request names inflate both."""

    def approx_distinct(*columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({', '.join(columns)}), 14))"

    return samples.groupBy("simulation").agg(
        *exprs(
            "count(*) AS samples",
            f"{approx_distinct('request_name')} AS names",
            f"{approx_distinct(*REQUEST_KEYS, 'lg_id')} AS series",
        )
    )
