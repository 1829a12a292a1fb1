"""Detect statistically significant changes in a request's response time distribution between consecutive runs.

A percentile of a few dozen samples is noisy, so comparing it with a baseline produces false positives. The
two-sample Kolmogorov-Smirnov test accounts for sample size and makes no assumption about the distribution's shape.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.operators.history import number_runs
from loadsift.operators.percentiles import count_values
from loadsift.operators.ranking import over_clause
from loadsift.operators.skew import broadcast_if_small
from loadsift.operators.summary import filter_timed_samples
from loadsift.schemas import REQUEST_KEYS, TEST_ENV_KEYS

_TEST_TYPE_KEYS = [*TEST_ENV_KEYS, "test_type"]
_COMPARISON_KEYS = [*REQUEST_KEYS, "previous_build_id"]


def detect_latency_shifts(
    samples: DataFrame, runs: DataFrame, alpha: float = 0.01
) -> DataFrame:
    """Compare each run's response times with the previous run of the same test, environment and type.

    Returns one row per request present in both runs. `distance` is the KS statistic, and `slower_chance` is the
    probability that a current sample is slower than a previous one, with ties counted as half. `verdict` is 'slower'
    or 'faster' only if the distance is significant at level `alpha`, and 'same' otherwise.
    """
    if not 0 < alpha < 1:
        raise ValueError(
            f"The rate of false alarms must lie between 0 and 1, got {alpha}"
        )
    paired_samples = (
        filter_timed_samples(samples)
        .withColumnRenamed("build_id", "member")
        .join(broadcast_if_small(_pair_consecutive_runs(runs)), "member")
    )
    count_aggs = [
        "count_if(member = build_id) AS now",
        "count_if(member <> build_id) AS before",
    ]
    running_window = over_clause(
        _COMPARISON_KEYS, "value", "UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    full_window = over_clause(
        _COMPARISON_KEYS, "value", "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    cumulative_counts = count_values(
        paired_samples, _COMPARISON_KEYS, "response_time", *count_aggs
    ).selectExpr(
        "*",
        f"sum(now) {running_window} AS now_so_far",
        f"sum(before) {running_window} AS before_so_far",
        f"sum(now) {full_window} AS samples",
        f"sum(before) {full_window} AS previous_samples",
    )
    shift_stats = (
        cumulative_counts.filter("samples > 0 AND previous_samples > 0")
        .groupBy(*_COMPARISON_KEYS, "samples", "previous_samples")
        .agg(
            *exprs(
                "max(abs(now_so_far / samples - before_so_far / previous_samples)) AS distance",
                "sum(now * (before_so_far - before / 2)) / samples / previous_samples AS slower_chance",
            )
        )
    )
    critical_value = (
        f"sqrt({-math.log(alpha / 2) / 2}D * (1 / samples + 1 / previous_samples))"
    )
    verdict = f"CASE WHEN distance <= {critical_value} THEN 'same' WHEN slower_chance >= 0.5 THEN 'slower' ELSE 'faster' END"
    return shift_stats.selectExpr("*", f"{verdict} AS verdict")


def _pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Pair each run with its previous run, returning one row per `member` of the pair."""
    numbered_runs = number_runs(runs, _TEST_TYPE_KEYS)
    previous_runs = numbered_runs.selectExpr(
        *_TEST_TYPE_KEYS, "run_no + 1 AS run_no", "build_id AS previous_build_id"
    )
    return numbered_runs.join(previous_runs, [*_TEST_TYPE_KEYS, "run_no"]).selectExpr(
        "build_id",
        "previous_build_id",
        "explode(array(build_id, previous_build_id)) AS member",
    )
