"""Downsample request and user samples into dashboard points, using tumbling buckets of several widths."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.labels import DASHBOARD_STATUS, dashboard_class_index
from loadsift.functions.sql import exprs
from loadsift.functions.times import bucket_number
from loadsift.operators.buckets import (
    BUCKET_KEYS,
    METRIC_COLUMNS,
    compute_bucket_metrics,
    validate_widths,
    explode_buckets,
    span_number,
)
from loadsift.operators.skew import join_with_bounded_partitions
from loadsift.schemas import GENERATOR_KEYS
from loadsift.scratch import materialize

BUCKET_WIDTHS = (1, 5, 30, 60, 300, 600)

SERIES_KEYS = ["simulation", *GENERATOR_KEYS, "request_name", "method", "status"]
REQUEST_POINT_KEYS = [*SERIES_KEYS, *BUCKET_KEYS]
USER_POINT_KEYS = [*GENERATOR_KEYS, *BUCKET_KEYS]

_WIDTH_LABEL = "IF(width_s % 60 = 0, concat(width_s DIV 60, 'm'), concat(width_s, 's'))"


def to_observations(
    samples: DataFrame,
    widths: Sequence[int] = BUCKET_WIDTHS,
    series_keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Normalize samples into observations for dashboard aggregation.

    Storing observations alongside the points allows percentiles to be recomputed exactly when late samples arrive.
    `ts` is the start of the finest bucket, `value` is the response time (0 if null), and `code` is the status class.
    """
    return samples.selectExpr(
        *(
            f"{DASHBOARD_STATUS} AS status" if column == "status" else column
            for column in series_keys
        ),
        f"{_finest_bucket_start(widths)} AS ts",
        "coalesce(response_time, 0) AS value",
        f"{dashboard_class_index('status_code')} AS code",
    )


def aggregate_observations(
    observations: DataFrame, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Aggregate the output of `to_observations` into request points.

    If the input has a `fresh` flag, only points with a fresh observation are returned.
    """
    return compute_bucket_metrics(observations, SERIES_KEYS, widths).selectExpr(
        *REQUEST_POINT_KEYS,
        f"concat(simulation, '_', {_WIDTH_LABEL}) AS measurement",
        "IF(method = 'TRANSACTION', 'TRANSACTION', 'REQUEST') AS sampler_type",
        *METRIC_COLUMNS,
    )


def request_points(
    samples: DataFrame, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Compute the count, min, max, exact percentiles and status class counts per series and non-empty bucket."""
    return aggregate_observations(to_observations(samples, widths), widths)


def recompute_affected_points(
    samples: DataFrame, is_new: str, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Recompute the `request_points` that contain a sample matching the `is_new` predicate, using all their samples."""
    observations = to_observations(
        samples.selectExpr("*", f"{is_new} AS fresh"), widths, [*SERIES_KEYS, "fresh"]
    )
    with_span = observations.selectExpr("*", f"{span_number(widths)} AS span")
    affected_spans = materialize(
        with_span.filter("fresh").select("span", *SERIES_KEYS).distinct()
    )
    return aggregate_observations(
        join_with_bounded_partitions(
            with_span, affected_spans, affected_spans.columns
        ).drop("span"),
        widths,
    )


def generator_user_points(
    users: DataFrame, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Compute each load generator's peak active users per bucket in which it reported them. Supports streaming input."""
    reports = explode_buckets(users.filter("active IS NOT NULL"), widths)
    return reports.groupBy(*USER_POINT_KEYS).agg(*exprs("max(active) AS active"))


def tag_user_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the measurement name to each user point, plus the tags of its run if there is one."""
    tags = ["simulation", "env", "test_type"]
    tagged = points.join(runs.select("build_id", *tags), "build_id", "left")
    return tagged.selectExpr(
        *USER_POINT_KEYS,
        f"concat('users_', {_WIDTH_LABEL}) AS measurement",
        *tags,
        "active",
    )


def build_user_points(
    users: DataFrame, widths: Sequence[int] = BUCKET_WIDTHS
) -> DataFrame:
    """Compute active users per build and bucket by summing the peaks of the load generators that reported in it."""
    peaks = generator_user_points(users, widths)
    aggregates = exprs(
        "count(*) AS generators", "sum(active) AS active", "max(active) AS busiest"
    )
    return peaks.groupBy("build_id", *BUCKET_KEYS).agg(*aggregates)


def _finest_bucket_start(widths: Sequence[int]) -> str:
    grain = math.gcd(*validate_widths(widths))
    return f"timestamp_seconds({bucket_number('ts', grain)} * {grain})"
